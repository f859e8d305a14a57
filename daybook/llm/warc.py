"""Archive web pages as WARC 1.1 records, each compressed with a shared Zstandard dictionary.

Records are serialized and parsed with built-in Spark functions; Python only handles the frames.
Files are written by Spark's text writer, with an empty skippable frame as the line separator, so
any storage that Spark supports will work and a failed task leaves no partial output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from daybook.llm import zstd_frames
from daybook.llm.columns import text_or_empty, utf8_or_empty
from daybook.llm.shipping import ship_library
from daybook.operators.names import column_named
from daybook.sources.folders import Folder
from daybook.sources.scratch import ScratchTable

ARCHIVE_SUFFIX = ".warc.zst"
PLACEHOLDER_URL = "about:blank"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_BLANK_LINE = "\r\n\r\n"
_BATCH_BYTES = 4 << 20
_FRAME_SCHEMA = pa.schema(
    [("volume", pa.int32()), ("offset", pa.int64()), ("frame", pa.binary())]
)
_RECORD_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("stored_bytes", pa.int64()),
        ("warc_head", pa.binary()),
        ("http_head", pa.binary()),
        ("payload", pa.binary()),
    ]
)


@dataclass(frozen=True)
class ArchiveOptions:
    """Options for writing archives.

    The dictionary is trained on the first ``sample_record_bytes`` of at most ``sample_records``
    records; these limits affect only the compression ratio. Files roll over once they reach
    ``archive_bytes``. Payloads smaller than ``min_revisit_bytes`` are not deduplicated.
    """

    min_revisit_bytes: int = 100
    archive_bytes: int = 16 << 20
    dictionary_bytes: int = 110 << 10
    sample_records: int = 2_000
    sample_record_bytes: int = 16 << 10
    level: int = 6


def write_archives(
    pages: DataFrame,
    location: str,
    captured_at: datetime,
    options: ArchiveOptions = ArchiveOptions(),
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one WARC record per row to files under ``location``, which must not exist.

    Pages are deduplicated by payload: the one with the smallest id is a ``response`` and the others
    are ``revisit`` records that refer to it. Rows that tie for the smallest id, and rows with a
    null id, are all responses. Null HTML becomes an empty payload, and payload size is unlimited.
    A null or empty URL becomes ``PLACEHOLDER_URL``; spaces and control characters in a URL become
    ``%20``. Other columns are ignored, and empty input produces a directory with no archives.
    """
    spark = pages.sparkSession
    ship_library(spark)
    pages = pages.select(
        column_named(id_col).cast("long").alias("page_id"),
        _target_uri(text_or_empty(url_col)).alias("url"),
        utf8_or_empty(html_col).alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    serialize = partial(
        _serialize_record, captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    null_original = F.lit(None).cast("STRUCT<page_id: BIGINT, url: STRING>")
    dictionary = _train_dictionary_on_sample(pages, serialize(null_original), options)
    with ScratchTable() as table:
        # Materialize this side so that Spark can split the join when a digest is heavily skewed.
        originals = table.save(_find_revisit_targets(pages, options.min_revisit_bytes))
        refers_to = F.when(
            F.col("original.page_id") < F.col("page_id"), F.col("original")
        )
        records = pages.join(originals, "digest", "left").select(
            serialize(refers_to).alias("record")
        )
        (
            records.mapInArrow(
                partial(_compress, dictionary, options),
                from_arrow_schema(_FRAME_SCHEMA),
            )
            .sortWithinPartitions("volume", "offset")
            .select("volume", F.col("frame").cast("string"))
            .write.partitionBy("volume")
            .option("maxRecordsPerFile", 0)
            .text(
                location,
                compression="none",
                lineSep=zstd_frames.EMPTY_FRAME.decode("ascii"),
            )
        )
    _rename_archives(Folder.at(spark, location))


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Read the archives that ``write_archives`` wrote under ``location``, one row per record.

    ``archive``, ``offset`` and ``stored_bytes`` locate the record's frame. ``payload_bytes`` and
    ``payload_digest`` (hex SHA-256) describe the full payload. A revisit has a null ``payload``,
    and the id of the original page in ``refers_to``. A corrupt file fails the read.
    """
    ship_library(spark)
    files = spark.read.load(
        location,
        "binaryFile",
        pathGlobFilter=f"*{ARCHIVE_SUFFIX}",
        recursiveFileLookup=True,
    )
    records = files.select("path", "content").mapInArrow(
        _decompress, from_arrow_schema(_RECORD_SCHEMA)
    )

    def get_header(name: str, header_col: str = "warc_head") -> Column:
        return F.regexp_extract(
            F.col(header_col).cast("string"), rf"\r\n{name}: ([^\r]*)", 1
        )

    def parse_page_id(record_id: Column) -> Column:
        return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")

    payload = F.when(get_header("WARC-Type") == "response", F.col("payload"))
    declared_bytes = get_header("Content-Length", "http_head").try_cast("long")
    declared_digest = F.substring_index(get_header("WARC-Payload-Digest"), ":", -1)
    return records.select(
        parse_page_id(get_header("WARC-Record-ID")).alias("page_id"),
        get_header("WARC-Target-URI").alias("url"),
        get_header("WARC-Date").try_cast("timestamp").alias("captured_at"),
        get_header("WARC-Type").alias("record_type"),
        parse_page_id(get_header("WARC-Refers-To")).alias("refers_to"),
        F.coalesce(F.length(payload), declared_bytes).alias("payload_bytes"),
        F.coalesce(F.sha2(payload, 256), declared_digest).alias("payload_digest"),
        payload.alias("payload"),
        "archive",
        "offset",
        "stored_bytes",
    )


def _target_uri(url: Column) -> Column:
    return F.when(url == "", PLACEHOLDER_URL).otherwise(
        F.regexp_replace(url, r"[\x00-\x20\x7F]", "%20")
    )


def _find_revisit_targets(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the page with the smallest id for each duplicate payload of at least ``min_bytes``."""
    return (
        pages.where((F.length("payload") >= min_bytes) & F.col("page_id").isNotNull())
        .groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("n_pages"),
        )
        .where(F.col("n_pages") > 1)
        .drop("n_pages")
    )


def _serialize_record(date: str, original: Column) -> Column:
    """Serialize a page to bytes as a revisit of ``original``, or as a response if that is null."""

    def format_record_id(page_id: Column) -> Column:
        return F.format_string(
            "<urn:page:%s:%s>", page_id, F.substring("digest", 1, 16)
        )

    is_revisit = original.isNotNull()
    http_header = F.concat(F.lit(_HTTP_HEAD), F.length("payload"), F.lit(_BLANK_LINE))
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": format_record_id(F.col("page_id")),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, format_record_id(original["page_id"])),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    headers = F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(_BLANK_LINE), http_header
    )
    return F.concat(headers.cast("binary"), body, F.lit(_BLANK_LINE.encode()))


def _train_dictionary_on_sample(
    pages: DataFrame, record: Column, options: ArchiveOptions
) -> bytes:
    """Train the dictionary, downsampling first so that no task returns a full-size sample."""
    fraction = min(1.0, (2 * options.sample_records + 100) / max(pages.count(), 1))
    sample = (
        pages.sample(fraction=fraction, seed=0)
        .select(F.substring(record, 1, options.sample_record_bytes).alias("record"))
        .orderBy(F.xxhash64("record"))
        .take(options.sample_records)
    )
    records = [bytes(row.record) for row in sample]
    return zstd_frames.train_dictionary(records, options.dictionary_bytes)


def _compress(
    dictionary: bytes, options: ArchiveOptions, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compress a partition's records into frames, each with its file number and byte offset."""
    compressor = zstd_frames.create_record_compressor(dictionary, options.level)
    volume = offset = 0
    for batch in batches:
        rows = []
        for record in batch["record"]:
            header_frames = (
                [] if offset else [zstd_frames.build_dictionary_frame(dictionary)]
            )
            for frame in [*header_frames, compressor.compress(record.as_py())]:
                rows.append((volume, offset, frame))
                offset += len(frame) + len(zstd_frames.EMPTY_FRAME)
            if offset >= options.archive_bytes:
                volume, offset = volume + 1, 0
        yield _to_record_batch(rows, _FRAME_SCHEMA)


def _decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blank_line = _BLANK_LINE.encode()
    rows, n_bytes = [], 0
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            for offset, size, record in zstd_frames.read_frames(content.as_py()):
                parts = record.removesuffix(blank_line).split(blank_line, 2)
                rows.append((path, offset, size, *parts))
                n_bytes += len(record)
                if n_bytes >= _BATCH_BYTES:
                    yield _to_record_batch(rows, _RECORD_SCHEMA)
                    rows, n_bytes = [], 0
    yield _to_record_batch(rows, _RECORD_SCHEMA)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _rename_archives(folder: Folder) -> None:
    """Rename the ``.txt`` output files to use the suffix that WARC tools expect."""
    files = folder.file_system.listFiles(folder.path, True)
    paths = []
    while files.hasNext():
        paths.append(files.next().getPath().toString())
    for path in paths:
        if path.endswith(".txt"):
            target = folder.path_class(path.removesuffix(".txt") + ARCHIVE_SUFFIX)
            if not folder.file_system.rename(folder.path_class(path), target):
                raise OSError(f"Could not rename {path}")
