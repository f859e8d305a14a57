"""Tests for WARC archive round trips and compliance with the file format."""

import hashlib
import io
import struct
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard

from daybook.llm import zstd_frames
from daybook.llm.warc import (
    PLACEHOLDER_URL,
    ArchiveOptions,
    read_archives,
    write_archives,
)
from daybook.sources.datasets import read_dataset, create_small_df
from tests.llm.builders import with_conflicting_columns

CAPTURED_AT = datetime(2025, 4, 1, 12, tzinfo=UTC)


def round_trip(spark, tmp_path, rows):
    pages = create_small_df(spark, rows, "page_id BIGINT, url STRING, html STRING")
    write_archives(
        with_conflicting_columns(pages), str(tmp_path / "crawl"), CAPTURED_AT
    )
    return read_archives(spark, str(tmp_path / "crawl")).collect()


def test_edge_case_pages_round_trip_and_duplicates_become_revisits(spark, tmp_path):
    # Synthetic data: one page body and one URL mimic the WARC record's own headers.
    fake_headers = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    cases = [
        ((5, "http://a.example/", at_threshold), -3),
        ((-3, "http://a.example/first", at_threshold), None),
        ((-3, "http://a.example/first", at_threshold), None),
        ((None, "http://a.example/", at_threshold), None),
        ((6, None, below_threshold), None),
        ((7, "", below_threshold), None),
        ((8, "http://a.example/\r\nWARC-Type: x", None), None),
        ((9, "http://a.example/ü", ""), None),
        ((10, "http://a.example/", fake_headers), None),
        ((11, "http://a.example/", "<p>\0long</p>" * 500_000), None),
    ]
    expected = Counter()
    for (page_id, _, html), refers_to in cases:
        payload = (html or "").encode()
        stored = ("revisit", None) if refers_to else ("response", payload)
        expected[
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            refers_to,
            *stored,
        ] += 1
    rows = round_trip(spark, tmp_path, [page for page, _ in cases])
    assert expected == Counter(
        (
            r.page_id,
            r.payload_bytes,
            r.payload_digest,
            r.refers_to,
            r.record_type,
            r.payload,
        )
        for r in rows
    )
    urls = {row.page_id: row.url for row in rows}
    assert (urls[6], urls[7], urls[9]) == (
        PLACEHOLDER_URL,
        PLACEHOLDER_URL,
        "http://a.example/ü",
    )
    assert urls[8] == "http://a.example/%20%20WARC-Type:%20x"


@pytest.mark.parametrize("n_pages", [0, 1])
def test_archives_tables_too_small_for_dictionary_training(spark, tmp_path, n_pages):
    assert len(round_trip(spark, tmp_path, [(1, None, None)] * n_pages)) == n_pages


def test_each_archive_starts_with_dictionary_that_decompresses_its_records(
    spark, sample_dir, tmp_path
):
    pages = read_dataset(spark, sample_dir, "pages")
    location = str(tmp_path / "crawl")
    options = ArchiveOptions(archive_bytes=30_000, dictionary_bytes=8_000)
    write_archives(pages, location, CAPTURED_AT, options)
    html_by_page_id = dict(pages.select("page_id", "html").collect())
    rows = read_archives(spark, location).collect()
    assert len(rows) == len(html_by_page_id) and len({row.archive for row in rows}) > 1
    for row in rows:
        content = Path(row.archive.removeprefix("file:")).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D and row.archive.endswith(".warc.zst")
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(content[8 : 8 + size])
        )
        record = decompressor.decompress(
            content[row.offset : row.offset + row.stored_bytes]
        )
        assert (
            record
            in decompressor.stream_reader(
                io.BytesIO(content), read_across_frames=True
            ).read()
        )
        assert row.stored_bytes < len(zstandard.compress(record, options.level))
        header, block = record.split(b"\r\n\r\n", 1)
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2025-04-01T12:00:00Z" in header
        )
        assert header.endswith(f"Content-Length: {len(block) - 4}".encode())
        assert block.endswith(html_by_page_id[row.page_id].encode() + b"\r\n\r\n")


@pytest.mark.parametrize("n_missing", [1, 10, 40])
def test_rejects_truncated_file(n_missing):
    dictionary = zstd_frames.train_dictionary(
        [b"WARC/1.1 some record of a page" * 9], 1_000
    )
    record = zstd_frames.create_record_compressor(dictionary, 3).compress(
        b"some record"
    )
    content = zstd_frames.build_dictionary_frame(dictionary) + record
    with pytest.raises(ValueError, match="cut off"):
        list(zstd_frames.read_frames(content[:-n_missing]))
