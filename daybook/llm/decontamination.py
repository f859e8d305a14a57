"""Detect and remove test set contamination in training documents.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with ASCII
letters lowercased. The test items are compiled into a suffix automaton, which is broadcast so that
the documents can be scanned without a shuffle.
"""

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from daybook.llm.columns import (
    unique_column_name,
    text_or_empty,
    utf8_or_empty,
    pack_row,
    with_struct_fields,
)
from daybook.llm.shipping import ship_library
from daybook.llm.suffix_automaton import SuffixAutomaton
from daybook.operators.names import quote_identifier
from daybook.operators.running import add_running_aggregates
from daybook.sources.scratch import ScratchTable

WINDOW_WORDS = 10
AUTOMATON_BYTES = 1 << 20

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_CONTAMINATION_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("longest_match", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("word_spans", _SPANS_TYPE),
        ("char_spans", _SPANS_TYPE),
    ]
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
    text_col: str = "text",
) -> DataFrame:
    """Annotate each document with its overlap with ``items`` (columns ``item_id`` and ``text``).

    A window is an n-gram of ``window`` words from an item, or the whole item if it is shorter. A
    word is matched if it falls within an occurrence of a window. The added columns are ``n_words``,
    ``n_hit`` (matched word count), ``longest_match`` (in words; 0 if none), ``item_ids`` (distinct,
    as sorted strings), and the maximal runs of matched words as ``word_spans`` and ``char_spans``
    (zero-based, end exclusive).

    To bound the broadcast size, each automaton holds the items that start within one range of
    ``automaton_bytes`` of text. Each extra batch takes another pass over the documents; batching
    does not affect the result.

    Null and empty texts have no words, in either input. Items with the same ID count as one, and
    a null ID is treated as an empty string. Texts may have any length, duplicate rows each get a
    result, and nothing matches if ``items`` is empty.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    ship_library(docs.sparkSession)
    result_col = unique_column_name(docs, "_findings")
    df = docs.withColumn(
        result_col, F.lit(None).cast(from_arrow_type(_CONTAMINATION_TYPE))
    )
    checkpoint = ScratchTable()
    for batch_idx, batch in enumerate(_iter_item_batches(items, automaton_bytes)):
        if batch_idx:
            df = checkpoint.save(df)
        automaton = docs.sparkSession.sparkContext.broadcast(
            SuffixAutomaton(batch, window)
        )
        df = df.withColumn(
            result_col, _scan(automaton, utf8_or_empty(text_col), F.col(result_col))
        )
    return with_struct_fields(df, F.col(result_col)).drop(result_col)


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    max_match_words: float = math.inf,
    max_coverage: float = 0.2,
    marker: str = "\N{HORIZONTAL ELLIPSIS}",
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Remove the spans detected by ``find_contamination`` from ``docs``, keeping the same columns.

    A document is dropped if a match is longer than ``max_match_words``, or if its fraction of
    matched words exceeds ``max_coverage``. Otherwise, each matched span is replaced with
    ``marker``, a word that prevents the surrounding text from forming a new match, and
    ``length_col`` is set to the new length. Rows without a match, including null and empty texts,
    are returned unchanged.
    """
    packed_df = docs.select(
        pack_row(docs).alias("row"), text_or_empty(text_col).alias("text")
    )
    filtered_df = find_contamination(packed_df, items, window=window).where(
        (F.col("longest_match") <= max_match_words)
        & (F.col("n_hit") <= max_coverage * F.col("n_words"))
    )
    clean_segments = F.zip_with(
        F.array_prepend("char_spans.end", 0),
        F.array_append("char_spans.start", F.length("text")),
        lambda start, end: F.col("text").substr(start + 1, end - start),
    )
    clean_text = F.array_join(clean_segments, marker)
    updated_row = F.col("row").withField(quote_identifier(text_col), clean_text)
    if length_col in docs.columns:
        updated_row = updated_row.withField(
            quote_identifier(length_col), F.length(clean_text)
        )
    row = F.when(F.col("n_hit") > 0, updated_row).otherwise(F.col("row"))
    return filtered_df.select(row.alias("row")).select("row.*")


def _words(text: bytes) -> list[bytes]:
    return text.translate(_BYTE_NORMALIZATION_TABLE).split()


def _iter_item_batches(
    items: DataFrame, batch_bytes: int
) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Yield size-bounded batches of ``(item_id, words)``. At least one batch is always yielded."""

    def collect_batch(batch_df: DataFrame) -> list[tuple[str, list[bytes]]]:
        return [(row.item_id, _words(bytes(row.text))) for row in batch_df.collect()]

    items = items.select(
        text_or_empty("item_id").alias("item_id"), utf8_or_empty("text").alias("text")
    )
    items = items.where(F.length("text") > 0)
    total_bytes = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if total_bytes <= batch_bytes:
        yield collect_batch(items)
        return
    item_hash = F.xxhash64("item_id", "text")
    hashed_df = items.distinct().withColumns(
        {"lot": item_hash, "stretch": F.shiftright(item_hash, 56)}
    )
    offsets_df = add_running_aggregates(
        hashed_df, [], [F.col("lot")], "stretch", {"offset": (F.sum, F.length("text"))}
    )
    batch_id_expr = F.floor(F.coalesce("offset", F.lit(0)) / batch_bytes)
    with ScratchTable() as table:
        batched_df = table.save(
            offsets_df.select("item_id", "text", batch_id_expr.alias("group"))
        )
        for (batch_id,) in sorted(batched_df.select("group").distinct().collect()):
            yield collect_batch(batched_df.where(F.col("group") == batch_id))


def _scan(automaton: Broadcast, text: Column, prev_result: Column) -> Column:
    """Match ``text`` against one automaton and merge the result with ``prev_result``, if any."""

    @F.arrow_udf(from_arrow_type(_CONTAMINATION_TYPE))
    def match_texts(texts: pa.Array, prev_results: pa.Array) -> pa.Array:
        pairs = zip(texts, prev_results.to_pylist(), strict=True)
        results = [
            _findings(automaton.value, text.as_py(), prev) for text, prev in pairs
        ]
        return pa.array(results, _CONTAMINATION_TYPE)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return match_texts.asNondeterministic()(text, prev_result)


def _findings(
    automaton: SuffixAutomaton, text: bytes, prev_result: dict | None
) -> tuple:
    words = _words(text)
    spans, item_ids, longest_match = automaton.overlap(words)
    if prev_result is not None:
        spans += [(span["start"], span["end"]) for span in prev_result["word_spans"]]
        item_ids.update(prev_result["item_ids"])
        longest_match = max(longest_match, prev_result["longest_match"])
    word_spans = _merge_spans(spans)
    n_hit = sum(end - start for start, end in word_spans)
    char_spans = _to_char_spans(text, word_spans) if word_spans else []
    return len(words), n_hit, longest_match, sorted(item_ids), word_spans, char_spans


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _to_char_spans(
    text: bytes, word_spans: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    word_bounds = [
        word.span() for word in _WORD_PATTERN.finditer(text.decode(errors="replace"))
    ]
    return [
        (word_bounds[start][0], word_bounds[end - 1][1]) for start, end in word_spans
    ]
