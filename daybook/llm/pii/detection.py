"""Detect and redact personally identifiable information (PII) in text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.columns import text_or_empty, unpack_row, pack_row
from daybook.llm.pii.candidates import PII_KINDS, find_candidates
from daybook.llm.pii.label_model import SpanModel
from daybook.llm.pii.labelers import build_labeler_votes
from daybook.operators.names import column_named
from daybook.operators.running import add_running_aggregates
from daybook.sources.scratch import materialize


def find_personal_data(
    docs: DataFrame,
    *,
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Add a ``spans`` column: an array of ``(kind, start, end, is_base, probability)`` structs.

    Offsets are zero-based code points, end exclusive. Spans are sorted by start, then in
    ``PII_KINDS`` order. Base spans (well-formed emails, IP addresses, card numbers and
    international phone numbers) are always reported and may overlap. Any other candidate is
    included if it scores above ``threshold`` and is not contained in another accepted span. The
    classifier is trained on the labeler votes over all of ``docs``.

    Null and empty texts have no spans, and text length is unlimited. The id is only used to
    distribute identical texts across partitions, so it may be null or non-unique. Duplicate rows
    each get their spans but count once in training. Empty input gives empty output. Matched text is
    never stored in intermediate tables.
    """
    text = text_or_empty(text_col)
    key = F.struct(
        column_named(id_col).alias("id"), F.xxhash64(text).alias("text")
    ).alias("key")
    votes = F.struct(
        *[vote.alias(name) for name, vote in build_labeler_votes().items()]
    ).alias("votes")
    candidates_df = find_candidates(docs.select(key, text.alias("text")))
    votes_df = materialize(
        candidates_df.select("key", "kind", "start", "end", "is_base", votes)
    )
    scored_df = votes_df.withColumn(
        "probability", SpanModel.fit(votes_df).probability()
    )
    spans_df = _collect_spans_by_key(
        scored_df.filter(F.col("is_base") | (F.col("probability") > threshold))
    )
    joined_df = docs.select(pack_row(docs).alias("row"), key).join(
        spans_df, "key", "left"
    )
    return unpack_row(
        joined_df.withColumn("spans", F.coalesce("spans", F.array())), "row", "spans"
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a tag such as ``[EMAIL]``; overlapping spans share one tag."""

    def build_accumulator(redacted: Column, position: Column) -> Column:
        return F.struct(redacted.alias("done"), position.alias("position"))

    def redact_span(acc: Column, span: Column) -> Column:
        gap_length = span["start"] - acc["position"]
        gap_text = text.substr(acc["position"] + 1, gap_length)
        fragment = F.when(
            gap_length >= 0, F.format_string("%s[%s]", gap_text, F.upper(span["kind"]))
        )
        redacted = F.concat(acc["done"], fragment.otherwise(""))
        return build_accumulator(redacted, F.greatest(acc["position"], span["end"]))

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["done"], F.substr(text, acc["position"] + 1))

    return F.aggregate(
        spans, build_accumulator(F.lit(""), F.lit(0)), redact_span, append_remainder
    )


def _collect_spans_by_key(accepted_df: DataFrame) -> DataFrame:
    order_by = [F.col("start"), F.desc("end"), F.desc("is_base"), F.col("kind")]
    max_end_df = add_running_aggregates(
        accepted_df, ["key"], order_by, None, {"reach": (F.max, F.col("end"))}
    )
    should_keep = F.col("is_base") | (F.col("end") > F.coalesce("reach", F.lit(0)))
    sortable_span = F.struct(
        "start",
        F.array_position(F.lit(list(PII_KINDS)), F.col("kind")).alias("place"),
        F.struct("kind", "start", "end", "is_base", "probability").alias("span"),
    )
    sorted_spans = F.sort_array(F.collect_list(sortable_span))["span"]
    return (
        max_end_df.filter(should_keep).groupBy("key").agg(sorted_spans.alias("spans"))
    )
