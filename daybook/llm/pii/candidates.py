"""Candidate PII span extraction and format validation.

Each pattern is anchored to the start of a run of its characters and avoids backtracking. This does
not change what the base patterns match, and keeps matching time linear and stack depth constant on
runs of any length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTEXT_CHARACTERS = 40


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    out_of_range_pattern = (
        r"(?<![0-9])0*+(?:[0-9]{4}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])"
    )
    return ~value.rlike(out_of_range_pattern)


def _is_card_number(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""

    def to_luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    digits = _extract_digits(value)
    terms = F.transform(F.split(F.reverse(digits), ""), to_luhn_term)
    luhn_sum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(F.length(digits).between(14, 19), luhn_sum % 10 == 0).otherwise(False)


def _has_phone_length(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _is_valid_ssn(value: Column) -> Column:
    return ~value.rlike(r"^(?:000|666|9)|-00-|-0000$")


def _looks_random(value: Column) -> Column:
    return F.regexp_count(value, F.lit("[A-Za-z][0-9]")) >= 3


@dataclass(frozen=True)
class PatternRecognizer:
    """Extracts the leftmost, non-overlapping matches of ``pattern`` as spans of type ``kind``.

    ``check`` validates the format of a match. Valid matches from a base recognizer are always
    reported. Texts that do not contain the substring ``needs`` are skipped.
    """

    kind: str
    pattern: str
    check: Callable[[Column], Column] | None = None
    is_base: bool = False
    needs: str = ""


RECOGNIZERS = (
    PatternRecognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        is_base=True,
        needs="@",
    ),
    PatternRecognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _has_valid_octets,
        is_base=True,
    ),
    PatternRecognizer("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number, is_base=True),
    PatternRecognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _has_phone_length, is_base=True, needs="+"
    ),
    PatternRecognizer(
        "email",
        r"(?<![\w.-])[\w.-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        F.isnotnull,
    ),
    PatternRecognizer(
        "phone",
        r"[(0-9](?<![0-9]{2})[0-9]{2,4}+\)?[ ./-][0-9]{3,4}+[ .-][0-9]{4}(?![0-9])",
    ),
    PatternRecognizer(
        "national_id",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _is_valid_ssn,
    ),
    PatternRecognizer("secret", r"(?<![\w-])[\w-]{24,}+", _looks_random),
    PatternRecognizer(
        "address", r"[0-9](?<![0-9]{2})[0-9]{0,4}+(?: \p{Lu}\p{Ll}++){2,4}+"
    ),
    PatternRecognizer("name", r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2}+"),
)
PII_KINDS = tuple(dict.fromkeys(finder.kind for finder in RECOGNIZERS))
BASE_PII_KINDS = tuple(finder.kind for finder in RECOGNIZERS if finder.is_base)


def find_candidates(texts: DataFrame) -> DataFrame:
    """Return one row per recognizer match in each distinct ``(key, text)``.

    The columns are ``key``, ``kind``, ``start`` and ``end`` (code points, end exclusive), the
    matched ``value``, the context ``before`` and ``after`` it, ``well_formed`` (null if there is no
    check) and ``is_base``. Offsets are running sums of the lengths of matches and of the gaps
    between them, so only matches and their context are shuffled.
    """
    match_arrays = texts.select(
        "key", "text", F.posexplode(F.array(*map(_matches, RECOGNIZERS)))
    )
    match_arrays = match_arrays.toDF("key", "text", "finder", "values").filter(
        F.size("values") > 0
    )
    gaps = _select_by_recognizer(lambda finder: F.split("text", finder.pattern))
    following_gaps = F.slice("gaps", 2, F.size("values")).alias("following")
    matches = (
        match_arrays.select("key", "finder", "values", gaps.alias("gaps"))
        .select(
            "key",
            "finder",
            F.posexplode(F.arrays_zip("values", "gaps", following_gaps)),
        )
        .filter(F.col("col.values").isNotNull())
        .select(
            "key",
            "finder",
            "pos",
            F.col("col.values").alias("value"),
            F.length("col.gaps").alias("gap"),
            F.right("col.gaps", F.lit(CONTEXT_CHARACTERS)).alias("before"),
            F.left("col.following", F.lit(CONTEXT_CHARACTERS)).alias("after"),
        )
        .distinct()
    )
    offset_window = Window.partitionBy("key", "finder").orderBy("pos")
    value = F.col("value")
    validated = matches.withColumns(
        {
            "end": F.sum(F.col("gap") + F.length(value))
            .over(offset_window)
            .cast("int"),
            "well_formed": _select_by_recognizer(
                lambda finder: finder.check and finder.check(value)
            ),
        }
    )
    return validated.select(
        "key",
        _select_by_recognizer(lambda finder: finder.kind).alias("kind"),
        (F.col("end") - F.length(value)).alias("start"),
        "end",
        "value",
        "before",
        "after",
        "well_formed",
        (
            _select_by_recognizer(lambda finder: finder.is_base) & F.col("well_formed")
        ).alias("is_base"),
    )


def _matches(finder: PatternRecognizer) -> Column:
    text = F.col("text")
    return F.when(
        text.contains(finder.needs),
        F.regexp_extract_all(text, F.lit(finder.pattern), 0),
    )


def _select_by_recognizer(selector: Callable[[PatternRecognizer], object]) -> Column:
    """Build a CASE expression applying ``selector`` to the recognizer indexed by ``finder``."""
    case_expr = F.when(F.col("finder") == 0, selector(RECOGNIZERS[0]))
    for index, finder in enumerate(RECOGNIZERS[1:], 1):
        case_expr = case_expr.when(F.col("finder") == index, selector(finder))
    return case_expr
