"""Heuristic labeling functions that vote on candidate spans: 1 for PII, -1 for non-PII, 0 to abstain."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names and family names in English, French, German and Spanish.
_PERSON_NAMES = """
    alice ana andrea anna anne antonio barbara carlos carmen charles claire daniel david elena
    elizabeth emma francisco hans isabel james javier jean jennifer john jose joseph juan julia
    karen klaus laura linda louis lucia luis manuel maria marie mary michael michel monika nicolas
    olivia patricia paul peter pierre richard robert sabine sarah sophie stefan susan thomas william
    becker brown davis dubois durand fernandez fischer garcia gonzalez johnson jones lopez martin
    martinez meyer miller moreau müller rodriguez schmidt schneider smith taylor weber williams
""".split()

# Capitalised words that name organisations, places and documents rather than people.
_NON_PERSON_WORDS = """
    agreement association avenue bank city college commons company corporation council county
    department foundation general institute international licence license limited national new
    public republic road school software states street united university
""".split()

_STREET_WORDS = (
    "avenue boulevard calle court drive lane place road rue square street way".split()
)

# Known prefixes and suffixes by PII kind: card issuers, API key vendors and top-level domains.
_KNOWN_AFFIXES = {
    "email": r"(?i)\W(?:com|org|net|edu|gov|io|de|es|fr|uk)$",
    "card": r"^(?:4|5[1-5]|3[47]|6011)(?:[ -]?[0-9]){12}",
    "secret": r"^(?:AKIA|AIza|ghp_|glpat-|sk-|sk_live_|xox[abp]-)",
}

_COMMON_FORMATS = {
    "email": r"^[A-Za-z]++[._][A-Za-z0-9]",
    "ip": r"^[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}$",
    "card": r"^[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
    "phone": r"(?:\([0-9]{3}\) |[0-9]{3}-)[0-9]{3}-[0-9]{4}$",
}

# Context keywords that precede a value: positive ones indicate that PII kind, negative ones non-PII.
_POSITIVE_CONTEXT_PATTERNS = {
    "email": "e-?mail|contact|write|correo|courriel",
    "ip": "ip|host|client|login",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    "national_id": "ssn|social security|taxpayer",
    "secret": "token|secret|password|key|bearer",
    "address": "address|lives?|resides?|ship to",
    "name": "mrs?|ms|dr|prof|dear|named?|signed|herr|frau|madame|monsieur|señora?",
}
_NEGATIVE_CONTEXT_PATTERN = (
    "version|release|order|invoice|isbn|serial|part|ticket|commit|checksum|sha|md5"
)


def build_labeler_votes() -> dict[str, Column]:
    """Return vote expressions over the output of ``find_candidates``, keyed by labeler name."""
    value = F.col("value")
    before = F.col("before")
    kind = F.col("kind")
    well_formed = F.col("well_formed")
    is_inside_word = before.rlike(r"[\p{L}\p{N}]\z") | F.col("after").rlike(
        r"^[\p{L}\p{N}]"
    )
    context_patterns = {
        kind: _build_context_pattern(words)
        for kind, words in _POSITIVE_CONTEXT_PATTERNS.items()
    }
    return {
        "regex_well_formed": _vote(well_formed) - _vote(~well_formed),
        "regex_usual_layout": _vote(_matches_kind_pattern(value, _COMMON_FORMATS)),
        "regex_placeholder": -_vote(
            value.rlike(r"(\w)\1{5}|123\W?45\W?6\W?789|^.{1,6}$")
        ),
        "gazetteer_affix": _vote(_matches_kind_pattern(value, _KNOWN_AFFIXES)),
        "gazetteer_person": _vote(
            (kind == "name") & _contains_any_word(value, _PERSON_NAMES)
        ),
        "gazetteer_street": _vote(
            (kind == "address") & _contains_any_word(value, _STREET_WORDS)
        ),
        "gazetteer_impersonal": -_vote(
            (kind == "name") & _contains_any_word(value, _NON_PERSON_WORDS)
        ),
        "context_own_cue": _vote(_matches_kind_pattern(before, context_patterns)),
        "context_other_cue": -_vote(
            before.rlike(_build_context_pattern(_NEGATIVE_CONTEXT_PATTERN))
        ),
        "context_inside_word": -_vote(is_inside_word),
    }


def _vote(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def _matches_kind_pattern(text: Column, patterns: Mapping[str, str]) -> Column:
    """Check whether ``text`` matches the pattern for the row's kind; null if the kind has no pattern."""
    matches = [
        F.when(F.col("kind") == kind, text.rlike(pattern))
        for kind, pattern in patterns.items()
    ]
    return F.coalesce(*matches)


def _contains_any_word(value: Column, words: list[str]) -> Column:
    return F.exists(F.split(F.lower(value), " "), lambda word: word.isin(words))


def _build_context_pattern(keywords: str) -> str:
    """Build a regex for text that ends with one of ``keywords`` and up to three filler words."""
    filler_words = "is|was|me|us|at|on|to|no|number|address"
    return (
        rf"(?iu)(?<!\p{{L}})(?:{keywords})(?:\W++(?:{filler_words})){{0,3}}\W{{1,5}}\z"
    )
