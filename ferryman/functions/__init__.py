"""Column functions: cleaning, recoding, parsing and similarity."""

from ferryman.functions.columns import (
    COUNTRY_MAP,
    MISSING_TOKENS,
    STATUS_MAP,
    SYNONYMS,
    canonical_text,
    canonical_value,
    clean_country,
    is_blank,
    key_problem,
    lower_trim,
    normalize_status,
    null_tokens,
    parse_iso_timestamp,
    parse_key,
    recode,
    title_case,
)

__all__ = [
    "COUNTRY_MAP",
    "MISSING_TOKENS",
    "STATUS_MAP",
    "SYNONYMS",
    "canonical_text",
    "canonical_value",
    "clean_country",
    "is_blank",
    "key_problem",
    "lower_trim",
    "normalize_status",
    "null_tokens",
    "parse_iso_timestamp",
    "parse_key",
    "recode",
    "title_case",
]
