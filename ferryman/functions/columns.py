"""Column expressions shared by migration, validation and event processing.

Every function maps Columns to a Column and stays inside Spark's native expressions, so
the whole cleaning step runs in whole-stage generated code on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order status codes of the operational system and their migrated values.
STATUS_MAP: dict[str, str] = {
    "DONE": "completed",
    "PENDING_APPROVAL": "pending",
    "FAILED": "cancelled",
}

# Country spellings (after trimming and lower-casing) and their canonical form.
# Any other country keeps its lower-cased text.
COUNTRY_MAP: dict[str, str] = {
    "usa": "USA",
    "uk": "UK",
    "uae": "UAE",
    "mexico": "Mexico",
    "india": "India",
}

# Whole-value synonyms applied after canonical_text during fuzzy comparison.
# The underscore form of "pending approval" is covered because canonical_text
# already turns underscores into spaces.
SYNONYMS: dict[str, str] = {
    "done": "completed",
    "pending approval": "pending",
    "failed": "cancelled",
    "canceled": "cancelled",
}

# Text tokens that the typed customer scan reads as missing values (the usual
# spreadsheet and data-frame missing-value markers). Matching is exact.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# ISO-8601 date or date-time without a zone: yyyy-MM-dd, optionally followed by a space
# or 'T' and HH:mm[:ss[.fraction]].
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?$"

# Unicode white space as Python's str.split() sees it: the White_Space property plus
# the four ASCII information separators.
_WHITESPACE_OR_UNDERSCORE = r"(?U)[\s\x{1C}-\x{1F}_]+"

INTEGER_KEY_PATTERN = r"^[+-]?\d+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """Bind ``value`` once and build ``body(bound)`` from it.

    A Column referenced several times inside one expression is copied into each place,
    and copies nest when derived columns reference each other. Binding through a
    one-element ``transform`` turns every reference into a lambda variable, so the plan
    stays linear in size and the value is computed once per row.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def literal_map(mapping: Mapping[str, str]) -> Column:
    """A constant ``map<string,string>`` column; Catalyst folds it into the plan."""
    items = []
    for k, v in mapping.items():
        items.extend([F.lit(k), F.lit(v)])
    # Cast for the sake of an empty map, which has no types of its own.
    return F.create_map(*items).cast("map<string,string>")


def parse_key(c: Column | str) -> Column:
    """Text key -> 64-bit integer: spaces trimmed, anything not an integer gives null."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(INTEGER_KEY_PATTERN), trimmed.try_cast("bigint"))


def key_problem(c: Column | str) -> Column:
    """Why a text key cannot be parsed: 'missing', 'not_integer', or null when it parses."""
    raw = _col(c)
    trimmed = F.trim(raw)
    return (
        F.when(raw.isNull() | (trimmed == ""), F.lit("missing"))
        .when(parse_key(raw).isNull(), F.lit("not_integer"))
    )


def capitalize_word(w: Column) -> Column:
    """First character upper-cased and the rest lower-cased, with full Unicode case
    mappings ('ß' becomes 'SS', 'İ' stays one character)."""
    return F.concat(F.upper(F.substr(w, F.lit(1), F.lit(1))), F.lower(F.substr(w, F.lit(2))))


def title_case(c: Column | str) -> Column:
    """Spaces trimmed; then every space-separated word gets its first character
    upper-cased and the rest lower-cased. Runs of spaces and tabs are kept as they are.

    ASCII-only text takes the native ``initcap``, which does exactly this for ASCII; text
    with other characters goes word by word, since ``initcap`` title-cases ('ß' -> 'Ss')
    where upper-casing is wanted ('ß' -> 'SS')."""
    text = F.trim(_col(c))
    words = F.array_join(F.transform(F.split(text, " "), capitalize_word), " ")
    return F.when(text.rlike(r"^[\x00-\x7F]*$"), F.initcap(text)).otherwise(words)


def lower_trim(c: Column | str) -> Column:
    return F.lower(F.trim(_col(c)))


def recode(c: Column | str, mapping: Mapping[str, str], on_miss: str = "keep",
           default: str | None = None) -> Column:
    """Dictionary recode of a whole value.

    ``on_miss`` decides what an unmapped value becomes: ``"keep"`` keeps it, ``"null"``
    gives null and ``"default"`` gives ``default`` (also for a null input).
    """
    value = _col(c)
    hit = F.try_element_at(literal_map(mapping), value)
    if on_miss == "keep":
        return F.coalesce(hit, value)
    if on_miss == "null":
        return hit
    if on_miss == "default":
        return F.coalesce(hit, F.lit(default))
    raise ValueError(f"unknown miss policy: {on_miss}")


def normalize_status(c: Column | str, mapping: Mapping[str, str] = STATUS_MAP) -> Column:
    """Exact, case-sensitive status recode; an unmapped or null status gives null."""
    return recode(c, mapping, on_miss="null")


def clean_country(c: Column | str, mapping: Mapping[str, str] = COUNTRY_MAP) -> Column:
    """Trimmed, lower-cased, then recoded; other countries keep the lower-cased text."""
    return recode(lower_trim(c), mapping, on_miss="keep")


def is_iso_timestamp_text(c: Column | str) -> Column:
    """True when the text has the shape of an ISO date or date-time (not yet validated)."""
    return _col(c).rlike(ISO_TIMESTAMP_PATTERN)


def parse_iso_timestamp(c: Column | str) -> Column:
    """ISO date or date-time text read as a UTC instant; other text or an impossible date
    gives null. The result does not depend on the session time zone."""
    text = _col(c)
    # Bring every accepted shape to 'yyyy-MM-dd HH:mm:ss[.f]' and mark it as UTC.
    # A fraction is cut to microseconds.
    spaced = F.regexp_replace(F.regexp_replace(text, "T", " "), r"(\.\d{6})\d+$", "$1")
    full = (
        F.when(F.length(text) == 10, F.concat(spaced, F.lit(" 00:00:00")))
        .when(F.length(text) == 16, F.concat(spaced, F.lit(":00")))
        .otherwise(spaced)
    )
    return F.when(is_iso_timestamp_text(text), F.concat(full, F.lit("Z")).try_cast("timestamp"))


def is_blank(c: Column | str) -> Column:
    """Non-null text that is empty or only Unicode white space."""
    value = _col(c)
    return value.isNotNull() & value.rlike(r"^(?U)[\s\x{1C}-\x{1F}]*$")


def canonical_text(c: Column | str) -> Column:
    """Lower-cased, underscores made spaces, white-space runs collapsed, trimmed."""
    return F.trim(F.regexp_replace(F.lower(_col(c)), _WHITESPACE_OR_UNDERSCORE, " "))


def canonical_value(c: Column | str, synonyms: Mapping[str, str] = SYNONYMS) -> Column:
    """canonical_text, then the whole value replaced by its synonym when it has one."""
    return recode(canonical_text(c), synonyms, on_miss="keep")


def null_tokens(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """The value, or null when it equals one of ``tokens`` exactly."""
    value = _col(c)
    return F.when(~value.isin(*tokens) | value.isNull(), value)


def iso_utc_text(c: Column | str) -> Column:
    """A timestamp as ISO text without a zone, in UTC, with microseconds."""
    return F.date_format(F.to_utc_timestamp(_col(c), F.current_timezone()),
                         "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
