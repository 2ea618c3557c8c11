"""Strict JSON decoding into Spark's VARIANT type.

``try_parse_json`` reads one JSON value and ignores whatever follows it, so ``{"a":1} x``
would pass. ``parse_json_strict`` also parses the text as the only element of an array
and as the value of an object key; garbage after the first value breaks at least one of
the two wrappers, so together the three parses accept exactly the standard grammar
(surrounding JSON white space allowed). A repeated object key keeps its last value.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ferryman.functions.columns import _col, let

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Make JSON parsing keep the last value of a repeated key instead of failing."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_strict(text: Column | str) -> Column:
    """VARIANT of a standard JSON text, or SQL NULL when the text is null or invalid.
    A JSON ``null`` gives a variant null, not SQL NULL."""
    def strict(t: Column) -> Column:
        as_element = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
        as_member = F.try_parse_json(F.concat(F.lit('{"k":'), t, F.lit("}")))
        return let(F.try_parse_json(t), lambda value: F.when(
            value.isNotNull() & as_element.isNotNull() & as_member.isNotNull(), value))
    return let(_col(text), strict)


def json_kind(variant: Column) -> Column:
    """'object', 'array', 'string', 'number', 'boolean' or 'null' for a variant; SQL
    NULL for SQL NULL (for example a missing field)."""
    return let(F.schema_of_variant(variant), lambda schema: (
        F.when(schema.isNull(), F.lit(None).cast("string"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    ))


def field(variant: Column, name: str) -> Column:
    """The raw variant of an object field; SQL NULL when the field is missing."""
    return F.try_variant_get(variant, f"$['{name}']", "variant")
