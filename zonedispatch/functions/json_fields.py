"""Checks on JSON request bodies, kept inside Spark's variant functions.

A body is parsed once with ``try_parse_json``, if it can be an object at all. Each field's JSON type is read
with ``schema_of_variant``: BIGINT only for an integer literal without fraction
or exponent that fits 64 bits, STRING, BOOLEAN, VOID for JSON null, and SQL
NULL when the key is absent. Spark's parsers stop after the first JSON value,
so a separate check makes sure nothing but white space follows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space around a body.
_SPACE = " \t\n\r"
# A JSON string literal, escapes included, matched without backtracking.
_STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'

# JSON type that each kind of field must carry.
FIELD_TYPES = {"id": "BIGINT", "string": "STRING", "boolean": "BOOLEAN", "time": "STRING"}
# SQL type a field is read as.
SQL_TYPES = {"id": "bigint", "string": "string", "boolean": "boolean", "time": "string"}


def trimmed(body: Column) -> Column:
    return F.btrim(body, F.lit(_SPACE))


def _ends_after_first_value(text: Column) -> Column:
    """True when the brackets of the first JSON value close at the text's last bracket."""
    brackets = F.regexp_replace(F.regexp_replace(text, _STRING_LITERAL, '""'), r"[^\[\]{}]", "")
    chars = F.split(brackets, "")
    start = F.struct(F.lit(0).alias("d"), F.lit(0).alias("i"), F.lit(-1).alias("z"))

    def step(acc, c):
        depth = acc["d"] + F.when(c.isin("{", "["), 1).otherwise(-1)
        first_zero = F.when((acc["z"] < 0) & (depth == 0), acc["i"]).otherwise(acc["z"])
        return F.struct(depth.alias("d"), (acc["i"] + 1).alias("i"), first_zero.alias("z"))

    return F.aggregate(chars, start, step, lambda acc: acc["z"] == acc["i"] - 1)


def parse_object(body: Column) -> Column:
    """The body as a variant if it is exactly one JSON object, else null."""
    text = trimmed(body)
    # An object whose first closing brace is the last character needs no look at its brackets.
    single = text.endswith("}") & ((F.instr(text, "}") == F.length(text)) | _ends_after_first_value(text))
    # Only an object starts with a brace, so the text alone decides what is worth parsing, once.
    return F.when(text.startswith("{") & single, F.try_parse_json(text))


def field_type(obj: Column, name: str) -> Column:
    """JSON type of one top-level key: BIGINT, STRING, BOOLEAN, VOID (null) or null if absent."""
    return F.schema_of_variant(F.try_variant_get(obj, f"$.{name}", "variant"))


def field_value(obj: Column, name: str, kind: str) -> Column:
    return F.try_variant_get(obj, f"$.{name}", SQL_TYPES[kind])
