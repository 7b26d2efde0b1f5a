"""Column predicates shared by the operators.

Text tests are case-sensitive substring or equality tests. A null field never passes
a test, negated ones included, so every predicate is wrapped to turn null into false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def definitely(cond: Column) -> Column:
    """``cond`` with null read as false."""
    return F.coalesce(cond, F.lit(False))


def has_text(col: Column, text: str) -> Column:
    """True when ``col`` contains ``text``; false for null."""
    return definitely(col.contains(text))


def lacks_text(col: Column, text: str) -> Column:
    """True when ``col`` is non-null and does not contain ``text``."""
    return definitely(~col.contains(text))


def is_preemption(payload: Column) -> Column:
    """A scheduled-event response mentions a preemption: raw text holds ``Preempt``.

    The response is not parsed, so the word counts in an event type, a description or
    anywhere else; lower-case ``preempt`` does not count.
    """
    return has_text(payload, "Preempt")


def nonblank(col: Column) -> Column:
    """Non-null and not the empty string."""
    return definitely((col.isNotNull()) & (col != F.lit("")))


def or_default(col: Column, default: str) -> Column:
    """Replace a null or empty argument with its default; other values stay exact."""
    return F.coalesce(F.nullif(col, F.lit("")), F.lit(default))


# JSON documents are read into structs whose leaves are VARIANT values, which keep their type.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The instants that Spark's timestamps stand for, in epoch seconds: the years 1 to 9999.
_FIRST_SECOND, _LAST_SECOND = -62_135_596_800, 253_402_300_799


def json_object(text: Column, fields: str) -> Column:
    """``text`` as a struct of ``fields`` when it is exactly one JSON object, else null.

    ``fields`` lists names and types, e.g. ``name variant, compute struct<sku variant>``. Of a
    repeated key the last value counts; other keys are skipped. A value that doesn't fit its
    type gives null for that field alone.

    The parser stops after the first value. So the text is parsed as the first of two array
    elements, the second holding the text's hash: whatever follows the object keeps the hash
    from its place, and no text holds its own hash.
    """
    own = F.xxhash64(text)
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(',{"":'), own.cast("string"), F.lit("}]")),
                       f"array<struct<{fields}, `` bigint>>", _STRICT)
    # a lambda's argument is evaluated once, however often it is used
    return F.get(F.transform(F.array(pair), lambda found: F.when(
        definitely((F.size(found) == 2) & (F.get(found, F.lit(1))[""] == own)),
        F.get(found, F.lit(0)))), F.lit(0))


def _is_number(value: Column) -> Column:
    return definitely(F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"))


def json_string(value: Column) -> Column:
    """The VARIANT's text when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_string_at(value: Column, path: str) -> Column:
    """The text at JSON ``path`` (e.g. ``$.a[0].b``) when it is a string; else null."""
    return json_string(F.try_variant_get(value, path, "variant"))


def json_text_or_number(value: Column, name: str, text: Column) -> Column:
    """Key ``name``'s JSON string, or its JSON number as written in ``text``; else null.

    A VARIANT keeps a number's value but not its zeros or exponent. Numbers other than plain
    integers are rare here, so only those are looked up in the text, by key and value.
    """
    written = F.regexp_extract_all(text, F.lit(f'"{name}"\\s*:\\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(written, lambda number: number.try_cast("double") == value.cast("double"))
    kind = F.schema_of_variant(value)
    return (F.when(kind.isin("STRING", "BIGINT"), value.cast("string"))
            .when(_is_number(value), F.coalesce(F.try_element_at(same, F.lit(-1)), value.cast("string"))))


def json_number_or_numeral(value: Column) -> Column:
    """The JSON number, or the number that a JSON string spells; else null."""
    text, whole = F.trim(value.cast("string")), F.schema_of_variant(value) == "BIGINT"
    numeral = text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    taken = (F.schema_of_variant(value) == "STRING") | _is_number(value)
    return (F.when(whole, value.cast("bigint").cast("decimal(38,18)"))  # most are, and need no text
            .when(taken, F.when(numeral, text.try_cast("decimal(38,18)"))))


def json_time(value: Column) -> Column:
    """The instant: a string that begins with a full date, or integer epoch seconds.

    Numbers beyond the years 1 to 9999, such as epoch times in microseconds, give null.
    """
    kind, text = F.schema_of_variant(value), value.cast("string")
    dated = text.rlike(r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}")
    seconds = value.cast("bigint")
    return (F.when(kind == "STRING", F.when(dated, text.try_cast("timestamp")))
            .when(kind == "BIGINT", F.when(seconds.between(_FIRST_SECOND, _LAST_SECOND),
                                           F.timestamp_seconds(seconds))))


def json_number(value: Column) -> Column:
    """The VARIANT as a double when it is a JSON number, else null."""
    return F.when(_is_number(value), value.cast("double"))
