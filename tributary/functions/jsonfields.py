"""Strictly typed access to fields of JSON text.

``from_json`` alone is lenient: it turns a JSON number into text and a quoted special value into a
double. The pipelines need the opposite - a field whose JSON type is not the declared one counts as
missing. So the top-level fields are read by ``from_json`` as VARIANT values (one parse, JVM-side),
and each is kept only when its JSON type fits. Nested documents are parsed into one VARIANT and read
by path with the same checks.

The parsers also stop after the first value and take no notice of what follows it. So a text is parsed as the
first element of an array whose second element is a mark: whatever follows the value hides the mark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type names that schema_of_variant reports for JSON integers and for other JSON numbers.
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_FLOAT_TYPES = ["FLOAT", "DOUBLE"]

# Largest magnitude of epoch milliseconds whose microseconds still fit in a BIGINT.
MAX_EPOCH_MILLIS = 9_223_372_036_854_775


_MARK = "end of text"
# Numbers that are not finite and names in single quotes are no JSON, but accepted by default.
_STRICT = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def _once(value: Column, use) -> Column:
    """What ``use`` makes of ``value``, which is computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def parse_json(text: Column) -> Column:
    """Parse JSON text into a VARIANT; null for null, empty or malformed text, and for more than one value."""
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_MARK}"]')))
    return _once(parsed, lambda v: F.when(F.try_variant_get(v, "$[1]", "string") == _MARK, F.try_variant_get(v, "$[0]", "variant")))


def json_object_fields(text: Column, names: list[str], kind: str = "variant") -> Column:
    """The named top-level fields of a JSON object as a struct of VARIANT values, or of another type.

    A field that is absent is null. A text that is not one JSON object and nothing else gives null.
    """
    fields = "".join("`" + n.replace("`", "``") + f"`:{kind}," for n in names)
    marked = F.concat(F.lit("["), text, F.lit(f',{{"{_MARK}":true}}]'))
    parsed = F.from_json(marked, f"array<struct<{fields}`{_MARK}`:boolean>>", _STRICT)
    return _once(parsed, lambda both: F.when(F.get(both, 1)[_MARK], F.get(both, 0)))


def is_json_object(text: Column) -> Column:
    """True when the text is one well-formed JSON object and nothing else."""
    return json_object_fields(text, []).isNotNull()


def json_path(*parts: str | int) -> str:
    """A VARIANT path: names are object keys (dots allowed inside), integers are array positions;
    no parts is the whole value."""
    out = "$"
    for p in parts:
        out += f"[{p}]" if isinstance(p, int) else "['" + p.replace("'", "\\'") + "']"
    return out


def _path(name: str | tuple) -> str:
    return json_path(*name) if isinstance(name, tuple) else json_path(name)


def _field(v: Column, name: str | tuple) -> Column:
    return F.try_variant_get(v, _path(name), "variant")


def variant_type(c: Column) -> Column:
    """JSON type name of a VARIANT value (``STRING``, ``BIGINT``, ``DECIMAL(4,2)``, ``VOID`` for null)."""
    return F.schema_of_variant(c)


def _is_number(t: Column) -> Column:
    return t.isin(_INTEGER_TYPES + _FLOAT_TYPES) | t.startswith("DECIMAL")


def variant_string(c: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(variant_type(c) == "STRING", c.cast("string"))


def variant_bigint(c: Column) -> Column:
    """The value when it is a JSON integer that fits a BIGINT, else null."""
    return F.when(variant_type(c).isin(_INTEGER_TYPES), c.cast("bigint"))


def variant_double(c: Column) -> Column:
    """The value as a double when it is any JSON number (integers included), else null."""
    return F.when(_is_number(variant_type(c)), c.cast("double"))


def variant_text(c: Column) -> Column:
    """A string as is, a number or boolean as its JSON text, anything else null."""
    t = variant_type(c)
    return F.when(t == "STRING", c.cast("string")).when(_is_number(t) | (t == "BOOLEAN"), F.to_json(c))


def json_field_type(v: Column, name: str | tuple) -> Column:
    """JSON type name of field ``name`` of a parsed document ``v``."""
    return variant_type(_field(v, name))


def json_is_object(v: Column) -> Column:
    """True when a parsed value is a JSON object, false for any other parsed value, null when unparsed."""
    return variant_type(v).startswith("OBJECT")


def json_string(v: Column, name: str | tuple) -> Column:
    """Field ``name`` of a parsed document when it is a JSON string, else null."""
    return variant_string(_field(v, name))


def json_bigint(v: Column, name: str | tuple) -> Column:
    """Field ``name`` of a parsed document when it is a JSON integer that fits a BIGINT, else null."""
    return variant_bigint(_field(v, name))


def json_double(v: Column, name: str | tuple) -> Column:
    """Field ``name`` of a parsed document as a double when it is a JSON number, else null."""
    return variant_double(_field(v, name))


def json_number_or_text(v: Column, name: str | tuple) -> Column:
    """Field ``name`` of a parsed document as text: a string as is, a number or boolean as JSON text."""
    return variant_text(_field(v, name))
