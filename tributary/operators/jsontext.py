"""Decode JSON text into typed columns with strict JSON typing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from tributary.functions.jsonfields import json_object_fields, variant_bigint, variant_double, variant_string

_FIELDS = "__fields"


def typed_value(c: Column, data_type) -> Column:
    """A VARIANT value as ``data_type``; null when null or of another JSON type."""
    if isinstance(data_type, StringType):
        return variant_string(c)
    if isinstance(data_type, (LongType, IntegerType)):
        return variant_bigint(c).cast(data_type)
    if isinstance(data_type, DoubleType):
        return variant_double(c)
    raise TypeError(f"no strict JSON decoding for {data_type.simpleString()}")


def decode_json_text(
    df: DataFrame,
    text: Column,
    schema: StructType,
    keep: list[str] | None = None,
    extra: list[Column] | None = None,
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """Replace JSON text by the declared fields, keeping the ``keep`` columns in front.

    The text is parsed once. A field that is absent, null or of another JSON type is null; a null,
    empty, malformed or non-object text gives a row of nulls. ``extra`` columns are computed beside
    the parse (from the same input row); ``rename`` gives a field another output name.
    """
    rename = rename or {}
    keep = keep or []
    names = [f.name for f in schema.fields]
    parsed = df.select(*keep, json_object_fields(text, names).alias(_FIELDS), *(extra or []))
    typed = [typed_value(F.col(_FIELDS)[f.name], f.dataType).alias(rename.get(f.name, f.name)) for f in schema.fields]
    others = [c for c in parsed.columns if c not in keep and c != _FIELDS]
    # As a generated row the fields are computed once; a filter on them would repeat the parse otherwise.
    return parsed.select(*keep, F.inline(F.array(F.struct(*typed))), *others)
