"""Strict parsing of JSON objects.

``from_json`` stops after the first value, so on its own it accepts ``{"a": 1} junk``. To detect
trailing content, the input is wrapped in an array and followed by a sentinel. The sentinel parses
as the second element only if the input is exactly one value. It is random, so input cannot forge it.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import DataType, StructType

from headwire.functions.reuse import prevent_recomputation

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_SENTINEL = f"seal{secrets.token_hex(12)}"


def with_json_object(
    df: DataFrame, output_col: str, text: Column, schema: str
) -> DataFrame:
    """Parse ``text`` into ``output_col``; null unless it is a single object matching ``schema``.

    ``schema`` is a ``STRUCT<...>`` or a ``MAP<STRING, STRING>``.
    """
    is_struct = schema.startswith("STRUCT")
    element_schema = (
        f"{schema.removesuffix('>')}, {_SENTINEL}: STRING>" if is_struct else schema
    )
    envelope = from_json(
        concat(lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":""}}]}}')),
        f"{_SENTINEL} ARRAY<{element_schema}>, broken STRING",
        _STRICT_JSON_OPTIONS,
    )
    elements = col(output_col)[_SENTINEL]
    is_valid = isnull(f"{output_col}.broken") & isnotnull(get(elements, 1)[_SENTINEL])
    value = elements[0].dropFields(_SENTINEL) if is_struct else elements[0]
    return df.withColumn(output_col, prevent_recomputation(envelope)).withColumn(
        output_col, when(is_valid, value)
    )


def parse_array_lenient(text: Column, key: str, element_schema: str) -> Column:
    """Parse the array under ``key`` of a valid JSON object, with null for schema mismatches.

    Each nesting level is read as raw text and parsed separately. A string value could itself
    contain JSON, so types are detected from a copy with escape sequences masked, in which only
    real objects still contain quotes.
    """

    def parse_value(raw: Column, masked: Column, data_type: DataType) -> Column:
        if not isinstance(data_type, StructType):
            return raw
        string_schema = ", ".join(f"{field} STRING" for field in data_type.names)
        values = from_json(raw, string_schema)
        masked_values = from_json(masked, string_schema)
        fields = (
            parse_value(
                values[name], masked_values[name], data_type[name].dataType
            ).alias(name)
            for name in data_type.names
        )
        return when(coalesce(masked, raw).rlike(r'^\{\s*"'), struct(*fields))

    raw_items, masked_items = (
        from_json(json_text, f"{key} ARRAY<STRING>")[key]
        for json_text in (text, regexp_replace(text, r"\\.", "_"))
    )
    data_type = DataType.fromDDL(element_schema)
    return zip_with(
        raw_items,
        coalesce(masked_items, raw_items),
        lambda raw, masked: parse_value(raw, masked, data_type),
    )
