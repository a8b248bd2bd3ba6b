"""Strict JSON parsing for tick lines, feed frames and other message bodies.

Input is valid only if it is exactly one complete JSON object. Unquoted NaN and Infinity parse as
numbers unless `non_finite` is False. A field of the wrong type becomes null without affecting the
others. These functions never raise on malformed input, and all of them support streaming.
"""

import secrets
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
    VariantType,
)

from tickloom.functions.columns import ColumnLike, as_column
from tickloom.functions.times import parse_iso_timestamp
from tickloom.schemas import TICK, make_frame_schema, make_schema

# The sentinel field name is random so that input cannot collide with it.
_END_SENTINEL = f"end{secrets.token_hex(8)}"
# The closing quote is optional, so that a truncated string is scanned only once.
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'

# When Spark returns nested JSON as text, it quotes NaN and Infinity and unquotes strings.
# Strings that would become ambiguous are temporarily escaped with a leading "~".
_AMBIGUOUS_STRING_PATTERN = r'(~*(?:NaN"|-?Infinity"|\{))'


def _add_sentinel_field(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType) and _END_SENTINEL not in data_type.names:
        return StructType(list(data_type)).add(_END_SENTINEL, StringType())
    return data_type


def _parse_with_sentinel(
    json_col: Column, data_type: DataType, non_finite: bool
) -> Column:
    """Parse the input wrapped in an array, followed by an object with the `_END_SENTINEL` field.

    Spark ignores anything after the first value it parses. The input was exactly one complete
    value only if the sentinel object is parsed as the second element.
    """
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(non_finite).lower(),
    }
    json_array = F.concat(F.lit("["), json_col, F.lit(f',{{"{_END_SENTINEL}":""}}]'))
    return F.from_json(json_array, ArrayType(_add_sentinel_field(data_type)), options)


def _rewrite_if_contains(text: Column, rewritten: Column, *substrings: str) -> Column:
    """Use `rewritten` only if `text` contains any of `substrings`, so most rows skip the regex."""
    return F.when(
        reduce(or_, (text.contains(substring) for substring in substrings)), rewritten
    ).otherwise(text)


def _evaluate_once(**columns: Column) -> Column:
    """Wrap the columns in a generator so that Spark doesn't re-evaluate them for each filter."""
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )


def _to_parse_schema(schema: StructType) -> StructType:
    """Map timestamp fields to strings, and string fields to variants to keep their JSON type."""
    parse_types = {TimestampType(): StringType(), StringType(): VariantType()}
    return make_schema(
        **{f.name: parse_types.get(f.dataType, f.dataType) for f in schema}
    )


def _reject_quoted_numbers(json_col: str, schema: StructType) -> Column:
    """Null out quoted NaN and Infinity in numeric fields, the only quoted numbers Spark accepts."""
    numeric_fields = [
        field.name for field in schema if isinstance(field.dataType, NumericType)
    ]
    if not numeric_fields:
        return F.col(json_col)
    pattern = rf'("(?:{"|".join(numeric_fields)})"\s*:\s*)"[+-]?(?:NaN|Infinity|INF)"'
    cleaned_json = F.regexp_replace(json_col, pattern, "$1null")
    return _rewrite_if_contains(
        F.col(json_col), cleaned_json, 'NaN"', 'Infinity"', 'INF"'
    )


def _cast_to_declared_types(parsed: Column, schema: StructType) -> dict[str, Column]:
    """Cast the fields of a struct parsed with `_to_parse_schema` to their declared types."""
    columns = {}
    for field in schema:
        value = parsed[field.name]
        if field.dataType == StringType():
            value = F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
        elif field.dataType == TimestampType():
            value = parse_iso_timestamp(value)
        columns[field.name] = value
    return columns


def is_json(json_col: ColumnLike, non_finite: bool = True) -> Column:
    """Check whether a string is exactly one JSON value of any type."""
    second_element = F.get(
        _parse_with_sentinel(as_column(json_col), StringType(), non_finite), 1
    )
    return F.coalesce(second_element.contains(_END_SENTINEL), F.lit(False))


def with_json_object(
    df: DataFrame,
    json_col: ColumnLike,
    data_type: DataType,
    output_col: str,
    non_finite: bool = True,
) -> DataFrame:
    """Parse `json_col` into the struct or map `output_col`; null unless it is a complete object."""
    document = F.when(
        F.get(output_col, 1)[_END_SENTINEL].isNotNull(), F.get(output_col, 0)
    )
    parsed_array = _evaluate_once(
        **{output_col: _parse_with_sentinel(as_column(json_col), data_type, non_finite)}
    )
    return df.select("*", parsed_array).withColumn(output_col, document)


def with_json_fields(df: DataFrame, json_col: str, schema: StructType) -> DataFrame:
    """Parse the string, numeric and ISO-8601 timestamp fields in `schema` from JSON into columns.

    `is_object` indicates whether the input was a complete object; if not, all fields are null.
    """
    cleaned_json = _reject_quoted_numbers(json_col, schema)
    parsed = F.col("_object")
    new_columns = {
        **_cast_to_declared_types(parsed, schema),
        "is_object": parsed.isNotNull(),
    }
    parsed_df = with_json_object(df, cleaned_json, _to_parse_schema(schema), "_object")
    return parsed_df.select(
        *df.drop(*new_columns).columns, _evaluate_once(**new_columns)
    )


def with_tick_fields(
    lines: DataFrame, json_col: str, schema: StructType = TICK
) -> DataFrame:
    """Parse each line into the tick fields in `schema` (all 13 by default)."""
    return with_json_fields(lines, json_col, schema).drop("is_object")


def with_payload_text(frames: DataFrame, json_col: ColumnLike = "value") -> DataFrame:
    """Parse raw frames and add `is_object`, `channel`, `payload_count` and `line`.

    `line` is the first element of the frame's `data` as single-line JSON, if it is an object.
    """
    raw_json = as_column(json_col)
    escaped = F.regexp_replace(raw_json, '"' + _AMBIGUOUS_STRING_PATTERN, '"~$1')
    escaped = _rewrite_if_contains(raw_json, escaped, 'NaN"', 'Infinity"', '"{', '"~')

    payload = F.get("_frame.data", 0)
    unescaped = F.regexp_replace(payload, '"(NaN|-?Infinity)"', "$1")
    unescaped = F.regexp_replace(unescaped, '"~' + _AMBIGUOUS_STRING_PATTERN, '"$1')
    unescaped = _rewrite_if_contains(payload, unescaped, 'NaN"', 'Infinity"', '"~')
    return (
        with_json_object(frames, escaped, make_frame_schema(StringType()), "_frame")
        .withColumns(
            {
                "is_object": F.col("_frame").isNotNull(),
                "channel": F.col("_frame.channel"),
                "payload_count": F.array_size("_frame.data"),
                "line": F.when(payload.startswith("{"), unescaped),
            }
        )
        .drop("_frame")
    )


def with_payload_fields(frames: DataFrame, schema: StructType) -> DataFrame:
    """Add each raw frame's `channel` and the `schema` fields of its first `data` element.

    `has_payload` indicates whether that element is an object. Most frames are parsed in one pass.
    The element is extracted and parsed separately only if `data` also contains non-objects.
    """
    parse_schema = _add_sentinel_field(_to_parse_schema(schema))
    data = F.col("_typed.data")
    cleaned_json = _reject_quoted_numbers("value", schema)
    parsed_df = with_json_object(
        frames, cleaned_json, make_frame_schema(parse_schema), "_typed"
    )
    parsed_df = parsed_df.withColumn("_unread", F.when(data.isNull(), F.col("value")))
    parsed_df = with_payload_text(parsed_df, "_unread")
    parsed_df = with_json_object(
        parsed_df, _reject_quoted_numbers("line", schema), parse_schema, "_cut_out"
    )
    payload = F.col("_payload")
    return parsed_df.withColumn(
        "_payload", F.coalesce(F.get(data, 0), "_cut_out")
    ).select(
        *frames.drop("channel", *schema.names).columns,
        F.coalesce("channel", "_typed.channel").alias("channel"),
        _evaluate_once(
            has_payload=payload.isNotNull(), **_cast_to_declared_types(payload, schema)
        ),
    )


def explode_field_types(df: DataFrame, json_col: str) -> DataFrame:
    """Return one row per top-level field of each complete object, with `field` and `json_type`.

    For duplicate keys, the last value is used.
    """
    # Prefix every string, including keys, with "~" so a value's first character gives its type.
    prefixed_json = F.regexp_replace(json_col, _JSON_STRING, '"~$1')
    keys = F.map_keys("_members")
    entries = F.map_entries("_members")

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_unique_keys = F.size(F.array_distinct(keys)) == F.size(keys)
    deduplicated_entries = F.when(has_unique_keys, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )
    first_char = F.substring("_member.value", 1, 1)
    json_type = (
        F.when(first_char.isNull(), "null")
        .when(first_char == "~", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return (
        with_json_object(
            df, prefixed_json, MapType(StringType(), StringType()), "_members"
        )
        .withColumn("_member", F.explode(deduplicated_entries))
        .withColumns(
            {"field": F.substr("_member.key", F.lit(2)), "json_type": json_type}
        )
        .drop("_members", "_member")
    )
