"""Serialise rows for consumers that accept only text and JSON."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, TimestampNTZType, TimestampType

from tickloom.functions.numbers import finite_or_null
from tickloom.functions.times import format_timestamp, format_precise_timestamp

# Trigger interval at which a streaming job runs a micro-batch and publishes its results.
PUBLISH_SECONDS = 5


def format_time_columns(df: DataFrame) -> DataFrame:
    """Format every timestamp- or date-typed column as a UTC string, keeping fractional seconds."""
    formatted_columns = {}
    for field in df.schema:
        if field.dataType == TimestampType():
            formatted_columns[field.name] = format_precise_timestamp(field.name)
        elif field.dataType in (TimestampNTZType(), DateType()):
            formatted_columns[field.name] = F.col(field.name).cast("string")
    return df.withColumns(formatted_columns)


def to_json_records(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Format `fields` for publishing and add `body`, a JSON object of exactly those fields.

    Timestamps become second-precision strings, non-finite numbers become null, and nulls are kept.
    """

    def format_field(name: str) -> Column:
        data_type = df.schema[name].dataType
        if data_type == TimestampType():
            return format_timestamp(name)
        return finite_or_null(name) if data_type == DoubleType() else F.col(name)

    body = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return df.withColumns({name: format_field(name) for name in fields}).withColumn(
        "body", body
    )
