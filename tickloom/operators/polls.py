"""Parse the loosely typed responses to dashboard polling requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickloom.functions.numbers import number_from_text
from tickloom.functions.times import time_from_clock
from tickloom.operators.parsing import with_json_object
from tickloom.schemas import make_schema


def is_successful_poll() -> Column:
    """Check whether a poll received a response with a 2xx HTTP status."""
    return F.coalesce(F.col("http_status").between(200, 299), F.lit(False))


def with_snapshot_fields(polls: DataFrame, *fields: str) -> DataFrame:
    """Parse `fields` from each successful response: `timestamp`, or quoted or unquoted numbers.

    A field is null if it is missing or invalid, the poll failed, or the body is not an object.
    As in a browser, a body containing an unquoted NaN or Infinity is invalid JSON.
    """

    def parse_field(name: str) -> Column:
        parser = time_from_clock if name == "timestamp" else number_from_text
        return parser(F.col("_body")[name])

    string_schema = make_schema(**dict.fromkeys(fields, StringType()))
    return (
        with_json_object(
            polls,
            F.when(is_successful_poll(), F.col("body")),
            string_schema,
            "_body",
            non_finite=False,
        )
        .withColumns({name: parse_field(name) for name in fields})
        .drop("_body")
    )
