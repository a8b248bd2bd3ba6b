"""The JSON Lines format: UTF-8 files with one JSON object per line.

Files written in parallel are unordered, so this library starts each object with its arrival
sequence number, `seq`. Plain lines from other sources are numbered on read; see `sources.arrival`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnLike, as_column
from tickloom.functions.numbers import is_finite
from tickloom.schemas import TICK_FIELDS, TICK_NUMERIC_FIELDS

_LEADING_SEQ = r'^\{"seq":(-?\d+)(?:,|(?=\}))'
_QUOTED_NON_FINITE = rf'("(?:{"|".join(TICK_NUMERIC_FIELDS)})":)"(NaN|-?Infinity)"'
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def serialise_tick() -> Column:
    """Serialise a tick as a lossless JSON line, with explicit nulls and unquoted NaN/Infinity."""
    line = F.to_json(F.struct("seq", *TICK_FIELDS), _LOSSLESS_JSON_OPTIONS)
    all_finite = is_finite(F.least(*TICK_NUMERIC_FIELDS)) & is_finite(
        F.greatest(*TICK_NUMERIC_FIELDS)
    )
    return F.when(all_finite, line).otherwise(
        F.regexp_replace(line, _QUOTED_NON_FINITE, "$1$2")
    )


def prepend_seq(seq: ColumnLike, payload: ColumnLike) -> Column:
    """Insert `seq` as the first member of a compact JSON object."""
    members = F.substr(payload, F.lit(2))
    separator = F.when(members == "}", "").otherwise(",")
    return F.concat(F.lit('{"seq":'), as_column(seq).cast("string"), separator, members)


def strip_leading_seq(line: ColumnLike) -> Column:
    """Remove the leading `seq` member from a JSON line."""
    return F.regexp_replace(line, _LEADING_SEQ, "{")


def extract_leading_seq(line: ColumnLike) -> Column:
    """Return the leading `seq` of a JSON line, or null if there is none."""
    return F.regexp_extract(line, _LEADING_SEQ, 1).try_cast("long")
