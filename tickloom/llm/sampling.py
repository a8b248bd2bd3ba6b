"""Fixed-size sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(
    df: DataFrame, key_col: str, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample up to `max_rows` rows by hashing `key_col`, independently of partitioning.

    Rows are prefiltered so that about twice `max_rows` reach the final sort at any input size.
    """
    key_hash = F.pmod(F.xxhash64(key_col, F.lit(seed)), F.lit(2**53))
    fraction = (2 * max_rows + 32) / max(df.count(), 1)
    return (
        df.filter(key_hash < fraction * 2**53)
        .orderBy(key_hash, key_col)
        .limit(max_rows)
    )
