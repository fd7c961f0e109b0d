"""Select the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key.

    Uses an aggregation instead of a window to handle skew: each task shuffles one candidate per
    key, so a hot key costs no more than any other.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    # Spark sorts by the grouping columns using a fast comparison of their first eight bytes.
    # Grouping by a hash first keeps that effective for keys with a common prefix.
    grouped = df.groupBy(F.xxhash64(*keys), *keys)
    latest = grouped.agg(F.max(F.struct(*order_by, *other_columns)).alias("winner"))
    return latest.select(*keys, "winner.*").select(*df.columns)
