"""Join a large DataFrame to a lookup table on a potentially skewed key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicferry import settings
from topicferry.paths import checkpointed

_ROW_OVERHEAD_BYTES = 48

# Keep salt buckets smaller than one task's share of rows, since several can hash to the same task.
_SALT_BUCKETS_PER_TASK = 8


def fits_broadcast(df: DataFrame) -> bool:
    """Scan the DataFrame and return whether its estimated size is within the broadcast limit."""
    row_bytes = f"octet_length(to_json(struct(*))) + {_ROW_OVERHEAD_BYTES}L"
    total_bytes = df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
    return total_bytes <= settings.get_broadcast_limit(df.sparkSession)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: str = "msg_offset",
) -> DataFrame:
    """Perform an inner or left join without shuffling all rows of a hot key to one task.

    A lookup table that ``fits_broadcast`` is broadcast to avoid a shuffle. Otherwise, hot keys are
    salted and only their lookup rows are replicated. The salt is derived from the high-cardinality
    column ``spread_by``, so it is deterministic across task retries. The lookup table is evaluated
    twice; checkpoint it first if it is expensive to compute.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(on), how)

    key_hash = F.xxhash64(*on).alias("key_hash")
    hot_keys = F.broadcast(_find_hot_keys(df.select(key_hash)))
    num_buckets = F.coalesce("pieces", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_bucket_counts = side.select("*", key_hash).join(
            hot_keys, "key_hash", "left"
        )
        return with_bucket_counts.withColumn("salt", salt).drop("key_hash", "pieces")

    salted_df = add_salt(df, F.pmod(F.hash(spread_by), num_buckets))
    salted_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    return salted_df.join(salted_lookup.hint("merge"), [*on, "salt"], how).drop("salt")


def _find_hot_keys(key_hashes: DataFrame) -> DataFrame:
    """Return the keys that need more than one salt bucket, with the bucket count in ``pieces``.

    There are at most ``_SALT_BUCKETS_PER_TASK`` hot keys per task, regardless of input size.
    """
    num_partitions = int(
        key_hashes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts = checkpointed(key_hashes.groupBy("key_hash").count())
    total_rows = key_counts.agg(F.sum("count")).first()[0] or 0
    rows_per_bucket = total_rows // (num_partitions * _SALT_BUCKETS_PER_TASK) + 1
    num_buckets = F.ceil(F.col("count") / rows_per_bucket).alias("pieces")
    return key_counts.filter(F.col("count") > rows_per_bucket).select(
        "key_hash", num_buckets
    )
