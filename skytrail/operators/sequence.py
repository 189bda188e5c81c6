"""Order-dependent steps over keys that may be very hot.

Some steps need, for each row, what came before it in time within its key. A window partitioned by
the key alone sends a whole key to one task; one aircraft can hold a third of the data. These helpers
split each key into time buckets instead:

1. shuffle the rows once on (key, bucket) and look back inside the bucket;
2. reduce each bucket, before any shuffle, to the one row that later buckets need from it;
3. carry these rows forward over the key's buckets and join them to the rows on (key, bucket).

Work per task is bounded by the bucket size, not by the key size. A bucket of a few minutes spreads
a crowded hour over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_COL = "_bucket"


def time_bucket(micros: Column, bucket_seconds: float) -> Column:
    """Bucket number of an instant given in epoch microseconds (NULL stays first)."""
    width = int(bucket_seconds * 1_000_000)
    return F.coalesce(F.floor(micros / F.lit(width)), F.lit(-(2**62))).cast("long")


def previous_row(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    carry: dict[str, Column],
    bucket: Column,
) -> DataFrame:
    """Add ``_prev`` (a struct of the ``carry`` values) from the previous row of the key.

    ``order`` must sort rows the same way as the struct of its values does
    (ascending, NULLs first), so that the largest struct of a bucket is its
    last row. ``_prev`` is NULL for the key's first row. Keys must not be NULL.
    """
    names = [f"_o{i}" for i in range(len(order))]
    row = F.struct(*[o.alias(n) for o, n in zip(order, names)], *[v.alias(k) for k, v in carry.items()])
    staged = df.select("*", bucket.alias(BUCKET_COL), row.alias("_row"))
    inner = Window.partitionBy(*keys, BUCKET_COL).orderBy("_row")
    before = staged.groupBy(*keys, BUCKET_COL).agg(F.max("_row").alias("_last"))
    before = before.select(*keys, BUCKET_COL, F.lag("_last").over(Window.partitionBy(*keys).orderBy(BUCKET_COL)).alias("_before"))
    joined = staged.withColumn("_lag", F.lag("_row").over(inner)).join(before, [*keys, BUCKET_COL])
    prev = F.coalesce(F.col("_lag"), F.col("_before"))
    carried = F.when(prev.isNotNull(), F.struct(*[prev[c].alias(c) for c in carry]))
    return joined.select(*df.columns, carried.alias("_prev"))


def last_known(df: DataFrame, keys: list[str], time: Column, fields: list[str], bucket_seconds: float) -> DataFrame:
    """Fill each NULL of ``fields`` with the field's latest value in the key up to the row's ``time``.

    Every field is filled on its own. Of several values at that latest time the greatest counts; rows
    at the row's own time count too. What no earlier row has stays NULL. Keys must not be NULL.
    """
    staged = df.withColumn("_t", time).withColumn(BUCKET_COL, time_bucket(F.unix_micros("_t"), bucket_seconds))
    known = {f: F.max(F.when(F.col(f).isNotNull(), F.struct("_t", F.col(f).alias("value")))) for f in fields}
    so_far = Window.partitionBy(*keys, BUCKET_COL).orderBy("_t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy(BUCKET_COL).rowsBetween(Window.unboundedPreceding, -1)
    buckets = staged.groupBy(*keys, BUCKET_COL).agg(*(k.alias(f) for f, k in known.items()))
    before = buckets.select(*keys, BUCKET_COL, *(F.max(f).over(earlier).alias(f"_before_{f}") for f in fields))
    local = staged.withColumns({f"_local_{f}": k.over(so_far) for f, k in known.items()})
    filled = {f: F.coalesce(f, F.col(f"_local_{f}.value"), F.col(f"_before_{f}.value")) for f in fields}
    return local.join(before, [*keys, BUCKET_COL]).select(*((filled[c] if c in fields else F.col(c)).alias(c) for c in df.columns))
