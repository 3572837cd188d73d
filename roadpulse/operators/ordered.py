"""Order-dependent operators that stay distributed when one key is hot.

A window function partitioned by a key alone sends every row of that key to
one task; with one sensor or file holding a large share of all rows that task
becomes the whole job.  The helpers here partition by (key, bucket), where the
bucket is a range of the ordering column, and stitch the buckets together
through a per-bucket summary that holds one row per (key, bucket).  Only that
summary is ordered per key, and it is small: its size is the number of buckets,
not the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_order_bucket"


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 bucket: Column, values: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` for each of ``values``: that value on the previous row of
    the same ``keys`` in ``order`` (null on a key's first row).

    ``bucket`` must not decrease along ``order`` within a key.
    """
    packed = F.struct(*_cols(values))
    data = df.withColumn(_BUCKET, bucket).withColumn("_packed", packed)
    in_bucket = Window.partitionBy(*keys, _BUCKET).orderBy(*_cols(order))
    data = (data.withColumn("_prev", F.lag("_packed").over(in_bucket))
                .withColumn("_is_first", F.row_number().over(in_bucket) == 1))
    last = (data.groupBy(*keys, _BUCKET)
                .agg(F.max_by("_packed", F.struct(*_cols(order))).alias("_last")))
    across = Window.partitionBy(*keys).orderBy(_BUCKET)
    carry = last.select(*keys, _BUCKET, F.lag("_last").over(across).alias("_carry"))
    joined = data.join(carry, [*keys, _BUCKET], "left")
    prev = F.when(F.col("_is_first"), F.col("_carry")).otherwise(F.col("_prev"))
    joined = joined.withColumn("_prev_row", prev)
    for v in values:
        joined = joined.withColumn(prefix + v, F.col("_prev_row")[v])
    return joined.drop(_BUCKET, "_packed", "_prev", "_is_first", "_carry", "_prev_row")


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  bucket: Column, value: Column, out: str, kind: str = "sum",
                  include_current: bool = True) -> DataFrame:
    """Add ``out``: the running sum or max of ``value`` over the rows of the same
    ``keys`` up to this row in ``order`` (this row included unless
    ``include_current`` is false).  With no ``keys`` the order is global.
    """
    agg = {"sum": F.sum, "max": F.max}[kind]
    data = df.withColumn(_BUCKET, bucket).withColumn("_value", value)
    end = 0 if include_current else -1
    in_bucket = (Window.partitionBy(*keys, _BUCKET).orderBy(*_cols(order))
                 .rowsBetween(Window.unboundedPreceding, end))
    data = data.withColumn("_in_bucket", agg("_value").over(in_bucket))
    per_bucket = data.groupBy(*keys, _BUCKET).agg(agg("_value").alias("_bucket_total"))
    across = Window.orderBy(_BUCKET) if not keys else Window.partitionBy(*keys).orderBy(_BUCKET)
    across = across.rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, _BUCKET, agg("_bucket_total").over(across).alias("_carry"))
    joined = data.join(carry, [*keys, _BUCKET], "left")
    if kind == "sum":
        total = F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(F.col("_in_bucket"), F.lit(0))
    else:
        total = F.greatest(F.col("_carry"), F.col("_in_bucket"))
    return joined.withColumn(out, total).drop(_BUCKET, "_value", "_in_bucket", "_carry")


def time_bucket(ts: Column, seconds: int) -> Column:
    """Bucket number of a timestamp: whole ``seconds`` since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))


def id_bucket(value: Column, size: int) -> Column:
    """Bucket number of an ascending integer id in ranges of ``size``."""
    return F.floor(value / F.lit(size))
