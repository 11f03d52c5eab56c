"""Exact nearest-rank percentiles per group, without sorting a whole group in one task.

The nearest-rank p-th percentile of n values is the value at sorted position
ceil(p * n / 100): the smallest value with at least p percent of values at or
below it.  A window ordered over a whole group would sort a hot group in a
single task, and Spark's exact ``percentile`` keeps every distinct value of a
group in memory.  Here:

1. values are counted per (group, fixed-width bucket), pre-aggregated per task;
2. a running count over the buckets (one row per non-empty bucket, a size
   bounded by the value range, not by the data) finds the bucket holding each
   target rank and the rank inside it;
3. only rows of those few buckets are ranked, to pick the exact value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _rank_for(percent: Column, n: Column) -> Column:
    # ceil(percent * n / 100) in integer arithmetic
    return F.floor((percent * n + F.lit(99)) / F.lit(100)).cast("long")


def nearest_rank_percentiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    percents: Mapping[str, int],
    bucket_width: float = 1.0,
) -> DataFrame:
    """One row per group with one column per named percent (integers 1-100).

    Rows with a NULL value are ignored; group keys must be non-NULL.
    """
    keys = list(groups)
    base = df.where(F.col(value).isNotNull()).select(
        *keys, F.col(value).alias("_v"), F.floor(F.col(value) / F.lit(bucket_width)).alias("_b")
    )
    buckets = base.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    cumulative = buckets.withColumn("_cum", F.sum("_c").over(running)).withColumn(
        "_n", F.sum("_c").over(whole)
    )
    wanted = F.array(
        *[F.struct(F.lit(name).alias("name"), F.lit(int(p)).alias("pct")) for name, p in percents.items()]
    )
    targets = cumulative.select(*keys, "_b", "_c", "_cum", "_n", F.explode(wanted).alias("_t")).withColumn(
        "_r", _rank_for(F.col("_t.pct"), F.col("_n"))
    )
    chosen = targets.where((F.col("_cum") - F.col("_c") < F.col("_r")) & (F.col("_r") <= F.col("_cum"))).select(
        *keys,
        "_b",
        F.col("_t.name").alias("_name"),
        (F.col("_r") - (F.col("_cum") - F.col("_c"))).alias("_local_rank"),
    )
    in_chosen = base.join(chosen, [*keys, "_b"])
    order = Window.partitionBy(*keys, "_name").orderBy("_v")
    picked = in_chosen.withColumn("_rn", F.row_number().over(order)).where(
        F.col("_rn") == F.col("_local_rank")
    )
    return picked.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_name") == name, F.col("_v"))).alias(name) for name in percents]
    )
