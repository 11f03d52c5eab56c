"""Approximate aggregates for cheap dashboards at scale.

Sketches merge across tasks, so skewed groups cost no more than others and
memory per group is fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.times import MICROS_PER_SECOND
from strata.operators.ingest import change_time

# HLL sketch size (log2 of buckets): about 1.6% standard error, and exact in
# practice for small sets because the sketch keeps a list of hashes until it
# fills up.
HLL_LG_K = 14


def approx_distinct_users_by_day(silver: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct users per event day, from mergeable HLL sketches.

    Sketches pass over empty text, so users are counted with a letter before them.
    """
    return silver.groupBy("event_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("u"), "user_id"), lg_k)).cast("double").alias("users_approx")
    )


def approx_lag_quantiles(feed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per event type: exact row count and approximate p50/p90/p99 delivery lag.

    ``percentile_approx`` keeps a fixed-size summary per group whose rank error
    is at most ``1 / accuracy`` of the group's rows.
    """
    lag = (F.unix_micros("arrived_at") - F.unix_micros("updated_at")) / F.lit(float(MICROS_PER_SECOND))
    lags = feed.select("event_type", change_time().alias("updated_at"), "arrived_at").where(
        F.col("event_type").isNotNull() & F.col("updated_at").isNotNull()
    ).select("event_type", lag.alias("lag_s"))
    q = F.percentile_approx("lag_s", [0.5, 0.9, 0.99], accuracy)
    return lags.groupBy("event_type").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "event_type",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("q")[0].alias("p50_s"),
        F.col("q")[1].alias("p90_s"),
        F.col("q")[2].alias("p99_s"),
    )


def heavy_hitters(feed: DataFrame, total_rows: int, min_share: float = 0.01) -> DataFrame:
    """Users whose share of change records is at least ``min_share``.

    Counts per user are exact: a map-side-combined ``groupBy`` costs one
    shuffle of partial counts, so no sketch is needed for the estimate.
    ``total_rows`` is the number of records with a user (one scalar).
    """
    per_user = feed.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    threshold = min_share * total_rows
    return per_user.where(F.col("rows") >= F.lit(threshold)).select(
        "user_id",
        F.col("rows").cast("double").alias("rows_est"),
        (F.col("rows") / F.lit(float(total_rows) if total_rows else None)).alias("share_est"),
    )
