"""Approximate and snapshot-derived reports against exact computations on the medium tables."""

import datetime as dt
import math

from pyspark.sql import functions as F
from strata.operators.ingest import to_bronze
from strata.plans import common, monitoring, reports
from strata.sources import tables


def test_approx_distinct_users_within_bounds(spark, sf_medium):
    silver = common.silver(spark, sf_medium)
    exact = {r["event_date"]: r["n"] for r in silver.groupBy("event_date").agg(F.count_distinct("user_id").alias("n")).collect()}
    approx = {r["event_date"]: r["users_approx"] for r in reports.approx_distinct_users_by_day(spark, sf_medium).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        if n <= 100:
            assert approx[day] == n
        assert abs(approx[day] - n) <= 0.05 * n


def test_approx_lag_quantiles_rank_error(spark, sf_medium):
    got = {r["event_type"]: r for r in monitoring.approx_lag_quantiles(spark, sf_medium).collect()}
    bronze = to_bronze(tables.change_feed(spark, sf_medium), common.FULL_LOAD, carry=["arrived_at"])
    lags = (
        bronze.where(F.col("event_type").isNotNull() & F.col("updated_at").isNotNull())
        .select("event_type", ((F.unix_micros("arrived_at") - F.unix_micros("updated_at")) / 1e6).alias("lag"))
        .groupBy("event_type").agg(F.sort_array(F.collect_list("lag")).alias("lags"))
        .collect()
    )
    for row in lags:
        values, n = row["lags"], len(row["lags"])
        assert got[row["event_type"]]["rows"] == n
        for name, p in (("p50_s", 0.5), ("p90_s", 0.9), ("p99_s", 0.99)):
            estimate = got[row["event_type"]][name]
            target = max(1, math.ceil(p * n))
            low = sum(v < estimate for v in values) + 1
            high = sum(v <= estimate for v in values)
            assert low - 0.01 * n <= target <= high + 0.01 * n, (row["event_type"], name)


def test_heavy_hitters_exact_shares(spark, sf_medium):
    feed = tables.change_feed(spark, sf_medium).where(F.col("user_id").isNotNull())
    total = feed.count()
    exact = {r["user_id"]: r["count"] / total for r in feed.groupBy("user_id").count().collect()}
    got = {r["user_id"]: r for r in monitoring.heavy_hitter_users(spark, sf_medium).collect()}
    assert {u for u, s in exact.items() if s >= 0.012} <= set(got)
    assert all(exact[u] >= 0.008 for u in got)


def test_sampled_null_profile_within_bound(spark, sf_medium):
    silver = common.silver(spark, sf_medium)
    n = silver.count()
    exact = {c: silver.where(F.col(c).isNull()).count() / n for c in ("user_id", "event_type", "event_timestamp")}
    for r in reports.sampled_null_profile(spark, sf_medium).collect():
        p, m = exact[r["column_name"]], r["sampled_rows"]
        assert abs(r["null_percent_est"] - 100 * p) <= 300 * math.sqrt(p * (1 - p) / m) + 0.1
