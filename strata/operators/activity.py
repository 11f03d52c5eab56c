"""Activity reports over current state.

All are aggregations Spark pre-aggregates per task.  Distinct-user counts are
computed as two explicit levels (first distinct (group, user), then count) so a
hot user or a hot day never materialises a per-group set in memory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.times import days_between, utc_hour, utc_weekday, week_start

CLICK, PURCHASE, VIEW, ADD_TO_CART = "click", "purchase", "view", "add_to_cart"


def _events_and_users(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows and distinct users per key: pre-aggregate by (keys, user) first."""
    per_user = df.groupBy(*keys, "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("events"),
        F.count(F.lit(1)).cast("bigint").alias("users"),
    )


def daily_event_type_counts(silver: DataFrame) -> DataFrame:
    """Live events and distinct users per (event_date, event_type)."""
    return _events_and_users(silver, ["event_date", "event_type"])


def hourly_activity_profile(silver: DataFrame) -> DataFrame:
    """Live events and users by ISO weekday and UTC hour."""
    timed = silver.where(F.col("event_timestamp").isNotNull()).select(
        utc_weekday("event_timestamp").cast("int").alias("weekday"),
        utc_hour("event_timestamp").alias("hour"),
        "user_id",
    )
    return _events_and_users(timed, ["weekday", "hour"])


def user_daily_activity(silver: DataFrame) -> DataFrame:
    """Per (user, day): events, clicks, purchases, first and last event time."""
    return silver.groupBy("user_id", "event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == CLICK).alias("clicks"),
        F.count_if(F.col("event_type") == PURCHASE).alias("purchases"),
        F.min("event_timestamp").alias("first_event_ts"),
        F.max("event_timestamp").alias("last_event_ts"),
    )


def top_pages_by_day(silver_with_page: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most clicked pages per day; ties by page in code-point order."""
    clicks = (
        silver_with_page.where(
            (F.col("event_type") == CLICK)
            & F.col("event_date").isNotNull()
            & F.col("page").isNotNull()
        )
        .groupBy("event_date", "page")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    order = Window.partitionBy("event_date").orderBy(F.col("clicks").desc(), F.col("page").asc())
    ranked = clicks.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("event_date", "rank", "page", "clicks")


def top_active_users(silver: DataFrame, total_rows: int, k: int = 100) -> DataFrame:
    """The ``k`` users with most live events and their share of all events.

    ``total_rows`` is the Silver row count (one scalar); the ranking itself is
    a distributed top-k (``TakeOrderedAndProject``), never a global sort.
    """
    per_user = silver.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    top = per_user.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(k)
    order = Window.orderBy(F.col("events").desc(), F.col("user_id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "user_id",
        F.col("events").cast("bigint").alias("events"),
        (F.col("events") / F.lit(float(total_rows)) if total_rows else F.lit(None).cast("double")).alias(
            "share"
        ),
    )


def user_purchase_value(silver_with_amount: DataFrame) -> DataFrame:
    """Purchase count, total and largest amount per user (latest versions only)."""
    return (
        silver_with_amount.where(F.col("event_type") == PURCHASE)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum("amount").alias("total_amount"),
            F.max("amount").alias("max_amount"),
        )
    )


def conversion_funnel_by_day(silver: DataFrame) -> DataFrame:
    """Per day: distinct viewers, carters, buyers and users who did all three."""
    per_user_day = (
        silver.where(F.col("event_date").isNotNull())
        .groupBy("event_date", "user_id")
        .agg(
            F.max(F.col("event_type") == VIEW).alias("viewed"),
            F.max(F.col("event_type") == ADD_TO_CART).alias("carted"),
            F.max(F.col("event_type") == PURCHASE).alias("bought"),
        )
    )
    return per_user_day.groupBy("event_date").agg(
        F.count_if("viewed").alias("viewers"),
        F.count_if("carted").alias("carters"),
        F.count_if("bought").alias("buyers"),
        F.count_if(F.col("viewed") & F.col("carted") & F.col("bought")).alias("full_funnel"),
    )


def weekly_retention_cohorts(silver: DataFrame) -> DataFrame:
    """Users by first active ISO week, counted in each later week they were active.

    Rows are first reduced to distinct (user, week) pairs, so the per-user
    window sees at most one row per week, however active the user is.
    """
    user_weeks = (
        silver.where(F.col("event_date").isNotNull())
        .select("user_id", week_start("event_date").alias("week"))
        .distinct()
    )
    with_cohort = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    counts = with_cohort.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users"))
    sized = counts.withColumn(
        "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
    )
    return sized.select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.col("active_users").cast("bigint").alias("active_users"),
    )


def freshness_by_partition(silver: DataFrame, as_of: dt.date) -> DataFrame:
    """Per Silver partition: rows, latest event and change time, days since the last change."""
    return (
        silver.groupBy("event_type", "event_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.max("event_timestamp").alias("max_event_timestamp"),
            F.max("updated_at").alias("max_updated_at"),
        )
        .withColumn("stale_days", days_between(as_of, "max_updated_at"))
    )
