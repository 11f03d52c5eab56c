"""Reports over current state, each a job over a data folder.

Every function takes ``(spark, data_dir)``, builds current state from the whole
change feed in the folder and returns the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import activity, approx, features, quality, sessions
from strata.plans import common


def daily_event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live events and distinct users per day and event type."""
    return activity.daily_event_type_counts(common.silver(spark, data_dir))


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and day: events, clicks, purchases, first and last event time."""
    return activity.user_daily_activity(common.silver(spark, data_dir))


def top_pages_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most clicked pages per day, from the kept version of each click."""
    return activity.top_pages_by_day(common.silver(spark, data_dir, extra_columns=["page"]))


def top_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred users with most live events and their share of all events."""
    state = common.silver(spark, data_dir)
    total = state.count()
    return activity.top_active_users(state, total)


def user_purchase_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, total and largest amount per user from the latest purchase versions."""
    return activity.user_purchase_value(common.silver(spark, data_dir, extra_columns=["amount"]))


def conversion_funnel_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily viewers, carters, buyers and users who did all three."""
    return activity.conversion_funnel_by_day(common.silver(spark, data_dir))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by first active week, counted in each later week."""
    return activity.weekly_retention_cohorts(common.silver(spark, data_dir))


def hourly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live events and users by weekday and UTC hour."""
    return activity.hourly_activity_profile(common.silver(spark, data_dir))


def freshness_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Silver partition: rows, latest event and change time, stale days."""
    return activity.freshness_by_partition(common.silver(spark, data_dir), common.SNAPSHOT_DAY)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of live events split by more than thirty minutes of inactivity."""
    return sessions.user_sessions(common.silver(spark, data_dir))


def session_summary_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sessions, users, mean events and duration, single-event sessions."""
    return sessions.session_summary_by_day(sessions.user_sessions(common.silver(spark, data_dir)))


def inter_event_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: count, min, mean and max seconds between consecutive live events."""
    return sessions.inter_event_gaps(common.silver(spark, data_dir))


def duplicate_event_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (user, time) groups behind the quality report's duplicate count."""
    return quality.duplicate_groups(common.silver(spark, data_dir))


def approx_distinct_users_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct live users per day from HLL sketches."""
    return approx.approx_distinct_users_by_day(common.silver(spark, data_dir))


def sampled_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL shares of the checked columns estimated from a 10% sample of current state."""
    return quality.null_profile_sample(common.silver(spark, data_dir), fraction=0.1)


def clicks_vs_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click and purchase counts per user from the 2024-05-15 snapshot."""
    gold = features.user_features(common.silver(spark, data_dir), common.SNAPSHOT_DAY)
    return features.clicks_vs_purchases(gold, common.SNAPSHOT_DAY)


def recent_event_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most recent event time and type from the 2024-05-15 snapshot."""
    gold = features.user_features(common.silver(spark, data_dir), common.SNAPSHOT_DAY)
    return features.recent_event_snapshot(gold, common.SNAPSHOT_DAY)


def recency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per days-since-last-event value in the 2024-05-15 snapshot."""
    gold = features.user_features(common.silver(spark, data_dir), common.SNAPSHOT_DAY)
    return features.recency_distribution(gold, common.SNAPSHOT_DAY)


def user_activity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user 7- and 28-day event, click and purchase counts before 2024-05-15."""
    return features.activity_windows(common.silver(spark, data_dir), common.SNAPSHOT_DAY)
