"""Change-data resolution: from the Bronze change log to current state.

Latest wins per ``pk``: the greatest ``updated_at`` (NULL last), then a delete
before an update before an insert before any unknown code, then the greatest
``feature_hash``.  The winner is kept even when it is a delete, and only then
are tombstones (``op`` exactly ``'D'``) removed, so an older update can never
revive a deleted event.

Resolution is one ``groupBy('pk')`` with ``max_by`` over a struct key: Spark
combines map-side before the shuffle, so repeated copies of a hot key collapse
to one row per task instead of all landing on one reducer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.changes import is_delete, op_rank, version_key
from strata.functions.hashing import packed_hash, unpacked_hash
from strata.functions.times import parse_utc_time, utc_date
from strata.schemas import SILVER

REQUIRED_FIELDS = ("user_id", "event_type")
#: Columns that are shuffled as bytes.
HASHES = ("pk", "feature_hash")

# Bronze columns carried by a resolved version, besides pk.
_VERSION_COLUMNS = (
    "user_id",
    "event_type",
    "timestamp",
    "updated_at",
    "op",
    "feature_hash",
    "model_input_flag",
    "run_id",
    "ingestion_ts",
)


def require_fields(df: DataFrame, columns: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Drop rows where a required field is NULL; empty or odd text passes."""
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond) if cond is not None else df


def version_order() -> Column:
    """What the winning version has most of; of its exact copies, the earliest ingested wins."""
    return F.struct(
        version_key(),
        (-F.unix_micros(F.col("ingestion_ts"))).alias("first_ingested"),
        F.col("run_id"),
    )


def resolve_latest(
    bronze: DataFrame, extra_columns: Sequence[str] = (), count_versions: bool = False
) -> DataFrame:
    """The winning version of every ``pk``, deletes included.

    Returns ``pk`` plus the version's Bronze columns (and ``extra_columns``);
    with ``count_versions`` also ``versions``, the number of rows of the key.
    """
    cols = list(dict.fromkeys([*_VERSION_COLUMNS, *extra_columns]))
    slim = bronze.withColumns({c: packed_hash(c) for c in HASHES})
    aggs = [F.max_by(F.struct(*cols), version_order()).alias("v")]
    if count_versions:
        aggs.append(F.count(F.lit(1)).alias("versions"))
    resolved = slim.groupBy("pk").agg(*aggs)
    out = [unpacked_hash("pk").alias("pk")]
    out += [(unpacked_hash(f"v.{c}") if c in HASHES else F.col(f"v.{c}")).alias(c) for c in cols]
    if count_versions:
        out.append(F.col("versions"))
    return resolved.select(*out)


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Keep rows whose ``op`` is not exactly ``'D'`` ('d' and 'X' stay live)."""
    return df.where(~is_delete("op"))


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_timestamp`` (parsed ``timestamp``) and its UTC ``event_date``."""
    ts = parse_utc_time("timestamp")
    return df.withColumn("event_timestamp", ts).withColumn("event_date", utc_date("event_timestamp"))


def project_silver(df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """The Silver columns, in order, plus optional payload extras."""
    return df.select(*[f.name for f in SILVER.fields], *extra_columns)


def current_state(bronze: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Silver rows: the latest live version of each event key.

    ``extra_columns`` carries payload fields such as ``page`` or ``amount`` of
    the kept version, for reports that need them.
    """
    return (
        bronze.transform(require_fields)
        .transform(lambda d: resolve_latest(d, extra_columns))
        .transform(drop_tombstones)
        .transform(with_event_time)
        .transform(lambda d: project_silver(d, extra_columns))
    )


def state_as_of(bronze: DataFrame, cut: dt.datetime, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Current state as it stood at change time ``cut``.

    Only versions whose ``updated_at`` is at or before the cut count; versions
    without a change time are left out.
    """
    before = bronze.where(F.col("updated_at") <= F.lit(cut).cast("timestamp"))
    return current_state(before, extra_columns)


def change_history(valid: DataFrame) -> DataFrame:
    """Every distinct version of every key, numbered in resolution order.

    One row per (pk, feature_hash) with ``copies``; ``version_no`` counts from 1
    by ascending ``updated_at`` (NULL first), op rank and ``feature_hash``, so
    the highest number is the version current state keeps.  Copies collapse in
    the first aggregation, so the window only sorts distinct versions.
    """
    from pyspark.sql import Window

    versions = valid.groupBy("pk", "feature_hash").agg(
        F.first("user_id").alias("user_id"),
        F.first("event_type").alias("event_type"),
        F.first("op").alias("op"),
        F.first("updated_at").alias("updated_at"),
        F.count(F.lit(1)).alias("copies"),
    )
    order = Window.partitionBy("pk").orderBy(
        F.col("updated_at").asc_nulls_first(), op_rank("op").asc(), F.col("feature_hash").asc()
    )
    per_key = Window.partitionBy("pk")
    numbered = versions.withColumn("version_no", F.row_number().over(order).cast("int")).withColumn(
        "n_versions", F.count(F.lit(1)).over(per_key)
    )
    is_latest = F.col("version_no") == F.col("n_versions")
    return numbered.select(
        "pk",
        "version_no",
        "feature_hash",
        "user_id",
        "event_type",
        "op",
        "updated_at",
        F.col("copies").cast("bigint").alias("copies"),
        is_latest.alias("is_latest"),
        (is_latest & ~is_delete("op")).alias("live"),
    )


def deleted_keys(valid: DataFrame) -> DataFrame:
    """Keys whose winning version is a delete, with delete time and version count."""
    latest = resolve_latest(valid, count_versions=True)
    return latest.where(is_delete("op")).select(
        "pk",
        "user_id",
        "event_type",
        parse_utc_time("timestamp").alias("event_timestamp"),
        F.col("updated_at").alias("deleted_at"),
        F.col("versions").cast("bigint").alias("versions"),
    )


def state_changes(valid: DataFrame, t1: dt.datetime, t2: dt.datetime) -> DataFrame:
    """Per event type, keys inserted, updated, deleted and unchanged from t1 to t2.

    Both states come from one aggregation over ``pk``: ``max_by`` ignores rows
    whose ordering key is NULL, so masking the key by the cut gives the winner
    as of each time without a join of two full states.
    """
    key = version_key()
    v = F.struct("event_type", "op", "feature_hash")

    def as_of(cut: dt.datetime) -> tuple[Column, Column]:
        inside = F.col("updated_at") <= F.lit(cut).cast("timestamp")
        return F.when(inside, v), F.when(inside, key)

    v1, k1 = as_of(t1)
    v2, k2 = as_of(t2)
    per_key = valid.groupBy("pk").agg(F.max_by(v1, k1).alias("s1"), F.max_by(v2, k2).alias("s2"))
    live1 = F.col("s1").isNotNull() & ~is_delete("s1.op")
    live2 = F.col("s2").isNotNull() & ~is_delete("s2.op")
    same = F.col("s1.feature_hash") == F.col("s2.feature_hash")
    classified = per_key.select(
        F.when(live2, F.col("s2.event_type")).otherwise(F.col("s1.event_type")).alias("event_type"),
        (live2 & ~live1).alias("ins"),
        (live1 & ~live2).alias("dele"),
        (live1 & live2 & ~same).alias("upd"),
        (live1 & live2 & same).alias("unch"),
    )
    counts = classified.groupBy("event_type").agg(
        F.count_if("ins").alias("inserted"),
        F.count_if("upd").alias("updated"),
        F.count_if("dele").alias("deleted"),
        F.count_if("unch").alias("unchanged"),
    )
    return counts.where(
        (F.col("inserted") + F.col("updated") + F.col("deleted") + F.col("unchanged")) > 0
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str] = ("pk",), order: Sequence[Column] | None = None
) -> DataFrame:
    """Keep one row per key: the first by ``order`` (default: latest-wins change order).

    A ``row_number() == 1`` filter, which Spark plans as a per-task group limit
    before the shuffle and again after it.
    """
    from pyspark.sql import Window

    if order is None:
        order = [
            F.col("updated_at").desc_nulls_last(),
            op_rank("op").desc(),
            F.col("feature_hash").desc(),
        ]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def ensure_event_timestamp(df: DataFrame) -> DataFrame:
    """Parse ``timestamp`` into ``event_timestamp`` unless that column already exists."""
    if "event_timestamp" in df.columns:
        return df
    return df.withColumn("event_timestamp", parse_utc_time("timestamp"))


def ensure_event_date(df: DataFrame) -> DataFrame:
    """Derive the UTC ``event_date`` unless that column already exists."""
    if "event_date" in df.columns:
        return df
    return df.withColumn("event_date", utc_date("event_timestamp"))
