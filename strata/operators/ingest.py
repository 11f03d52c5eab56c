"""Bronze ingest: change columns, lineage, incremental marks.

Raw records become Bronze rows that every later layer can rely on:

* ``pk``            SHA-256 of user, type and event instant (all versions share it)
* ``op``            the change kind, ``'I'`` when the producer sent none
* ``updated_at``    parsed change time, falling back to the event time
* ``feature_hash``  fingerprint of the exact raw payload, for redelivery checks
* lineage           run time, source label, model-input flag, run id
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.context import RunContext
from strata.functions.changes import INSERT
from strata.functions.hashing import NULL_TOKEN, canonical_text, event_key, payload_hash, sha256_hex
from strata.functions.times import parse_utc_time
from strata.schemas import BRONZE, RAW_PAYLOAD, RAW_PAYLOAD_FIELDS

RAW_PAYLOAD_NAMES = tuple(RAW_PAYLOAD_FIELDS)

DEFAULT_SOURCE = "crawler"


def payload_fingerprint() -> Column:
    """``feature_hash`` over the ten raw payload fields as received."""
    return payload_hash((f.name, f.dataType) for f in RAW_PAYLOAD.fields)


def change_time() -> Column:
    """Parsed change time, or the parsed event time when it is absent or unreadable."""
    return F.coalesce(parse_utc_time("updated_at"), parse_utc_time("timestamp"))


def change_kind() -> Column:
    return F.coalesce(F.col("op"), F.lit(INSERT))


def add_feature_hash(
    df: DataFrame,
    columns: Sequence[str] = RAW_PAYLOAD_NAMES,
    null_token: str | None = NULL_TOKEN,
    name: str = "feature_hash",
) -> DataFrame:
    """Fingerprint ``columns`` (in the given order) into ``feature_hash``.

    With ``null_token`` (the default) NULLs are hashed as that token, so the
    position of a NULL matters; with ``None`` NULL parts are skipped.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    parts = [canonical_text(F.col(c), types[c]) for c in columns]
    return df.withColumn(name, sha256_hex(parts, null_token=null_token))


def add_primary_key(
    df: DataFrame,
    user: str = "user_id",
    event_type: str = "event_type",
    event_time: Column | None = None,
    name: str = "pk",
) -> DataFrame:
    """Add ``pk``, the key shared by every version of one event (user, type, instant)."""
    when = parse_utc_time("timestamp") if event_time is None else event_time
    return df.withColumn(name, event_key(F.col(user), F.col(event_type), when))


def apply_change_contract(df: DataFrame, run_id: Column | str) -> DataFrame:
    """Guarantee ``op`` (default ``'I'``), a typed ``updated_at`` and ``run_id`` on every row."""
    rid = F.lit(run_id) if isinstance(run_id, str) else run_id
    return df.withColumns({"op": change_kind(), "updated_at": change_time(), "run_id": rid.cast("string")})


def add_lineage(
    df: DataFrame,
    run_ts: Column | dt.datetime,
    source: str = DEFAULT_SOURCE,
    model_input_flag: bool = True,
) -> DataFrame:
    """Stamp ingestion and inference time, source label and model-input flag.

    Same-named producer columns are replaced.
    """
    ts = F.lit(run_ts).cast("timestamp") if isinstance(run_ts, dt.datetime) else run_ts
    return df.withColumns(
        {
            "ingestion_ts": ts,
            "source": F.lit(source),
            "model_input_flag": F.lit(model_input_flag),
            "inference_ts": ts,
        }
    )


def to_bronze(
    raw: DataFrame,
    run: RunContext,
    source: str = DEFAULT_SOURCE,
    model_input_flag: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Raw change records (with ``batch_file``) to Bronze rows, one per input row.

    The fingerprint is taken over the payload as received, before the lineage
    columns replace the producer's ``source`` and ``model_input_flag``.
    ``carry`` names input columns to keep after the Bronze columns.
    """
    return bronze_columns(
        raw, F.lit(run.run_id), F.lit(run.run_ts).cast("timestamp"), source, model_input_flag, carry
    )


def bronze_columns(
    raw: DataFrame,
    run_id: Column,
    run_ts: Column,
    source: str = DEFAULT_SOURCE,
    model_input_flag: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Bronze rows with run identity given as columns (e.g. a streaming batch's time).

    Fingerprint, key, change contract, lineage, in that order; Catalyst
    collapses the steps into one projection.
    """
    return (
        raw.transform(add_feature_hash)
        .transform(add_primary_key)
        .transform(lambda d: apply_change_contract(d, run_id))
        .transform(lambda d: add_lineage(d, run_ts, source, model_input_flag))
        .select(*[F.col(f.name).cast(f.dataType) for f in BRONZE.fields], *carry)
    )


def newer_by_event_time(df: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Rows whose parsed event time is strictly after the mark (all rows without one)."""
    return newer_than_mark(df, parse_utc_time("timestamp"), mark)


def newer_by_updated_at(
    df: DataFrame, mark: dt.datetime | None, lookback: dt.timedelta | None = None
) -> DataFrame:
    """Rows whose change time is after the mark (minus an optional lookback)."""
    return newer_than_mark(df, "updated_at", mark, lookback)


def newer_than_mark(
    df: DataFrame,
    column: Column | str,
    mark: dt.datetime | None,
    lookback: dt.timedelta | None = None,
) -> DataFrame:
    """Rows whose time is strictly after ``mark`` (minus an optional lookback).

    With no mark (first run) every row passes.  Rows whose time is NULL never
    pass a mark.
    """
    if mark is None:
        return df
    cutoff = mark - lookback if lookback else mark
    c = F.col(column) if isinstance(column, str) else column
    return df.where(c > F.lit(cutoff).cast("timestamp"))


def high_water_mark(df: DataFrame, column: Column | str) -> dt.datetime | None:
    """Greatest time already ingested, as one scalar in UTC; None for an empty layer."""
    c = F.col(column) if isinstance(column, str) else column
    micros = df.agg(F.unix_micros(F.max(c)).alias("mark")).first()["mark"]
    return None if micros is None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def not_already_ingested(
    batch: DataFrame, bronze: DataFrame, since: dt.datetime | None = None
) -> DataFrame:
    """Drop batch rows whose exact payload is already in Bronze.

    Equal fingerprints imply equal change times, so when the batch was cut at
    ``since`` only Bronze rows after ``since`` can match; the anti-join's
    Bronze side is pruned to that window instead of scanning the whole log.
    """
    existing = bronze
    if since is not None:
        existing = existing.where(F.col("updated_at") > F.lit(since).cast("timestamp"))
    return batch.join(existing.select("feature_hash").distinct(), "feature_hash", "left_anti")
