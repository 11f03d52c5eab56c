"""Incremental and many-cut-off jobs equal full rebuilds on small change histories."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.context import RunContext
from strata.operators.cdc import current_state
from strata.operators.ingest import to_bronze
from strata.operators.replay import replay_sizes
from tests.helpers import change, feed

RUN = RunContext.at("r", "2024-06-30T00:00:00Z")
SILVER_COLS = [f.name for f in schemas.SILVER.fields if f.name not in ("run_id", "ingestion_ts")]


def history(spark):
    """Three landed files: inserts, then updates and deletes, then late changes."""
    f1 = {"batch_file": "raw/a.json", "arrived_at": "2024-03-02T00:00:00Z"}
    f2 = {"batch_file": "raw/b.json", "arrived_at": "2024-03-09T00:00:00Z"}
    f3 = {"batch_file": "raw/c.json", "arrived_at": "2024-03-16T00:00:00Z"}
    rows = [
        {**f1, **change(user="a", timestamp="2024-03-01T10:00:00Z")},
        {**f1, **change(user="b", timestamp="2024-03-01T11:00:00Z", event_type="purchase", amount=5.0)},
        {**f1, **change(user="c", timestamp="2024-02-28T09:00:00Z", event_type="view")},
        {**f2, **change(user="a", timestamp="2024-03-01T10:00:00Z", op="U", updated_at="2024-03-08T00:00:00Z", page="/u")},
        {**f2, **change(user="c", timestamp="2024-02-28T09:00:00Z", event_type="view", op="D", updated_at="2024-03-08T00:00:00Z")},
        {**f2, **change(user="d", timestamp="2024-03-07T09:00:00Z")},
        {**f3, **change(user="c", timestamp="2024-02-28T09:00:00Z", event_type="view", op="U", updated_at="2024-03-05T00:00:00Z", page="/late")},
        {**f3, **change(user="b", timestamp="2024-03-01T11:00:00Z", event_type="purchase", op="D", updated_at="2024-03-15T00:00:00Z")},
        {**f3, **change(user="e", timestamp="2024-03-15T09:00:00Z")},
        {**f3, **change(user="e", timestamp="2024-03-15T09:00:00Z")},
    ]
    return feed(spark, rows)


def rows_of(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_replay_equals_per_run_rebuilds(spark):
    raw = history(spark)
    runs = spark.createDataFrame(
        [("r1", "bronze_ingest", dt.datetime(2024, 3, 3, tzinfo=dt.timezone.utc), "SUCCESS", ["raw/a.json"]),
         ("r2", "bronze_ingest", dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc), "FAILED", ["raw/b.json"]),
         ("r3", "bronze_ingest", dt.datetime(2024, 3, 17, tzinfo=dt.timezone.utc), "SUCCESS", ["raw/b.json", "raw/c.json"]),
         ("r3", "bronze_ingest", dt.datetime(2024, 3, 17, tzinfo=dt.timezone.utc), "SUCCESS", ["raw/b.json", "raw/c.json"])],
        "run_id string, job_name string, started_at timestamp, status string, files array<string>",
    ).select(*[F.col(f.name) if f.name in ("run_id", "job_name", "started_at", "status", "files")
               else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.INGEST_RUNS.fields])
    got = {r["run_id"]: r for r in replay_sizes(to_bronze(raw, RUN), runs).collect()}
    assert set(got) == {"r1", "r3"}
    for run_id, files in (("r1", ["raw/a.json"]), ("r3", ["raw/a.json", "raw/b.json", "raw/c.json"])):
        part = raw.where(F.col("batch_file").isin(files))
        silver = current_state(to_bronze(part, RUN))
        assert got[run_id]["files"] == len(files)
        assert got[run_id]["bronze_rows"] == part.count()
        assert got[run_id]["silver_rows"] == silver.count()
        assert got[run_id]["live_users"] == silver.select("user_id").distinct().count()
