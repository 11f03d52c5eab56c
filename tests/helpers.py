"""Small hand-built inputs for unit tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC)


def feed(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """change_feed rows; absent fields are NULL, batch_file and arrived_at get defaults."""
    names = [f.name for f in schemas.CHANGE_FEED.fields]
    full = []
    for r in rows:
        r = {"batch_file": "raw/f1.json", "arrived_at": ts("2024-03-10T00:00:00Z"), **r}
        if isinstance(r["arrived_at"], str):
            r["arrived_at"] = ts(r["arrived_at"])
        full.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(full, schemas.CHANGE_FEED)


def change(user="u1", event_type="click", timestamp="2024-03-01T10:00:00Z", op="I", updated_at=None, **extra) -> dict:
    row = {"user_id": user, "event_type": event_type, "timestamp": timestamp, "op": op,
           "updated_at": updated_at if updated_at is not None else timestamp}
    row.update(extra)
    return row
