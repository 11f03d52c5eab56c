"""State as of many cut-offs in one pass: snapshot backfills and run replays.

Rebuilding current state once per cut-off rescans and reshuffles the whole
change log each time.  Instead every change row is tagged with the first
cut-off ``k0`` that includes it.  Per (pk, k0) the best version is found by a
pre-aggregated ``groupBy``; a running ``max_by`` over the few k0 of each key
then gives the key's winner at every cut-off, and with it the spans of cut-offs
over which a version is live.  One pass over the keys serves all cut-offs;
results can be summed up by span before they are spread over the cut-offs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.changes import is_delete
from strata.functions.hashing import packed_hash, unpacked_hash
from strata.operators.cdc import _VERSION_COLUMNS, HASHES, version_order, require_fields, with_event_time
from strata.schemas import SILVER


def first_cut_including(arrival: Column, cutoffs: Sequence[dt.datetime]) -> Column:
    """1-based index of the first cut-off strictly after ``arrival`` (len+1 if none)."""
    marks = F.array(*[F.lit(c).cast("timestamp") for c in sorted(cutoffs)])
    return (F.size(F.filter(marks, lambda m: m <= arrival)) + 1).cast("int")


def live_spans(bronze_tagged: DataFrame, n_cuts: int, k0: str = "_k0") -> DataFrame:
    """Silver rows with the first and last cut-off, ``_from`` and ``_to``, between which each is live.

    ``bronze_tagged`` holds Bronze rows with ``k0``, the first cut-off index
    that includes each row.
    """
    valid = require_fields(bronze_tagged).where(F.col(k0) <= n_cuts)
    valid = valid.withColumns({c: packed_hash(c) for c in HASHES})
    per_cut = valid.groupBy("pk", k0).agg(
        F.max_by(F.struct(*_VERSION_COLUMNS), version_order()).alias("v")
    )
    upto = Window.partitionBy("pk").orderBy(k0).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nxt = Window.partitionBy("pk").orderBy(k0)
    running = per_cut.select("pk", k0, "v.*").select(
        "pk",
        F.col(k0),
        F.max_by(F.struct(*_VERSION_COLUMNS), version_order()).over(upto).alias("best"),
        F.lead(k0).over(nxt).alias("_next"),
    )
    live = running.where(~is_delete("best.op"))
    last = F.coalesce(F.col("_next") - 1, F.lit(n_cuts))
    spans = live.select("pk", "best.*", F.col(k0).alias("_from"), last.alias("_to"))
    spans = spans.withColumns({c: unpacked_hash(c) for c in HASHES})
    return with_event_time(spans).select(*[f.name for f in SILVER.fields], "_from", "_to")


def live_state_by_cut(bronze_tagged: DataFrame, n_cuts: int, k0: str = "_k0") -> DataFrame:
    """Silver rows of every cut-off, tagged with its index ``_k``."""
    cuts = F.explode(F.sequence("_from", "_to")).alias("_k")
    return live_spans(bronze_tagged, n_cuts, k0).select(*[f.name for f in SILVER.fields], cuts)


def snapshot_silver(bronze_tagged: DataFrame, days: Sequence[dt.date], k0: str = "_k0") -> DataFrame:
    """Silver rows per snapshot day, tagged with ``training_date``."""
    ordered = sorted(days)
    states = live_state_by_cut(bronze_tagged, len(ordered), k0)
    day_array = F.array(*[F.lit(d) for d in ordered])
    return states.withColumn("training_date", F.element_at(day_array, F.col("_k"))).drop("_k")


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
