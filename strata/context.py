"""Run context: one injected clock per run.

Jobs never read the wall clock themselves.  The caller passes the run time and
run id, so a rerun with the same context writes byte-identical lineage and the
results are reproducible.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


def _utc(ts: dt.datetime) -> dt.datetime:
    if ts.tzinfo is None:
        return ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc)


@dataclass(frozen=True)
class RunContext:
    """Identity and clock of one job run.

    ``run_ts`` is the single run time used for lineage columns and reports;
    ``as_of`` is the snapshot day for features (defaults to the UTC date of
    ``run_ts``).
    """

    run_id: str
    run_ts: dt.datetime
    as_of: dt.date | None = field(default=None)

    def __post_init__(self) -> None:
        object.__setattr__(self, "run_ts", _utc(self.run_ts))
        if self.as_of is None:
            object.__setattr__(self, "as_of", self.run_ts.date())

    @classmethod
    def at(cls, run_id: str, iso_time: str, as_of: str | None = None) -> "RunContext":
        """Build a context from ISO-8601 text, e.g. ``'2024-05-15T06:00:00Z'``."""
        ts = dt.datetime.fromisoformat(iso_time.replace("Z", "+00:00"))
        day = dt.date.fromisoformat(as_of) if as_of else None
        return cls(run_id=run_id, run_ts=ts, as_of=day)

    @classmethod
    def started(cls, iso_time: str, as_of: str | None = None) -> "RunContext":
        """A run named after its time, such as ``'20240515_060000'``."""
        named = cls.at("", iso_time, as_of)
        return cls(f"{named.run_ts:%Y%m%d_%H%M%S}", named.run_ts, named.as_of)

    @property
    def run_ts_text(self) -> str:
        """Run time as ISO-8601 text with a ``Z`` suffix."""
        text = self.run_ts.replace(tzinfo=None).isoformat()
        return text + "Z"
