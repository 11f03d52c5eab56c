"""Find stretches of text that repeat one passage over and over, and cut them down to one copy.

A run is a stretch of words that repeats with a smallest period, at least three times and over
24 words or more, and that no neighbouring word continues.  Words that stand one period apart
are then equal over a known length.  So of the blocks of that length that tile the text, one at
least lies whole inside the equal part, and the same words follow again one period later.

Such blocks are the seeds.  Their size doubles with the period looked for, and each is compared
with the places one to two sizes on, so a text has at most as many seeds as words for each of a
few sizes, however often a word or a phrase repeats.  Seeds with one lag between the two places
lie on one diagonal: those that continue what the diagonal covers already aren't extended again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.common import free_name, pieces, raw_bytes

LEAST_WORDS = 24
LEAST_COPIES = 3
#: Words in the smallest seeds: the largest block that always fits into the equal part of a run.
SEED_WORDS = 8

RUN = "struct<start:bigint,length:bigint,period:bigint>"
RESULT = f"n_words bigint, runs array<{RUN}>, strongest {RUN}, collapsed string"


def _may_repeat(ids: np.ndarray) -> bool:
    """Whether any ``SEED_WORDS`` words in a row seem to occur twice; never false if some do."""
    total = np.zeros(len(ids) - SEED_WORDS + 1, np.uint64)
    for k in range(SEED_WORDS):
        total = (total ^ ids[k : k + len(total)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    total.sort()
    return bool((total[1:] == total[:-1]).any())


def _longer_names(names: np.ndarray, size: int) -> np.ndarray:
    """Numbers that are equal where twice ``size`` words are, from those for ``size`` words."""
    left, right = names[:-size].astype(np.int64), names[size:]
    return np.unique(left * (int(names.max()) + 1) + right, return_inverse=True)[1].astype(np.int32)


def _seeds(names: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, lag) of the blocks of ``size`` words that occur again after one to two times their size.

    The smallest blocks are also compared with the places less than their size on.
    """
    later = np.arange(size, len(names))
    block = (later // size - 1) * size
    same = names[block] == names[later]
    start, lag = block[same], (later - block)[same]
    if size == SEED_WORDS:
        later = np.arange(len(names))
        block = later // size * size
        same = (names[block] == names[later]) & (block != later)
        start, lag = np.r_[start, block[same]], np.r_[lag, (later - block)[same]]
    return start, lag


def _extend(levels: list[np.ndarray], start: np.ndarray, end: np.ndarray, lag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Move both ends outwards while the words one lag on are equal, by less than a seed's size."""
    for level in reversed(range(len(levels))):
        names, step = levels[level], 1 << level
        before = np.maximum(start - step, 0)
        start = np.where((start >= step) & (names[before] == names[before + lag]), before, start)
        inside = end + lag < len(names)
        after = np.where(inside, end, 0)
        end = np.where(inside & (names[after] == names[np.where(inside, end + lag, 0)]), end + step, end)
    return start, end


def periodic_runs(ids: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run in a text given as word numbers, by start and period."""
    found = [np.empty((0, 3), np.int64)]
    if len(ids) >= LEAST_WORDS and _may_repeat(ids):
        levels, size = [ids.astype(np.int32)], 1
        while LEAST_COPIES * size <= len(ids):
            if size >= SEED_WORDS:
                start, lag = _seeds(levels[-1], size)
                by = np.lexsort((start, lag))
                start, lag = start[by], lag[by]
                # the table of what each lag's diagonal covers: a seed right behind the last one goes with it
                new = np.r_[True, (np.diff(lag) != 0) | (np.diff(start) != size)][: len(start)]
                last = np.r_[new[1:], True][: len(start)]
                lag = lag[new]
                start, end = _extend(levels[:-1], start[new], start[last] + size, lag)
                length = end + lag - start
                long = length >= np.maximum(LEAST_WORDS, LEAST_COPIES * lag)
                found.append(np.stack([start, length, lag], 1)[long])
            if levels[-1].max() == len(levels[-1]) - 1:
                break  # no block of this size occurs twice
            levels.append(_longer_names(levels[-1], size))
            size *= 2
    runs = np.concatenate(found)
    # multiples of a period give the same stretch again
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.r_[True, (np.diff(runs[:, :2], axis=0) != 0).any(1)][: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _describe(text: bytes) -> dict:
    words = text.split()
    numbers: dict[bytes, int] = {}
    runs = periodic_runs(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)))
    if not len(runs):
        return {"n_words": len(words), "runs": [], "strongest": None, "collapsed": b" ".join(words).decode()}
    start, length, period = runs.T
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()
    listed = [dict(zip(("start", "length", "period"), run)) for run in runs.tolist()]
    return {
        "n_words": len(words),
        "runs": listed,
        "strongest": listed[int(np.argmax(length / period))],
        "collapsed": b" ".join([words[i] for i in kept]).decode(),
    }


def find_runs(docs: DataFrame, result: str = "periodic") -> DataFrame:
    """``docs`` with the periodic runs of each text and what is left when each keeps one period.

    ``result`` is a struct: ``n_words`` of the text, ``runs`` by start and period (start, length and
    period in words, from 0), ``strongest``, the run with most copies (of equal ones the first), and
    ``collapsed``, the words outside runs and each run's first period, joined by single spaces.
    Words are separated by ASCII white space.  Null and empty texts have no words and no runs.  Rows
    are handled one by one, so repeated rows and null keys are fine.  ``docs`` may not have a column
    called ``result`` yet; this raises ValueError.
    """
    if result.lower() in (c.lower() for c in docs.columns):
        raise ValueError(f"docs already have a column {result}; name another for the result")
    run = pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])
    kind = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(run)), ("strongest", run), ("collapsed", pa.string())])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            values = pa.array([_describe(t) for t in raw_bytes(batch.column("text"))], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, result])

    return docs.mapInArrow(search, StructType([*docs.schema.fields]).add(result, StructType.fromDDL(RESULT)))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with each run in ``text`` cut down to its first period; texts without runs stay as they are."""
    result = free_name(docs, "periodic")
    found = find_runs(docs, result)
    text = F.when(F.size(F.col(result).runs) > 0, F.col(result).collapsed).otherwise(F.col("text"))
    return found.withColumn("text", text).select(*docs.columns)
