"""Periodic runs against a version that tries every period and every place."""

import random

import numpy as np
import pytest

from strata.llm.periodic_runs import collapse_runs, find_runs, periodic_runs


def every_run(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if (length := i + period - start) >= max(24, 3 * period):
                found.setdefault((start, length), period)
            i += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force():
    random_ = random.Random(5)
    total = 0
    for _ in range(600):
        n = random_.randrange(230)
        words = [random_.randrange(random_.choice([1, 2, 3, 50])) for _ in range(n)]
        for _ in range(random_.randrange(3) if n > 30 else 0):
            start, period = random_.randrange(n), random_.randrange(1, 60)
            for i in range(start + period, min(n, start + period * random_.randrange(2, 9) + random_.randrange(period))):
                words[i] = words[i - period]
        expected = every_run(words)
        total += len(expected)
        assert [tuple(r) for r in periodic_runs(np.array(words, np.int64)).tolist()] == expected
    assert total > 100


def test_one_word_repeated_a_million_times():
    assert periodic_runs(np.zeros(1_000_000, np.int64)).tolist() == [[0, 1_000_000, 1]]


def test_find_and_collapse(spark):
    phrase = "one two three four five six seven eight"
    rows = [
        (1, f"start\t{phrase} {phrase}  {phrase}\n{phrase} end", "kept"),
        (1, f"start\t{phrase} {phrase}  {phrase}\n{phrase} end", "kept"),
        (None, None, None),
        (2, "", ""),
        (3, f"{phrase} {phrase}\n", "two copies only"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, periodic string")
    with pytest.raises(ValueError):
        find_runs(docs)
    found = {r.doc_id: r.found for r in find_runs(docs, "found").collect()}
    assert found[1].runs == [(1, 32, 8)] and found[1].strongest == (1, 32, 8)
    assert found[1].collapsed == f"start {phrase} end" and found[1].n_words == 34
    assert found[None].n_words == 0 and found[None].runs == [] and found[None].collapsed == ""
    assert found[2] == found[None] and found[3].strongest is None
    kept = collapse_runs(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted(
        [(1, f"start {phrase} end", "kept")] * 2 + [tuple(r) for r in rows[2:]], key=str
    )
    assert find_runs(docs.limit(0), "found").count() == 0
