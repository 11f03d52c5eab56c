"""Operators on documents against plain Python versions, on small rows made up for the tests."""

import random
import re
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.llm import decontaminate, line_dedup, mixture, near_duplicates, quality, repeats

SCHEMA = "doc_id bigint, text string, source string, runs string, band string"
WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "io", "u", "Ä", "x9")]


def prose(seed: int, words: int, per_line: int = 7) -> str:
    pick = random.Random(seed)
    out = [pick.choice(WORDS) for _ in range(words)]
    return "\n".join(" ".join(out[i : i + per_line]) for i in range(0, words, per_line))


def edited(text: str, every: int) -> str:
    words = text.split(" ")
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(words))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, odd texts, a repeated row and a missing key."""
    texts = [prose(i, 40 + 17 * i) for i in range(12)]
    texts += [texts[3], texts[3], edited(texts[9], 90), edited(texts[9], 25), edited(edited(texts[9], 90), 77)]
    texts += [None, "", "  \n ", "one", "one two", "ha " * 400, prose(50, 30) + "\n" + texts[5], texts[5] + "\n\n" + prose(51, 9)]
    texts += [prose(60, 12000)]
    out = [(i, t, ("a", "b", None)[i % 3], "x", None) for i, t in enumerate(texts)]
    return [*out, out[4], (None, texts[7], "b", None, "y")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_matches_of_benchmark_items(spark, docs, rows):
    items = {1: " ".join(rows[8][1].split()[20:45]), 2: "One, TWO!", 3: prose(99, 30), 4: None, 5: "..."}
    benchmark = spark.createDataFrame(list(items.items()), "item_id int, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for row in decontaminate.find_matches(docs, benchmark).collect():
        text, hit, found = words(row.text), set(), set()
        for item, quote in items.items():
            quote = words(quote)
            size = min(10, len(quote))
            for i in range(len(quote) - size + 1) if size else ():
                for j in range(len(text) - size + 1):
                    if text[j : j + size] == quote[i : i + size]:
                        hit.update(range(j, j + size))
                        found.add(str(item))
        result = row.contamination
        assert (result.n_words, result.n_hit, {m.item_id for m in result.matches}) == (len(text), len(hit), found)
    left = decontaminate.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns
    assert {8, 21} & {r.doc_id for r in left.collect()} == set()


def test_longest_matches_and_blocks(spark, docs, rows):
    quote = " ".join(rows[8][1].split()[20:45])
    benchmark = spark.createDataFrame([("a", quote), ("b", prose(77, 12))], "item_id string, text string")
    assert len(list(decontaminate.blocks(benchmark, most=1))) == 2
    (match,) = decontaminate.find_matches(docs.where("doc_id = 8"), benchmark).first().contamination.matches
    assert (match.item_id, match.item_word, match.doc_word, match.n_words) == ("a", 0, 20, 25)
    nothing = decontaminate.find_matches(docs, benchmark.where("false"))
    assert nothing.where("contamination.n_hit > 0").count() == 0 and nothing.count() == docs.count()


def test_one_block_in_a_plan(spark, docs, rows, monkeypatch):
    quotes = [" ".join(rows[8][1].split()[a : a + 12]) for a in (5, 40)]
    benchmark = spark.createDataFrame(list(enumerate(quotes)), "item_id int, text string")
    parts = list(decontaminate.blocks(benchmark, most=1))
    monkeypatch.setattr(decontaminate, "blocks", lambda *_: iter(parts))
    found = decontaminate.find_matches(docs.where("doc_id = 8"), benchmark)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert {m.item_id for m in found.first().contamination.matches} == {"0", "1"}


def test_repeated_lines(docs, rows):
    seen, expected = {}, {}
    for key, text in sorted({(r[0], r[1]) for r in rows}, key=lambda r: (r[0] is not None, r[0] or 0)):
        lines = (text or "").split("\n")
        full = [i for i, line in enumerate(lines) if line.strip(" ")]
        covered = set()
        for a in range(len(full) - 2):
            window = tuple(lines[i].strip(" ") for i in full[a : a + 3])
            if window in seen:
                covered.update(full[a : a + 3])
            seen.setdefault(window, key)
        left = None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in covered)
        expected[key] = (left, len(full), len(covered))
    got = line_dedup.drop_repeated_lines(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        assert (row.text, row.n_lines, row.n_lines_removed) == expected[row.doc_id]
        assert row.runs in ("x", None)


def test_repeated_long_lines(spark):
    long, first, second = prose(1, 60, 60), prose(2, 30, 30), prose(3, 30, 30)
    texts = [f"a\n{long}\nb", f"c\n{long}", long, f"{first}\n{second}\nd", f"e\n{first}\n\n{second}", f"{first}\nf"]
    rows = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    left = {r.doc_id: (r.text, r.n_lines_removed) for r in rows}
    assert left == {0: (texts[0], 0), 1: ("c", 1), 2: ("", 1), 3: (texts[3], 0), 4: ("e\n", 2), 5: (texts[5], 0)}


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_near_duplicates(docs, rows, words, percent):
    sets = {}
    for key, text, *_ in rows:
        parts = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
        sets[key] = {tuple(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))} if parts else set()
    root = {key: key for key in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    ids = [i for i in (root[a], root[b]) if i is not None]
                    root[a] = root[b] = min(ids, default=None)
    got = near_duplicates.near_duplicates(docs, words, percent).collect()
    assert len(got) == len(rows)
    for row in got:
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), root[row.doc_id], row.doc_id == root[row.doc_id])
    kept = near_duplicates.keep_one_of_each(docs, words, percent)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(k for k, r in root.items() if k is not None and k == r)


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    whole = near_duplicates.near_duplicates(docs, 3, 85).select("doc_id", "component_id")
    expected = sorted(map(str, whole.collect()))
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 700)
    assert sorted(map(str, near_duplicates.near_duplicates(docs, 3, 85).select("doc_id", "component_id").collect())) == expected


def test_repeated_strings(docs, rows):
    seen, expected = set(), {}
    for key, text in sorted({(r[0], r[1]) for r in rows}, key=lambda r: (r[0] is not None, r[0] or 0)):
        raw = (text or "").encode()
        covered = bytearray(len(raw))
        for i in range(len(raw) - 99):
            part = raw[i : i + 100]
            if part in seen:
                covered[i : i + 100] = b"\1" * 100
            seen.add(part)
        runs = len(re.findall(b"\1+", bytes(covered)))
        expected[key] = (bytes(b for b, c in zip(raw, covered) if not c), len(raw), sum(covered), runs)
    got = repeats.remove_repeats(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        assert (bytes(row.kept), row.n_bytes, row.n_removed, row.n_spans) == expected[row.doc_id]


def test_surroundings_without_doc_id_are_one_document():
    text = prose(80, 60, 60).encode()
    rows = [(None, 1, 0, text[:150]), (None, 1, 20, text[20:170]), (7.0, 2, 0, text[:170])]
    group = pd.DataFrame(rows, columns=["doc_id", "version", "low", "bytes"])
    found = repeats._merge(group)
    assert found[["doc_id", "since", "upto"]].values.tolist() == [[7.0, 0, 170]]


def test_common_anchors_are_not_gathered(spark, monkeypatch):
    line = prose(70, 12, 12)
    texts = [f"{prose(100 + i, 20)}\n{line}\n{prose(200 + i % 15, 20)}" for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    expected = sorted(repeats.remove_repeats(docs).collect())
    assert sum(r.n_removed for r in expected) > 0
    merge = repeats._merge_all

    def watched(group):
        assert group["gram"].value_counts().max() <= 5
        return merge(group)

    monkeypatch.setattr(repeats, "GROUP_PLACES", 5)
    monkeypatch.setattr(repeats, "_merge_all", watched)
    assert sorted(repeats.remove_repeats(docs).collect()) == expected


def test_merged_transforms_find_all_repeated_strings():
    pick = random.Random(5)
    for _ in range(200):
        strings = [bytes(pick.choice(b"ab") for _ in range(pick.randint(1, 12))) for _ in range(pick.randint(1, 9))]
        length = pick.randint(1, 5)
        places, found = defaultdict(set), defaultdict(set)
        for i, s in enumerate(strings):
            for o in range(len(s) - length + 1):
                places[s[o : o + length]].add((i, o))
        for number, i, o in zip(*repeats.merged_classes(strings, length, pick.choice([5, 20, 1000]))):
            found[number].add((i, o))
        assert {frozenset(v) for v in found.values()} == {frozenset(v) for v in places.values() if len(v) > 1}


def test_mixture(docs):
    got = mixture.mix_sources(docs)
    by = got.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size"), F.first("source_size").alias("all"))
    sources = {r.source: r for r in by.collect()}
    total = sum(r["size"] for r in sources.values())
    assert abs(sum(r.target for r in sources.values()) - total) < 1e-6 * total
    for r in sources.values():
        assert abs(r.taken - r.target) <= 1 and r["size"] == r["all"] and r.target <= 3 * r["size"]
    rows = got.collect()
    assert len(rows) == docs.count() and all(r.taken <= 3 * r.size for r in rows)
    first = [r.positions[0] for r in rows if r.positions]
    assert first == sorted(first) and 0 <= first[0] and all(p <= 1 for r in rows for p in r.positions)
    assert all(bool(r.taken) == bool(r.positions) for r in rows)


def test_sources_stop_at_three_passes(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), ("d", 0)], "source string, source_size bigint")
    got = {r.source: r.target for r in mixture.source_targets(sizes).collect()}
    assert got["a"] == 30 and got["d"] == 0
    assert got["b"] == pytest.approx(1980 * 2 / 3) and got["c"] == pytest.approx(1980 / 3)


def test_quality_needs_no_bad_examples(spark):
    good = [(i, prose(i, 60), 1) for i in range(120)]
    bad = [(1000 + i, prose(i, 60).replace(" ", " | ").upper(), 0) for i in range(40)]  # made-up junk
    table = spark.createDataFrame([*good, *bad, (5000, None, None), (5001, "", None)], "doc_id bigint, text string, quality int")
    labels = table.select("doc_id", "quality").where("doc_id % 2 = 0")
    model = quality.train(table.where("doc_id % 2 = 0"), labels)
    rows = quality.score(table, model).collect()
    judged = [r for r in rows if r.quality is not None]
    assert sum((r.quality_score >= 0.3) == (r.quality == 1) for r in judged) >= 0.95 * len(judged)
    assert all(0 <= r.quality_score <= 1 for r in rows)
    assert quality.keep_good(table, model, 0.3).columns == table.columns
    untaught = quality.train(table, labels.where("false"))
    assert {round(r.quality_score, 6) for r in quality.score(table, untaught).collect()} == {0.5}


@pytest.mark.parametrize("run", [
    lambda d, b: decontaminate.find_matches(d, b),
    lambda d, b: line_dedup.drop_repeated_lines(d),
    lambda d, b: near_duplicates.near_duplicates(d),
    lambda d, b: repeats.remove_repeats(d),
    lambda d, b: mixture.mix_sources(d),
])
def test_empty_tables(spark, run):
    docs = spark.createDataFrame([], SCHEMA)
    assert run(docs, spark.createDataFrame([], "item_id int, text string")).count() == 0


def test_clashing_columns_and_short_items(spark):
    rows = [(1, "one two", "x"), (2, "ten words that stand in a benchmark item from the start", "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, covered string")
    docs = docs.withColumns({"covered_id": F.lit(1), "covered_version": F.lit(2), "line_of": F.lit(3)})
    assert sorted(r.covered for r in line_dedup.drop_repeated_lines(docs).collect()) == ["x", "y"]
    items = spark.createDataFrame([("a", "one"), ("b", rows[1][1]), ("c", None)], "item_id string, text string")
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()] == [1]
