"""Archives, page texts, vector search and the language model, on small rows made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import language_model, main_text, nearest_vectors, warc
from strata.sources.workspace import new_workspace

LONG = "<p>" + "text " * 40 + "</p>"


def test_archives_round_trip(spark):
    rows = [(3, "http://a/x", LONG), (1, "http://b/ü", LONG), (2, None, "short"), (4, "u", "short"), (5, "u", None), (None, "n", LONG)]
    rows += [(6, "http://c", "\r\n\r\nWARC/1.1\r\n" + "é" * 100_000), (1, "http://b/ü", LONG)]
    path = new_workspace(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id int, url string, html string"), path)
    got = warc.read_archives(spark, path).collect()
    assert sorted(str(r.page_id) for r in got) == sorted(str(r[0]) for r in rows)
    pages = {r.page_id: r for r in got}
    for key, _, text in rows:
        row, raw = pages[None if key is None else str(key)], (text or "").encode()
        again = text == LONG and key != 1
        assert (row.record_type, row.refers_to) == (("revisit", "1") if again else ("response", None))
        assert row.payload_bytes == len(raw) and (again or bytes(row.payload) == raw)


def test_damaged_archives_are_refused():
    record = warc.page_record("1", "u", b"x" * 500, "0" * 64, None)
    with pytest.raises(ValueError, match="digest"):
        list(warc.records(record))
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.records(record[:-40]))


def test_long_records_end_with_a_zero_byte(spark):
    path = new_workspace(spark, "archives")
    warc.write_archives(spark.createDataFrame([(1, "u", "ab" * 9_000_000)], "page_id int, url string, html string"), path)
    assert [r.payload_bytes for r in warc.read_archives(spark, path, payloads=False).collect()] == [18_000_000]


def test_common_subsequence():
    pick = random.Random(1)
    for _ in range(300):
        a, b = ([pick.choice("abcd") for _ in range(pick.randint(0, 12))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        found, rest = sorted(main_text.shared(a, b)), iter(b)
        assert len(found) == table[-1, -1] and all(a[i] in rest for i in found)


def test_common_end_after_many_repeated_lines():
    a, b = (["row"] * count + ["footer"] for count in (main_text.STRETCH - 1, main_text.STRETCH + 5))
    assert len(a) - 1 in main_text.shared(a, b)


def test_page_texts(spark):
    marked = '<title>t</title><nav><a>Home</a></nav><div class="ad">Buy</div><article><h1>Head</h1><p>A &amp;\n <b>b</b><p>c</article><div id=comments>me too</div><footer>f</footer>'
    plain = "<div>Site name</div><p>Story %s.</p><div>All rights reserved</div>"
    rows = [(1, "http://a/x/1", marked), (2, "http://b/1", plain % 1), (3, "http://b/2", plain % 2), (4, None, None), (5, "http://c/", "")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").coalesce(1)
    got = {r.page_id: r.text for r in main_text.extract(pages).collect()}
    assert got[1] == "Head\nA & b\nc" and got[4] == got[5] == ""
    assert [x.text for x in main_text.lines("a<script>'</p>'</script>b<!-- <p> -->c<br>d")] == ["a", "bc d"] and {got[2], got[3]} == {"Story 1.", "Story 2."}


def test_hilbert_curve_goes_from_cell_to_cell():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = nearest_vectors.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_nearest_vectors(spark):
    random_ = np.random.default_rng(3)
    x = random_.normal(size=(3000, 16)).astype(np.float32)
    x[1000:2000] = x[10]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9000, None), (9050, [0.0] * 16), (9100, [float("nan")] * 16), (None, x[1].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = nearest_vectors.nearest(vectors, F.col("vec_id") % 50 == 0).collect()
    assert len(got) == 60 * 5
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        near = np.round(unit @ unit[q], 12)
        near[q] = -2
        best = np.lexsort((np.arange(len(near)), -near))[:5].tolist()
        found = [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == q]
        hits += len(set(best) & set(found))
        if q in range(1000, 2000):
            assert found == best
    assert hits >= 0.9 * len(got)
    assert nearest_vectors.nearest(vectors.where("false"), F.lit(True)).count() == 0


@pytest.mark.parametrize("count", [20, 500])
def test_all_neighbours_in_small_tables(spark, count):
    x = np.random.default_rng(count).normal(size=(count, 16))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    rows = nearest_vectors.nearest(vectors, F.col("vec_id") % 10 == 0).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T
    np.fill_diagonal(near, -2)
    expected = {(q, rank, v) for q in range(0, count, 10) for rank, v in enumerate(np.argsort(-near[q])[:5].tolist(), 1)}
    assert {(r.query_id, r.rank, r.vec_id) for r in rows} == expected


def test_ties_go_to_the_smaller_id(spark):
    rows = [(i, [0.1 * (i + 1), 0.3 * (i + 1), -0.7 * (i + 1)]) for i in range(20)]  # one direction
    rows += [(100 + i, [0.0] * i + [1e200] + [0.0] * (2 - i)) for i in range(3)]  # each at right angles to the others
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = {}
    for r in nearest_vectors.nearest(vectors, F.col("vec_id").isin(0, 7)).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == {0: [1, 2, 3, 4, 5], 7: [0, 1, 2, 3, 4]}
    axes = nearest_vectors.nearest(vectors.where("vec_id >= 100"), F.col("vec_id") == 102).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in axes] == [(100, 0.0), (101, 0.0)]


def test_text_scores(spark, sf_medium):
    docs = spark.read.parquet(os.path.join(sf_medium, "documents.parquet")).select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(-1, None), (-2, ""), (None, "a b")], docs.schema))
    ranks = language_model.load_ranks()
    rows = language_model.score(docs, docs.where("doc_id % 5 != 1"), ranks).collect()
    assert len(rows) == docs.count()
    held_out = [r for r in rows if r.doc_id is not None and r.doc_id % 5 == 1]
    texts = {r.doc_id: r.text for r in docs.collect()}
    n_ids = sum(len(language_model.Tokenizer(ranks).ids(texts[r.doc_id].encode())) for r in held_out)
    assert sum(r.score for r in held_out) > -2.5 * n_ids  # a uniform guess costs 4.7 an id
    assert {r.n_tokens for r in rows if r.doc_id in (-1, -2)} == {1} and all(r.score < 0 for r in rows)
