"""Scores of texts: true probabilities, exact word counts, and better than chance on unseen text."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from strata.llm import language_model as lm

BYTES = {bytes([i]): i for i in range(256)}


def trained(texts, least):
    """A model of byte texts that took ``least`` steps."""
    ids = [np.frombuffer(text, np.uint8) for text in texts]
    model = lm.Model(np.bincount(np.concatenate(ids), minlength=256), len(texts))
    batch = lm.text_windows(np.concatenate([model.symbols(i) for i in ids]))
    model.weights, _ = lm.improve(lm.start(model.frequencies), [batch] * least)
    return model


@pytest.mark.parametrize("least", [1, 2, 50])
def test_probabilities_after_any_start_sum_to_one(least):
    model = trained([b"abcab", b"abd", b"", b"ccab", b"b"], least)
    for start in (b"", b"a", b"ab", b"zz", b"cab"):
        begun = np.frombuffer(start, np.uint8)
        inputs, _ = lm.windows(model.symbols(begun))
        p = 0.0
        for i in range(257):  # 256 is the end
            target = np.full((1, lm.SCORED), -1)
            target[0, len(start)] = model.symbol[i] if i < 256 else lm.END
            p += np.exp(lm.log_probability(model.weights, inputs, target).sum() + (model.share[i] if i < 256 else 0))
        assert p == pytest.approx(1, abs=1e-5)


def test_steps_follow_the_gradient():
    model = trained([b"abcab", b"abd" * 9, b"", b"ccab", b"b", bytes(range(40, 90)) * 2], 3)
    inputs, targets = lm.text_windows(model.symbols(np.frombuffer(b"abcabd" * 5 + bytes(range(40, 90)), np.uint8)))
    w, mean = model.weights, lambda w: -lm.log_probability(w, inputs, targets)[targets >= 0].mean(dtype=float) / np.log(2)
    whole = np.zeros_like(w.rows)
    for rows, g in lm._run(w, inputs, targets, learn=True):
        whole[rows] += g
    for name in ("near", "match", "join", "mix", "embed", "out"):
        part = slice(w.start[name], w.start[name] + len(w[name]))
        step = np.zeros_like(w.rows)
        step[part] = whole[part] * 0.02 / np.linalg.norm(whole[part])
        up, down = (lm.Weights(w.symbols, w.rows + sign * step) for sign in (1, -1))
        assert (mean(up) - mean(down)) / 0.04 == pytest.approx(np.linalg.norm(whole[part]), rel=0.05), name


def test_a_token_counts_once_however_long_the_text():
    symbols = np.r_[np.arange(100) % 7, lm.END]
    inputs, targets = lm.windows(symbols)
    assert targets[targets >= 0].tolist() == symbols.tolist()
    assert (inputs[1, : lm.AHEAD] == symbols[lm.SCORED - lm.AHEAD - 1 : lm.SCORED - 1]).all()


def test_scores_of_documents(spark):
    pick = random.Random(3)
    words = ["red", "green", "blue", "stone", "river", "cloud"]
    texts = [" ".join(pick.choices(words, k=120)) for _ in range(60)]
    seen = [(i, t) for i, t in enumerate(texts[:50])] + [(50, None), (51, "")]
    mixed = "".join(pick.sample(texts[55], len(texts[55])))
    new = [(60, texts[55]), (61, mixed), (62, None), (63, ""), (64, "Red unseen"), (64, "Red unseen"), (None, "blue")]
    schema = "doc_id bigint, text string"
    result = lm.score(spark.createDataFrame(new, schema), spark.createDataFrame(seen, schema), BYTES).collect()
    assert len(result) == len(new)
    counts = Counter(w for _, t in seen for w in [*(t or "").split(), None])
    scale = counts.total() + 0.5 * (len(counts) + 1)
    by_id = {r.doc_id: r for r in result}
    for doc_id, text in new:
        tokens = [*(text or "").lower().split(), None]
        row = by_id[doc_id]
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(t in counts for t in tokens))
        assert row.train_tokens == counts.total()
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / scale) for t in tokens))
        assert row.score < 0
    assert by_id[62].score == by_id[63].score
    assert by_id[60].score > by_id[61].score + 100


def test_runs_that_tasks_do_not_hold_count_too(spark, monkeypatch):
    texts = ["the red stone", "the red river", "a red stone", "", "the end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    whole = {r.doc_id: r.score for r in lm.score(docs, docs, BYTES).collect()}
    monkeypatch.setattr(lm, "COMMON_WORDS", 2)
    assert {r.doc_id: r.score for r in lm.score(docs, docs, BYTES).collect()} == pytest.approx(whole)
    split = docs.repartition(5)  # nor does it matter how the texts are spread
    monkeypatch.setattr(lm, "SLICE_TOKENS", 20)
    sliced = {r.doc_id: r.score for r in lm.score(docs, docs, BYTES).collect()}
    assert {r.doc_id: r.score for r in lm.score(split, split, BYTES).collect()} == pytest.approx(sliced)


def test_windows_of_several_texts_are_those_of_each():
    texts = [np.r_[np.arange(n) % 7, lm.END] for n in (0, 3, 40, 100)]
    inputs, targets = lm.text_windows(np.concatenate(texts))
    assert targets[targets >= 0].tolist() == np.concatenate(texts).tolist()
    assert inputs.tolist() == np.concatenate([lm.windows(t)[0] for t in texts]).tolist()


def test_short_texts_and_ends_train_the_model(spark):
    docs = spark.createDataFrame([(i, "ab") for i in range(40)], "doc_id int, text string")
    model = lm.train(docs, BYTES)
    untrained = lm.start(model.frequencies)
    assert not np.array_equal(model.weights["out"], untrained["out"])
    symbols = model.symbols(np.frombuffer(b"ab", np.uint8))
    assert lm.log_probability(model.weights, *lm.windows(symbols)).ravel()[:3].min() > np.log(0.5)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id bigint, text string")
    result = lm.score(docs, docs.limit(0), BYTES).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in result} == {(1, 3, 0, 0), (2, 1, 0, 0)}
    assert all(math.isfinite(r.score) for r in result)


def test_the_vocabulary_is_looked_up_once(monkeypatch):
    asked, found = [], lm._encoding
    monkeypatch.setattr(lm, "_encoding", lambda ranks: asked.append(1) or found(ranks))
    tokenizer = lm.Tokenizer(BYTES)
    assert [tokenizer.ids(text).tolist() for text in (b"a", b"bc", b"")] == [[97], [98, 99], []]
    assert len(asked) == 1
