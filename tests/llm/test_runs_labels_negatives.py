"""Periodic runs, toxicity and hard negatives, on small made-up rows with odd ones among them."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from retentio.llm import hard_negatives, periodic_runs, toxicity

WORD = re.compile(r"[^\x20\x09-\x0d]+")


def runs_by_hand(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            first = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - first + period if at > first else 0
            if length >= max(6, 4 * period):
                found.setdefault((first, length), period)
            at += at == first
    return sorted((start, period, length) for (start, length), period in found.items())


def test_runs_match_brute_force(spark):
    rng = np.random.default_rng(2)
    texts = [None, "", " \t ", "a", "a a a a a", "a a a a a a", "é é é é " * 4, "x " + "one two three " * 5 + "one\nlast", "same " * 3000]
    for _ in range(60):
        parts = [" ".join(rng.choice(list("abc"), rng.integers(1, 5))) for _ in range(6)]
        texts.append(" ".join(" ".join([p] * rng.integers(1, 7)) for p in parts))
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)] + [(7, texts[7], 1, "y")]
    docs = spark.createDataFrame(rows, "key long, body string, doc_id int, runs string")
    got = periodic_runs.collapse_runs(docs, "key", "body").collect()
    assert len(got) == len(rows)
    for row in got:
        words = WORD.findall(texts[row.doc_id] or "")
        expected = runs_by_hand(words)
        gone = {i for start, period, length in expected for i in range(start + period, start + length)}
        assert [(r.start, r.period, r.length) for r in row.runs] == expected
        assert (row.n_words, row.collapsed) == (len(words), " ".join(w for i, w in enumerate(words) if i not in gone))
    assert periodic_runs.run_digests(docs.limit(0).select(F.col("key").alias("doc_id"), F.col("body").alias("text"))).count() == 0


def test_most_repetitive_run_and_digests(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b z q q q q q q q"), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    assert tuple(rows[1])[1:6] == (2, 9, 7, 1, 7000)
    assert rows[1].runs_sha256 == spark.range(1).select(F.sha2(F.lit("0,8,2\n9,7,1\n").cast("binary"), 256)).first()[0]
    assert rows[1].collapsed_sha256 == spark.range(1).select(F.sha2(F.lit("a b z q").cast("binary"), 256)).first()[0]
    assert tuple(rows[2])[1:6] == (0, None, None, None, None)


@pytest.fixture(scope="module")
def rated(spark):
    """Made-up texts of invented words; every third one is labelled toxic and holds some of six marker words."""
    rng = np.random.default_rng(4)
    vocabulary = ["".join(rng.choice(list("abdegilmnoprstu"), rng.integers(2, 9))) for _ in range(900)]
    rows = []
    for i in range(900):
        words = list(rng.choice(vocabulary, rng.integers(5, 200)))
        if i % 3 == 0:
            for word in rng.choice(["zukk", "vazzik", "quorx", "zzeph", "jixxor", "wyvvok"], rng.integers(1, 4)):
                words.insert(int(rng.integers(0, len(words) + 1)), word.upper() if i % 2 else word)
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return rows


def test_toxicity_finds_held_out_texts(spark, rated):
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rated] + [(-1, None, "x"), (-2, "", "x"), (-3, "?!", "x")], "doc_id long, text string, toxicity string")
    labels = [(i, y) for i, _, y in rated if i % 4] + [(5, None), (None, 1), (10**6, 1), (6, 1)]
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    held_out = [(scores[i] >= toxicity.THRESHOLD, y == 1) for i, _, y in rated if i % 4 == 0]
    assert np.mean([a == b for a, b in held_out]) >= 0.97
    assert scores[-1] == scores[-2] == scores[-3] == min(scores.values())
    assert all(0 <= s <= 1 for s in scores.values())


def test_toxicity_without_labels_is_constant(spark, rated):
    docs = spark.createDataFrame([(i, t) for i, t, _ in rated[:20]], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train(docs, none)
    assert toxicity.score_toxicity(docs, model).select("toxicity").distinct().count() == 1
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("blocks", [(16_384, 8_192), (3, 40)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", blocks[0])
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", blocks[1])
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(3, 11))
    vectors = [(centres[i % 3] + rng.normal(size=11) * (0.2 + i % 5)).tolist() for i in range(150)]
    vectors[20] = vectors[30] = vectors[31] = vectors[10]
    vectors[40] = [0.0] * 11
    rows = [(i, v, i % 3 if i % 17 else (i + 1) % 3, "x") for i, v in enumerate(vectors)]
    odd = [(200, None, 1, "x"), (201, [1.0] * 10 + [None], 1, "x"), (202, [float("nan")] * 11, 1, "x"), (203, [1.0] * 11, None, "x"), (None, [9.0] * 11, 1, "x"), (204, [1.0] * 3, 1, "x")]
    table = spark.createDataFrame([*rows, rows[7], *odd], "vec_id long, embedding array<double>, label int, score string")
    got = hard_negatives.mine(table, F.col("id") % 10 == 0, positives=3, negatives=4).collect()
    grains, labels = np.floor(np.array(vectors) * 256).astype(int), np.array([r[2] for r in rows])
    expected = set()
    for anchor in range(0, 150, 10):
        scores = grains @ grains[anchor]
        order = [i for i in np.lexsort((np.arange(150), -scores)) if i != anchor]
        for positive in [i for i in order if labels[i] == labels[anchor]][:3]:
            fits = [i for i in order if labels[i] != labels[anchor] and 30 * scores[positive] <= 100 * scores[i] <= 90 * scores[positive]]
            expected |= {(anchor, int(positive), rank, int(i), int(scores[positive]), int(scores[i])) for rank, i in enumerate(fits[:4], 1)}
    assert len(got) == len(expected) > 20
    assert {tuple(r) for r in got} == expected
    assert hard_negatives.mine(table.limit(0), F.col("id") % 10 == 0).count() == 0
