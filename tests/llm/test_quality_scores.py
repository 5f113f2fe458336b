"""The line probabilities against all label sequences, and scores on texts held out."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from marketlake.llm import crf, jobs, quality_scores, text

GOOD = "The committee met on Tuesday and agreed to publish the report.\nIts members will meet again next month."
BAD = "BUY!! NOW!! $$$ ***\n$$$ &&& ### CLICK!! HERE!!\nBUY!! NOW!! $$$ ***"


def test_probabilities_equal_the_sum_over_all_labellings():
    random = np.random.default_rng(3)
    for n in range(1, 7):
        model = crf.Crf(random.normal(size=(4, 2)), random.normal(size=2), random.normal(size=(2, 2)))
        features = random.normal(size=(n, 4))
        scores = features @ model.weight + model.bias
        weights, ones = 0.0, np.zeros(n)
        for labels in itertools.product((0, 1), repeat=n):
            total = sum(scores[i, y] for i, y in enumerate(labels)) + sum(model.step[a, b] for a, b in itertools.pairwise(labels))
            weights += np.exp(total)
            ones += np.exp(total) * np.array(labels)
        assert np.allclose(model.marginals(features), ones / weights)


def test_long_sequences_stay_finite():
    model = crf.Crf(np.array([[-40.0, 40.0]]), np.zeros(2), np.array([[5.0, -5.0], [-5.0, 5.0]]))
    found = model.marginals(np.ones((50_000, 1)))
    assert np.isfinite(found).all() and found.min() > 0.99


@pytest.fixture(scope="module")
def model(spark):
    """Fitted to made-up texts, good ones and advertisements."""
    text.prepare(spark)
    rows = [(i, GOOD if i % 2 else BAD, "x") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    return quality_scores.train(docs, spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int"))


def test_odd_texts(spark, model):
    rows = [(1, GOOD, "x"), (1, GOOD, "x"), (2, BAD, "x"), (3, None, None), (4, " \n\n", "x"), (None, (GOOD + "\n") * 20_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = quality_scores.score_quality(docs, model).collect()
    assert [(r["doc_id"], r["n_lines"]) for r in found] == [(1, 2), (1, 2), (2, 3), (3, 0), (4, 0), (None, 40_000)]
    assert [r["predicted"] for r in found[:5]] == [1, 1, 0, 0, 0]
    assert all(0 <= r["score"] <= 1 for r in found)


def test_lines_around_a_doubtful_one_decide(model):
    """A short line is likelier good between good lines than between bad ones."""
    between = lambda around: model.marginals(quality_scores.describe(f"{around}\nMore here\n{around}".encode())[0])
    lines = [len(t.split("\n")) for t in (GOOD, BAD)]
    assert between(GOOD)[lines[0]] > between(BAD)[lines[1]]


def test_without_rows_or_labels(spark):
    docs = spark.createDataFrame([(1, GOOD)], "doc_id long, text string")
    empty = quality_scores.train(docs, spark.createDataFrame([(1, None)], "doc_id long, quality int"))
    assert quality_scores.score_quality(docs, empty).first()["score"] == 0
    assert quality_scores.score_quality(docs.limit(0), empty).count() == 0


def test_held_out_documents(spark, medium_dir):
    found = jobs.quality_of_documents(spark, medium_dir)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    judged = found.where("held_out").join(labels, "doc_id").toPandas()
    assert (judged["predicted"] == judged["quality"]).mean() > 0.95
