"""Search, mixing, fixity and the whole pipeline, on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlake.llm import fixity, jobs, mixing, topk


def test_top_k_against_all_products(spark, monkeypatch):
    """Ties, repeated and short vectors, nulls, and blocks small enough to be many."""
    monkeypatch.setattr(topk, "BLOCK", 50)
    rng = np.random.default_rng(0)
    rows = [(i, (rng.normal(size=8) * rng.choice([0.2, 1, 3])).tolist()) for i in range(300)]
    rows += [(300 + i, [0.5] * 8) for i in range(60)] + [(400, [1.0, 2.0]), (402, [])]
    odd = [(500, None), (502, [1.0, None]), (504, [float("nan")]), (506, [float("inf")])]
    table = spark.createDataFrame(rows + odd, "vec_id long, v array<double>").withColumn("level", F.lit("own"))
    vectors = topk.quantize(table)
    found = topk.top_k(vectors, vectors.where("vec_id % 10 = 0"), k=5).collect()
    whole = {i: np.floor(256 * np.array(v + [0.0] * (8 - len(v)))).astype(int) for i, v in rows}
    expected = set()
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ x), i) for i, x in whole.items() if i != q)[:5]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert set(map(tuple, found)) == expected and len(found) == len(expected)
    few = vectors.where("vec_id < 3")
    assert topk.top_k(few, few, k=5).count() == 6
    assert topk.top_k(vectors.where("false"), vectors.where("false")).count() == 0


def test_targets_share_what_is_cut_off():
    assert mixing.fill_targets([10, 100, 100], [5, 2, 1], 200, 2) == pytest.approx([20, 120, 60])
    assert mixing.fill_targets([0, 0], [1, 1], 0, 2) == [0, 0]


def test_flow_repeats_nothing_while_other_text_is_left():
    # Source 0 could take the shared pattern, but source 1 has nothing else.
    flow = mixing.min_cost_flow([100, 100], [[0], [0, 1]], [100, 100], 2)
    assert flow == [{0: 100}, {1: 100}]
    assert mixing.min_cost_flow([10], [[0]], [15], 2) == [{0: 15}]
    assert mixing.min_cost_flow([10], [[]], [15], 2) == [{}]


def test_long_documents_do_not_spoil_a_target(spark):
    """A made-up source with documents of 5,000, 3,000 and 900 words among short ones, at many targets."""
    sizes = [5000, 3000, 900, *[10] * 400]
    docs = spark.createDataFrame([(i, ["a"], n) for i, n in enumerate(sizes)], "doc_id long, sources array<string>, size long")
    for target in (2000, 5500, 8000, 13000, 17000, 25000):
        taken = mixing.mix(docs, {"a": target}).agg(F.sum(F.col("size") * F.size("used_for"))).first()[0]
        assert abs(taken - target) <= 20


def test_many_sources(spark):
    """50,000 sources with two documents each are mixed without a solver."""
    docs = spark.range(100_000).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"), (F.col("id") % 50_000).cast("string").alias("source"))
    mixed = jobs.source_mix(docs)
    assert mixed.count() == 100_000
    assert mixed.agg(F.sum("taken")).first()[0] == pytest.approx(1.5 * 300_000, rel=0.05)


def test_mix_meets_overlapping_targets(spark):
    rows = [(i, [["a"], ["a", "b"], [None], None][i % 4], 10 + i % 7) for i in range(2000)]
    docs = spark.createDataFrame(rows + [rows[0]] * 2 + [(None, ["b"], None)], "doc_id long, sources array<string>, size long")
    targets = {"a": 9000.0, "b": 3000.0, None: 5000.0}
    mixed = mixing.mix(docs, targets)
    taken = {r["s"]: r["n"] for r in mixed.select("size", F.explode("used_for").alias("s")).groupBy("s").agg(F.sum("size").alias("n")).collect()}
    assert all(abs(taken[s] - t) <= 17 for s, t in targets.items())
    assert mixed.count() == docs.count() and mixed.agg(F.max(F.size("used_for"))).first()[0] <= 2
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix(docs.repartition(7), targets).collect()))
    assert mixing.mix(docs.where("false"), targets).count() == 0


def test_audit_finds_every_damaged_record(spark, monkeypatch):
    monkeypatch.setattr(fixity, "RANGE", 500)
    monkeypatch.setattr(fixity, "FANOUT", 3)
    pages = spark.createDataFrame(
        [(i, f"http://example.com/{i}", "<p>text</p>" * (i % 9)) for i in range(200)] + [(None, None, None), (7, "http://example.com/7", "")],
        "page_id long, url string, html string",
    )
    records = fixity.warc_records(pages)
    places = sorted((r["archive"], r["position"], len(r["record"])) for r in records.collect())
    assert all(a[1] + a[2] == b[1] for a, b in zip(places, places[1:], strict=False) if a[0] == b[0])
    assert fixity.audit(records, records).count() == 0
    archive, at = places[50][0], [p[1] for p in places]
    here = lambda i: F.col("position") == at[i]
    other = records.where(~here(60)).withColumn("record", F.when(here(50), F.lit(b"?")).otherwise(F.col("record")))
    other = other.unionByName(spark.createDataFrame([(archive, at[-1] + 10**6, b"new")], "archive string, position long, record binary"))
    found = {(r["position"], r["status"]) for r in fixity.audit(records, other).collect()}
    assert found == {(at[50], "damaged"), (at[60], "missing"), (at[-1] + 10**6, "extra")}
    assert fixity.audit(records.where("false"), records.where("false")).count() == 0
    assert fixity.audit(records, records.where("false")).count() == len(places)


def test_pipeline_stages_keep_the_documents_columns(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.session.materialize(stage(spark, docs, odd_dir), "test")
        assert kept.dtypes == docs.dtypes, name
        assert kept.count() > 0.5 * docs.count(), name
        docs = kept
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert tokens.count() == docs.count()
