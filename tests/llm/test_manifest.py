"""The manifest's hashes and proofs against trees built by plain recursion."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from marketlake.llm import manifest

SCHEMA = "id long, lang string, body string, path_ string, place long, hash string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*fields) -> str:
    return digest(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def climb(nodes: list[str]) -> tuple[str, list[str]]:
    """The root over ``nodes`` and the siblings of each node up to it, in one text."""
    beside = [""] * len(nodes)
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    beside[leaf] += "".join(nodes[j] for j in run if j != k)
        under = [[leaf for k in run for leaf in under[k]] for run in runs]
        nodes = [digest(*[nodes[k] for k in run]) for run in runs]
    return nodes[0], beside


def plain_manifest(rows: list[tuple]) -> set[tuple]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0), plain_leaf(*row[:3])))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: climb([leaf for _, leaf in sorted(groups[n])]) for n in names}
    root, above = climb([trees[n][0] for n in names])
    return {
        (leaf, trees[n][0], root, digest(beside + up))
        for n, up in zip(names, above, strict=True)
        for (_, leaf), beside in zip(sorted(groups[n]), trees[n][1], strict=True)
    }


def sealed(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1, None) for r in rows], SCHEMA).repartition(5)
    return manifest.seal(docs.withColumn("leaf", manifest.leaf("id", "lang", "body")), group="lang", order="id")


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8}, {"en": 9, None: 1}, {"a": 65, "b": 64, "ä": 3, "": 8}, {f"l{i}": 1 + i % 3 for i in range(20)}])
def test_equals_a_plain_tree(spark, sizes):
    rows = [(i, lang, None if i % 7 == 3 else f"Text é {i}") for lang, n in sizes.items() for i in range(n)]
    random.Random(1).shuffle(rows)
    found = sealed(spark, rows).select("leaf", "subroot", "root", manifest.proof(), manifest.fold("leaf")).collect()
    assert {tuple(r)[:4] for r in found} == plain_manifest(rows)
    assert len(found) == len(rows)
    assert all(r[4] == r["root"] for r in found)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    found = sealed(spark, [(i, "en", f"Text {i}") for i in range(20)])
    changed = found.select("root", manifest.fold(manifest.leaf("id", "lang", F.lower("body"))).alias("to"))
    assert changed.where("to = root").count() == 0


def test_repeated_rows_nulls_and_clashing_columns(spark):
    """Repeated rows have a leaf each; columns named like the tree's own are kept."""
    rows = [(None, None, None), (None, None, None), (1, None, ""), (1, "en", "a"), (1, "en", "a"), (1, "en", "b")]
    found = sealed(spark, rows)
    assert found.columns == ["id", "lang", "body", "path_", "place", "hash", "leaf", "subroot", "root", "path"]
    assert {tuple(r) for r in found.select("leaf", "subroot", "root", manifest.proof()).collect()} == plain_manifest(rows)
    assert found.where("place = 1").count() == 6


def test_no_rows(spark):
    assert sealed(spark, []).count() == 0
