"""Exact top-k search by inner product.

Vectors are processed by descending length. An orthogonal rotation (the right
singular vectors of the whole table) moves most of the length into the first
coordinates, so a partial sum over those plus the Cauchy-Schwarz bound
|q_rest| * |x_rest| on the remainder soon shows that a vector cannot reach a
query's k-th best score. Survivors are scored exactly in integers.

Queries and vectors are cut into blocks of bounded size. The longest block
gives every query a first threshold; then each other vector is sent to those
query blocks alone in which it is long enough to reach a threshold, and each
pair of blocks is compared in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake import session

#: Vectors or queries in a block.
BLOCK = 4096

#: Bands of descending length that the blocks are ordered by.
LEVELS = 64

#: Vectors of a block compared at a time, partial sums taken, and pairs scored at a time.
PART, STEPS, PAIRS = 512, 4, 1 << 16

FOUND = "query_id long, vec_id long, score long"


def quantize(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and v, each component x turned into floor(scale * x); rows whose
    vector is null or holds a null or non-finite component are left out."""
    x = F.col("v").cast("array<double>")
    usable = F.col("v").isNotNull() & ~F.exists(
        x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    )
    return vectors.where(usable).select("vec_id", F.transform(x, lambda c: F.floor(scale * c).cast("long")).alias("v"))


def _square(vector: str) -> Column:
    """The squared length of a vector of integers."""
    return F.aggregate(vector, F.lit(0.0), lambda s, c: s + c.cast("double") * c)


def _matrix(arrays: pd.Series, width: int) -> np.ndarray:
    """Integer vectors as rows, shorter ones filled up with zeros."""
    out = np.zeros((len(arrays), width), np.int64)
    for i, a in enumerate(arrays):
        out[i, : len(a)] = a
    return out


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of the table, by descending singular value, from
    the width x width matrix of summed products."""

    def gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for b in batches:
            x = _matrix(b["v"], width).astype(float)
            total += x.T @ x
        yield pd.DataFrame({"place": np.arange(width * width), "total": total.reshape(-1)})

    sums = vectors.select("v").mapInPandas(gram, "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
    found = sums.toPandas()  # width * width rows
    total = np.zeros(width * width)
    total[found["place"]] = found["total"]
    return np.linalg.svd(total.reshape(width, width))[0]


def _best(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows of each query: highest score, then smallest vec_id."""
    found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found[found.groupby("query_id").cumcount() < k]


def search_block(queries: pd.DataFrame, vectors: pd.DataFrame, turn: np.ndarray, k: int) -> pd.DataFrame:
    """The k best vectors of the block for each query whose threshold they can reach.

    ``queries`` has vec_id, v and least: the score that its k-th best has at least.
    """
    width = len(turn)
    q, x = _matrix(queries["v"], width), _matrix(vectors["v"], width)
    turned_q, turned_x = q @ turn, x @ turn
    # Length of what is left of each vector from every coordinate on.
    left_q, left_x = (np.sqrt(np.cumsum(t[:, ::-1] ** 2, axis=1)[:, ::-1]) for t in (turned_q, turned_x))
    ids, query_ids = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    least = queries["least"].to_numpy(float).copy()
    order, out = np.argsort(-left_x[:, 0], kind="stable"), []
    for at in range(0, len(order), PART):
        part = order[at : at + PART]
        # Rounding in the rotated sums stays far below this margin.
        slack = 1e-9 * left_q[:, 0] * left_x[part[0], 0] + 1e-6
        live = np.flatnonzero(left_q[:, 0] * left_x[part[0], 0] + slack >= least)
        if not len(live):
            break
        total = np.where(query_ids[live][:, None] == ids[part], -np.inf, 0.0)
        for a, b in zip(cuts := np.unique(np.linspace(0, width, STEPS + 1).astype(int)), cuts[1:], strict=False):
            total += turned_q[live, a:b] @ turned_x[part, a:b].T
            reach = total + slack[live, None]
            if b < width:
                reach = reach + np.outer(left_q[live, b], left_x[part, b])
            reach = reach >= np.maximum(least[live, None], np.finfo(float).min)
            queries_left, vectors_left = reach.any(axis=1), reach.any(axis=0)
            live, part = live[queries_left], part[vectors_left]
            total, reach = total[queries_left][:, vectors_left], reach[queries_left][:, vectors_left]
        if not len(live):
            continue
        if len(part) > k:
            floor = np.partition(total, len(part) - k, axis=1)[:, len(part) - k] - 2 * slack[live]
            least[live] = np.maximum(least[live], floor)
            reach &= total + slack[live, None] >= floor[:, None]
        i, j = np.nonzero(reach)
        i, j = live[i], part[j]
        score = np.concatenate([
            np.einsum("nd,nd->n", q[i[c : c + PAIRS]], x[j[c : c + PAIRS]]) for c in range(0, len(i), PAIRS)
        ] or [np.zeros(0, np.int64)])
        out.append(_best(pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[j], "score": score}), k))
    return _best(pd.concat(out), k) if out else pd.DataFrame(columns=["query_id", "vec_id", "score"]).astype("int64")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: for each row of ``queries``
    the k rows of ``vectors`` with the highest inner product, ties to the
    smaller vec_id, the query's own vec_id left out.

    Both hold vec_id and v, an array of integers (see `quantize`) below 2**26
    in size, so sums stay exact. A shorter vector counts as filled up with
    zeros. Queries with fewer than k others return them all. Repeated rows of
    ``vectors`` are candidates each; repeated queries count once. Empty
    tables give no rows; further columns are ignored.
    """
    spark = vectors.sparkSession
    rows = session.materialize(
        vectors.select("vec_id", "v", _square("v").alias("length")),
        "top_k",
    )
    asked = session.materialize(queries.select("vec_id", "v").dropDuplicates(["vec_id"]), "top_k")
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width")).first()
    width = max(size["width"] or 0, asked.agg(F.max(F.size("v"))).first()[0] or 0, 1)
    turn = spark.sparkContext.broadcast(rotation(rows, width))
    blocks, query_blocks = 1 + size["n"] // BLOCK, 1 + asked.count() // BLOCK

    # Bands of about equal size by descending length, each cut into blocks by
    # a hash. A length that very many vectors share takes several bands' blocks.
    bands = min(blocks, LEVELS)
    shares = F.percentile_approx("length", [i / bands for i in range(1, bands)] or [0.5], 10_000)
    edges = sorted(rows.select(shares).first()[0] or [], reverse=True) if bands > 1 else []
    floors = sorted(set(edges), reverse=True)
    parts = F.array(*[F.lit(-(-blocks // bands) * edges.count(e)) for e in floors], F.lit(-(-blocks // bands)))
    level = sum((F.when(F.col("length") < e, 1).otherwise(0) for e in floors), F.lit(0))
    placed = rows.select("vec_id", "v", "length", level.alias("level")).withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), F.element_at(parts, F.col("level") + 1)).cast("int")
    )
    own = F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("query_block")

    def meet(asked: DataFrame, stored: DataFrame) -> DataFrame:
        """Each vector of ``stored`` against the query blocks in which its
        length can reach some query's ``least``; each pair of blocks in one task."""
        # |x|^2 must be at least least^2 / |q|^2; the margin covers rounding.
        needed = F.when(F.col("least") > 0, F.col("least") * F.col("least") / _square("v") * (1 - 1e-9)).otherwise(0.0)
        shortest = [float("inf")] * query_blocks
        for block, square in asked.groupBy(own).agg(F.min(needed)).collect():  # one row for each query block
            shortest[block] = square
        worth = F.filter(
            F.sequence(F.lit(0), F.lit(query_blocks - 1)), lambda b: F.get(F.lit(shortest), b) <= F.col("length")
        )
        every = stored.withColumn("query_block", F.explode(worth)).drop("length")
        sides = asked.select("vec_id", "v", "least", own)
        pairs = every.select("query_block", *[F.col(c).alias(c) for c in ("level", "part")]).distinct()
        return (
            sides.join(pairs, "query_block")
            .groupBy("query_block", "level", "part")
            .cogroup(every.groupBy("query_block", "level", "part"))
            .applyInPandas(lambda q, x: search_block(q, x, turn.value, k), FOUND)
        )

    first = meet(asked.withColumn("least", F.lit(float("-inf"))), placed.where("level = 0 AND part = 0"))
    first = session.materialize(first, "top_k")
    reached = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") == k)
    known = asked.join(reached, asked["vec_id"] == reached["query_id"], "left").select(
        "vec_id", "v", F.coalesce(F.col("least").cast("double"), F.lit(float("-inf"))).alias("least")
    )
    others = meet(known, placed.where("NOT (level = 0 AND part = 0)"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = first.unionByName(others).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
