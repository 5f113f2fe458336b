"""SimHash near-duplicates by covering locality-sensitive hashing.

Each text gets a 64-bit SimHash fingerprint. Two texts are linked if their
fingerprints differ in at most ``radius`` bits, and linked texts form
components. Candidate pairs come from 2**(radius + 1) - 1 tables, each keyed
by the fingerprint under one bit mask. The masks cover every set of
``radius`` bits, so no linked pair is ever missed (see `covering_masks`).

Only distinct fingerprints are compared, so a million exact copies cost one
row. A table bucket with many fingerprints is cut into blocks that are
compared pair by pair in separate tasks, and each task returns a spanning
forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import session
from marketlake.llm.text import words

#: Most fingerprints of a table bucket that one block holds.
BLOCK = 4096

#: Links gathered before they are reduced to a forest.
LINKS_HELD = 1 << 20


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a UTF-8 text, as a signed 64-bit integer.

    A-Z are lower-cased. The features are all runs of ``shingle`` words,
    repeats included, hashed by XXH64 with seed 42; a shorter text is one
    feature, a text without words has fingerprint 0. A bit is set if it is
    set in more than half the hashes.
    """
    parts = words(text.lower() if text else None)
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle, len(parts)) - 1
    cut = zip(starts[: len(parts) - last].tolist(), ends[last:].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in cut), np.uint64, len(parts) - last)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        octets = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint of every row of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "fingerprint": [fingerprint(t, shingle) for t in b["text"]]})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInPandas(run, "doc_id long, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """2**(radius + 1) - 1 masks of 64 bits such that any ``radius`` bits are
    all absent from at least one mask.

    Bit i gets a vector m(i) of radius + 1 bits, and mask v holds bit i if
    the inner product of v and m(i) is odd. For any ``radius`` bits some
    nonzero v is orthogonal to all their vectors, so mask v leaves them out
    and two fingerprints that differ only there agree under it.
    """
    full = (1 << (radius + 1)) - 1
    vectors = [i % full + 1 for i in range(64)]
    masks = [sum(1 << i for i, m in enumerate(vectors) if (v & m).bit_count() % 2) for v in range(1, full + 1)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (each the smallest position of its set) after joining the sets of a[i] and b[i]."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low < high
        if not apart.any():
            return labels
        np.minimum.at(labels, high[apart], low[apart])
        while (labels != (up := labels[labels])).any():
            labels = up


def forest(groups: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join, within each group, all fingerprints connected by pairs
    at most ``radius`` bits apart. ``groups`` must be contiguous. Returns at
    most one link per fingerprint."""
    bits = prints.view(np.uint64)  # bitwise_count takes the absolute value of signed numbers
    labels, held, count = np.arange(len(prints)), [], 0
    at, shift = np.arange(len(prints)), 0
    while len(at):
        shift += 1
        at = at[at + shift < len(prints)]
        at = at[groups[at] == groups[at + shift]]
        near = at[np.bitwise_count(bits[at] ^ bits[at + shift]) <= radius]
        held.append((near, near + shift))
        count += len(near)
        if count > LINKS_HELD or not len(at):
            labels = _join_labels(labels, *map(np.concatenate, zip(*held, strict=True)))
            held, count = [], 0
    linked = labels != np.arange(len(prints))
    return prints[linked], prints[labels[linked]]


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Pairs (a, b) that connect all distinct ``fingerprint`` values within ``radius`` bits."""
    masks = F.array(*[F.lit(m).cast("long") for m in covering_masks(radius)])
    keyed = prints.select("fingerprint", F.posexplode(masks).alias("table", "mask")).select(
        "table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"), "fingerprint"
    )
    # Buckets too large for one block: each pair of their blocks is compared on its own.
    large = keyed.groupBy("table", "key").count().where(F.col("count") > BLOCK)
    blocks = F.coalesce(F.ceil(F.col("count") / (BLOCK / 2)).cast("int"), F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    others = F.when(blocks > 1, F.filter(F.sequence(F.lit(0), blocks - 1), lambda x: x != own)).otherwise(
        F.array(F.lit(0))
    )
    dealt = (
        keyed.join(large, ["table", "key"], "left")
        .select("table", "key", "fingerprint", own.alias("own"), F.explode(others).alias("other"))
        .select(
            "table", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint"
        )
    )
    group = ["table", "key", "low", "high"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for b in batches:
            b = b if rest is None else pd.concat([rest, b], ignore_index=True)
            keys = b[group].to_numpy(np.int64)
            new = np.ones(len(b), bool)
            new[1:] = (keys[1:] != keys[:-1]).any(axis=1)
            cut = int(np.flatnonzero(new)[-1]) if len(b) else 0
            rest, whole = b.iloc[cut:], b.iloc[:cut]
            yield compared(whole, new[:cut])
        if rest is not None:
            yield compared(rest, np.arange(len(rest)) == 0)

    def compared(b: pd.DataFrame, new: np.ndarray) -> pd.DataFrame:
        a, c = forest(np.cumsum(new), b["fingerprint"].to_numpy(np.int64), radius)
        return pd.DataFrame({"a": a, "b": c})

    return dealt.repartition(*group).sortWithinPartitions(*group).mapInPandas(run, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b), root being the smallest
    node it is connected to; roots themselves are left out.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Each
    step is a grouped minimum and a join, so a node with very many links is
    combined before the shuffle and split by the adaptive skew join. Every
    round is stored in the shared checkpoint folder.
    """

    def star(e: DataFrame, larger: bool) -> DataFrame:
        both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else e
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = both.join(least, "a")
        if larger:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b"))
        ).where("a != b")

    down = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now = session.materialize(down, "components")
    state = None
    while True:
        after = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = after
        # Larger neighbours first, then smaller ones; both keep a > b.
        now = session.materialize(star(star(now, True).distinct(), False).distinct(), "components")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """doc_id, fingerprint (signed 64 bits) and component_id of every document.

    ``component_id`` is the smallest doc_id among the documents reachable by
    links of at most ``radius`` differing bits, the document itself included.
    Null and empty texts have fingerprint 0 and are linked like any other;
    repeated rows keep their rows; a null doc_id names a component only if
    the component has no other; an empty table gives no rows; further
    columns of ``docs`` are ignored.
    """
    prints = session.materialize(fingerprints(docs, shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = components(links(distinct.select("fingerprint"), radius))
    nodes = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    least = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    named = nodes.join(least, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
