"""Phrases whose words occur together more often than chance, by SETM mining.

Texts are cut into pieces at punctuation. For each phrase length the
occurrences are a relation of places and phrases, sorted by place and stored.
Joining it with itself on adjacent places gives the phrases one word longer:
two phrases that overlap in all but one word. These groups are counted over
the whole corpus, and a semi-join with the frequent ones thins out the
occurrences before the next length is tried.

The relation is stored by slices of whole texts. A place is a word's number in
its slice; pieces are a place apart, so adjacent places are always in one
piece. The join of a slice is a merge of two sorted arrays.

Most groups occur once or twice, so there are nearly as many as occurrences. A
slice deals its groups by their hash to shares of the corpus's groups and sends
each share one block of sorted, compressed numbers. A share adds up its groups
and answers each slice with the frequent ones among them, again in one block.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketlake import session
from marketlake.llm.text import word_hashes
from marketlake.operators.quality import union_all

#: Stands for a piece's end among the words; no UTF-8 text holds this byte.
BREAK = b"\xff"
#: Stands between a share's words, each of which is a language, BREAK and the word; no word begins with a line feed.
NEXT = BREAK + b"\n"
ENDS = b".,;:!?\n\x0b\x0c\r"
SHAPE = bytes.maketrans(ENDS + bytes(range(65, 91)), BREAK * len(ENDS) + bytes(range(97, 123)))

#: Groups that one task adds up at a time, at most about so many.
SHARE = 2_000_000


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed; bytes of the same weight lie side by side, as most high ones are zero."""
    weights = np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(weights.tobytes(), "zstd", asbytes=True)


def _unpacked(block: bytes) -> np.ndarray:
    size = int.from_bytes(block[:8], "little")
    weights = np.frombuffer(pa.decompress(block[8:], 8 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(weights.reshape(8, size).T).view("<i8").reshape(size)


#: Rows of a slice: its occurrences (steps from place to place, and the group at
#: each), or its groups in one share, numbered from ``start``.
SLICE = {"slice": pa.int64(), "places": pa.binary(), "items": pa.binary(), "share": pa.int64(), "start": pa.int64(), "uses": pa.binary()}
#: Groups are words of a language; a further row for each language counts them all.
WORDS = pa.schema(SLICE | {"words": pa.binary(), "lang": pa.string(), "n": pa.int64()})
#: Groups are pairs of phrases.
PAIRS = pa.schema(SLICE | {"head": pa.binary(), "tail": pa.binary()})

#: A frequent group, or the frequent ones of a slice.
FREQUENT = {"a": pa.int64(), "id": pa.int64(), "of": pa.int64(), "items": pa.binary(), "ids": pa.binary()}
FREQUENT_WORDS = pa.schema(FREQUENT | {"lang": pa.string(), "word": pa.string()})
FREQUENT_PAIRS = pa.schema(FREQUENT | {"head": pa.int64(), "tail": pa.int64()})


def _batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Rows of ``schema``; columns that are not given are null."""
    rows = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in schema], schema=schema
    )


def _dealt(share: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups in the order of their shares, the number that each gets by it, and
    the shares that have any, with the number of their first group."""
    order = np.argsort(share, kind="stable")
    number = np.empty_like(order)
    number[order] = np.arange(len(order))
    return order, number, *np.unique(share[order], return_index=True)


def _words(docs: DataFrame, shares: int) -> DataFrame:
    """The occurrences of single words and, as groups, the words of each language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, b in enumerate(batches):
            known: dict[str, dict[bytes, int]] = {}
            totals: Counter[str] = Counter()
            names, found = [], [np.zeros(0, np.int64)]
            for lang, text in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                numbers = known.setdefault(lang, {BREAK: -1})
                parts = (text.as_py() or b"").translate(SHAPE).replace(BREAK, b" \xff ").split()
                for word in set(parts).difference(numbers):
                    numbers[word] = len(names)
                    names.append(lang.encode() + BREAK + word)
                found += [np.fromiter(map(numbers.__getitem__, parts), np.int64, len(parts)), np.array([-1])]
                totals[lang] += len(parts) - parts.count(BREAK)
            items = np.concatenate(found)
            places = np.flatnonzero(items >= 0)
            order, place, sent, start = _dealt((word_hashes(names) % np.uint64(shares)).astype(np.int64))
            items = place[items[places]]
            uses = np.bincount(items, minlength=len(names))
            ends = [*start[1:], len(names)]
            slice_ = (TaskContext.get().partitionId() << 32) + number
            yield _batch(WORDS, slice=[slice_], places=[_packed(np.diff(places, prepend=0))], items=[_packed(items)])
            yield _batch(
                WORDS, slice=np.full(len(sent), slice_), share=sent, start=start,
                uses=[_packed(uses[i:j]) for i, j in zip(start, ends, strict=False)],
                words=[NEXT.join([names[k] for k in order[i:j]]) for i, j in zip(start, ends, strict=False)],
            )
            yield _batch(WORDS, lang=list(totals), n=list(totals.values()))

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, from_arrow_schema(WORDS))


def _longer(found: DataFrame, frequent: DataFrame, shares: int) -> DataFrame:
    """The occurrences one word longer, from those of ``found`` that are in
    ``frequent`` groups (of a slice, items, ids), and the new groups, by shares.
    A group is a pair of ids, of the two overlapping phrases: head and tail."""

    def run(occurrences: pa.Table, groups: pa.Table) -> pa.Table:
        slice_ = occurrences["slice"][0].as_py()
        none = np.zeros(0, np.int64)
        ids, kept = (np.concatenate([none, *[_unpacked(x.as_py()) for x in groups[name]]]) for name in ("ids", "items"))
        order = np.argsort(ids)
        ids, kept = ids[order], kept[order]
        places, items = _unpacked(occurrences["places"][0].as_py()).cumsum(), _unpacked(occurrences["items"][0].as_py())
        # Semi-join: only occurrences of frequent phrases stay.
        number = np.full(1 + max(items.max(initial=0), kept.max(initial=0)), -1)
        number[kept] = np.arange(len(ids))
        stay = number[items] >= 0
        places, items = places[stay], number[items[stay]]
        # Merge-join on adjacent places.
        first = np.flatnonzero(places[1:] == places[:-1] + 1)
        kinds, items, uses = np.unique(items[first] * len(ids) + items[first + 1], return_inverse=True, return_counts=True)
        head, tail = (ids[part] for part in np.divmod(kinds, max(1, len(ids))))
        # Groups are numbered share by share, and within a share by head and tail.
        mixed = (head.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + tail.astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
        share = ((mixed >> np.uint64(32)) % np.uint64(shares)).astype(np.int64)
        order, place, sent, start = _dealt(share)
        blocks = [[_packed(x) for x in np.split(column[order], start[1:])] if len(sent) else [] for column in (head, tail, uses)]
        return pa.Table.from_batches([
            _batch(PAIRS, slice=[slice_], places=[_packed(np.diff(places[first], prepend=0))], items=[_packed(place[items])]),
            _batch(PAIRS, slice=np.full(len(sent), slice_), share=sent, start=start, head=blocks[0], tail=blocks[1], uses=blocks[2]),
        ])

    occurrences = found.where("places IS NOT NULL").select("slice", "places", "items")
    return occurrences.groupBy("slice").cogroup(frequent.groupBy("of")).applyInArrow(run, from_arrow_schema(PAIRS))


def _frequent(found: DataFrame, shares: int, least: int, pairs: bool = True) -> DataFrame:
    """The groups of ``found`` with ``least`` occurrences or more (a, id, and head
    and tail or lang and word), and for each slice that has some of them their
    numbers there and ids (of, items, ids)."""
    schema = FREQUENT_PAIRS if pairs else FREQUENT_WORDS

    def run(blocks: pa.Table) -> pa.Table:
        uses = [_unpacked(x.as_py()) for x in blocks["uses"]]
        if pairs:
            (heads, head), (tails, tail) = (
                np.unique(np.concatenate([_unpacked(x.as_py()) for x in blocks[name]]), return_inverse=True) for name in ("head", "tail")
            )
            kinds, kind = np.unique(head * len(tails) + tail, return_inverse=True)
        else:
            words = pa.chunked_array([pc.split_pattern(x, NEXT).flatten() for x in blocks["words"].chunks]).combine_chunks().dictionary_encode()
            kinds, kind = words.dictionary, words.indices.to_numpy()
        a = np.zeros(len(kinds), np.int64)
        np.add.at(a, kind, np.concatenate(uses))
        often = np.flatnonzero(a >= least)
        ids = np.full(len(kinds), -1)
        ids[often] = np.arange(len(often)) * shares + blocks["share"][0].as_py()
        if pairs:
            head, tail = np.divmod(kinds[often], len(tails))
            key = {"head": heads[head], "tail": tails[tail]}
        else:
            names = [name.split(BREAK) for name in kinds.take(pa.array(often)).to_pylist()]
            key = {"lang": [lang.decode() for lang, _ in names], "word": [word.decode(errors="replace") for _, word in names]}
        answers = []
        ends = np.cumsum([len(x) for x in uses])
        for slice_, start, its in zip(blocks["slice"].to_pylist(), blocks["start"].to_pylist(), np.split(ids[kind], ends[:-1]), strict=True):
            kept = np.flatnonzero(its >= 0)
            if len(kept):
                answers.append((slice_, _packed(start + kept), _packed(its[kept])))
        of, items, its = zip(*answers, strict=True) if answers else ((), (), ())
        return pa.Table.from_batches([_batch(schema, a=a[often], id=ids[often], **key), _batch(schema, of=of, items=items, ids=its)])

    blocks = found.where("share IS NOT NULL").select("share", "slice", "start", "uses", *(("head", "tail") if pairs else ("words",)))
    return blocks.groupBy("share").applyInArrow(run, from_arrow_schema(schema))


def weakest_cut(words: int) -> Column:
    """Score, k, l and r of the lowest-scoring cut of a phrase of so many words;
    k words come before the cut."""
    # Decimals of 15 and 17 digits: the product has 38 at most, so the quotient is exact.
    cuts = [
        f"struct((1000BD * CAST(a AS DECIMAL(15)) * CAST(n AS DECIMAL(17))) DIV "
        f"(CAST(heads[{k - 1}] AS DECIMAL(15)) * CAST(tails[{words - k - 1}] AS DECIMAL(15))) AS score, "
        f"{k} AS k, heads[{k - 1}] AS l, tails[{words - k - 1}] AS r)"
        for k in range(1, words)
    ]
    return F.expr(f"array_min(array({', '.join(cuts)}))")


def phrases(docs: DataFrame, least: int = 100, longest: int = 5, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language in ``docs`` (lang, text).

    A phrase has 2 to ``longest`` words, without case (A-Z), and ``a`` >=
    ``least`` occurrences in its language, overlapping ones included. Cut in
    two, with ``l`` and ``r`` occurrences of the parts among ``n`` words, it
    scores floor(1000 * a * n / (l * r)); the lowest-scoring cut counts, the
    first of equals. A phrase is left out if a longer one holds it and occurs
    as often. Returns lang, rank (from 1, by score, then a, then phrase),
    phrase, a, l, r, n and score.

    A null lang is ``und``; null and empty texts have no words; repeated rows
    count each time; further columns are ignored; an empty table has no phrases.
    """
    # Each task's words go to two shares, so these grow in number with the texts, not in size.
    shares = 2 * max(1, docs.rdd.getNumPartitions())
    found = session.materialize(_words(docs, shares), "phrases", compression="zstd")
    totals = found.where("n IS NOT NULL").groupBy("lang").agg(F.sum("n").alias("n"))
    counted = session.materialize(_frequent(found, shares, least, pairs=False), "phrases")
    levels = [counted.where("of IS NULL").select(
        "lang", "a", "id", F.col("word").alias("phrase"), F.col("word").alias("last"), F.array("a").alias("heads"), F.array("a").alias("tails")
    )]
    while len(levels) < longest:
        known = levels[-1]
        frequent = counted.where("of IS NOT NULL").select("of", "items", "ids")
        shares = 1 + (known.agg(F.sum("a")).first()[0] or 0) // SHARE
        found = session.materialize(_longer(found, frequent, shares), "phrases", compression="zstd")
        counted = session.materialize(_frequent(found, shares, least), "phrases")
        # heads and tails: occurrences of the phrase's first and last words, one to all of them.
        head = known.select(F.col("id").alias("head"), "lang", "phrase", "heads")
        tail = known.select(F.col("id").alias("tail"), "last", "tails")
        levels.append(session.materialize(counted.where("of IS NULL").select("head", "tail", "a", "id").join(head, "head").join(tail, "tail").select(
            "head", "tail", "a", "lang", "last", "id", F.concat_ws(" ", "phrase", "last").alias("phrase"),
            F.concat("heads", F.array("a")).alias("heads"), F.concat("tails", F.array("a")).alias("tails"),
        ), "phrases"))

    kept = []
    for words, phrase in enumerate(levels[1:], start=2):
        if words < len(levels):
            longer = levels[words].select(F.explode(F.array("head", "tail")).alias("id"), F.col("a").alias("as_often"))
            within = (phrase["id"] == longer["id"]) & (longer["as_often"] >= phrase["a"])
            phrase = phrase.join(longer, within, "left_anti")
        kept.append(phrase.join(totals, "lang").select("lang", "phrase", "a", "n", weakest_cut(words).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    scored = union_all(kept).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
