"""Removal of passages that repeat across documents.

Every window of ``size`` consecutive words is hashed (Rabin-Karp) and counted
in Spark. A word goes if some window over it has the same words as a window
that starts earlier: in a document with a smaller id, or earlier in the same
document. Overlapping windows merge into the longest removable spans.

A corpus has about as many windows as words, so the shuffle carries them
packed: one row per Arrow batch and bucket of the hash range, with 7 bytes of
hash and one or two bytes of position per window. Windows repeated within a
batch are settled there and only the earliest is sent, so a passage found in
a third of all documents reaches its bucket once per batch. What a bucket
finds goes back packed too, one row for each shelf of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.text import window_hashes, word_hashes, words

#: Bytes of text whose windows share a bucket (about 700,000 windows), and of
#: the documents that share a shelf.
BUCKET_BYTES = SHELF_BYTES = 4 << 20

#: Bytes of a hash that are sent; the bucket stands for the highest.
SENT = 7


def pack(numbers: np.ndarray) -> bytes:
    """Unsigned integers below 2**32 as four planes of bytes, the lowest
    first; the planes of small numbers are zeros, which compress to nothing."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").reshape(-1).astype(np.int64)


def spans(starts: np.ndarray, size: int) -> list[tuple[int, int]]:
    """The longest spans [from, to) that windows of ``size`` words at ``starts`` cover together."""
    if not len(starts):
        return []
    at = np.unique(starts)
    cut = np.flatnonzero(np.diff(at) > size)
    return list(zip(at[np.r_[0, cut + 1]].tolist(), (at[np.r_[cut, len(at) - 1]] + size).tolist(), strict=True))


def _batch_windows(docs: pd.DataFrame, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of a batch: ids of the documents that have any, the position of
    each one's first window, and the hashes of all windows."""
    ids, hashes = [], []
    for doc, text in zip(docs["doc_id"], docs["text"], strict=True):
        h = window_hashes(word_hashes(words(text)), size)
        if len(h):
            ids.append(doc)
            hashes.append(h)
    first = np.cumsum([0, *map(len, hashes)])[:-1]
    return np.array(ids, np.int64), first, np.concatenate(hashes or [np.zeros(0, np.uint64)])


def _windows(docs: DataFrame, size: int, buckets: int) -> DataFrame:
    """Packed windows of all documents. ``hashes`` is empty in rows whose
    windows repeat an earlier one of the same batch."""

    def rows(bucket: int, ids: np.ndarray, first: np.ndarray, at: np.ndarray, hashes: bytes) -> tuple:
        doc = np.searchsorted(first, at, "right") - 1
        present = np.unique(doc)
        return bucket, ids[present].tobytes(), pack(np.diff(first[present], prepend=0)), pack(np.diff(at, prepend=0)), hashes

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            ids, first, hashes = _batch_windows(b.sort_values("doc_id", kind="stable"), size)
            if not len(hashes):
                continue
            order = np.argsort(hashes, kind="stable")
            same = np.concatenate(([False], hashes[order[1:]] == hashes[order[:-1]]))
            # A repeated row has its twin's windows: those are not earlier, so they are judged with all others.
            doc = ids[np.searchsorted(first, order, "right") - 1]
            start = order - first[np.searchsorted(first, order, "right") - 1]
            run_start = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
            later = same & ((doc != doc[run_start]) | (start != start[run_start]))
            sent = np.sort(order[~same])
            bucket = ((hashes[sent] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            by = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[by])) + 1
            out = [
                rows(int(bucket[part[0]]), ids, first, sent[part], hashes[sent[part]].view(np.uint8).reshape(-1, 8)[:, :SENT].tobytes())
                for part in np.split(by, cuts)
            ]
            if later.any():
                # Nothing is left to compare, so any bucket will do.
                out.append(rows(int(bucket[0]), ids, first, np.sort(order[later]), b""))
            yield pd.DataFrame(out, columns=["bucket", "docs", "firsts", "places", "hashes"])

    return docs.mapInPandas(run, "bucket int, docs binary, firsts binary, places binary, hashes binary")


def _shelf(ids: np.ndarray, shelves: int) -> np.ndarray:
    """Shelf of each document, by a hash of its id."""
    distinct, same = np.unique(ids, return_inverse=True)
    hashes = [xxhash.xxh64_intdigest(i.tobytes(), 42) for i in distinct]  # Spark's xxhash64 of a long
    return (np.array(hashes, np.uint64).view(np.int64) % shelves)[same]


def _later_windows(bucket: pd.DataFrame, shelves: int) -> pd.DataFrame:
    """The bucket's windows that repeat an earlier one: ids and starts, packed by shelf."""
    sent, later = [], []
    for row in bucket.itertuples():
        ids, first = np.frombuffer(row.docs, np.int64), np.cumsum(unpack(row.firsts))
        at = np.cumsum(unpack(row.places))
        k = np.searchsorted(first, at, "right") - 1
        if row.hashes:
            value = np.zeros((len(at), 8), np.uint8)
            value[:, :SENT] = np.frombuffer(row.hashes, np.uint8).reshape(-1, SENT)
            sent.append((ids[k], at - first[k], value.view(np.uint64).reshape(-1)))
        else:
            later.append((ids[k], at - first[k]))
    if sent:
        doc, start, value = (np.concatenate(x) for x in zip(*sent, strict=True))
        order = np.argsort(value, kind="stable")
        same = value[order[1:]] == value[order[:-1]]
        many = order[np.r_[False, same] | np.r_[same, False]]
        many = many[np.lexsort((start[many], doc[many], value[many]))]
        new = np.r_[True, value[many][1:] != value[many][:-1]][: len(many)]
        least = many[np.maximum.accumulate(np.where(new, np.arange(len(many)), 0))]
        repeats = many[(doc[many] != doc[least]) | (start[many] != start[least])]
        later.append((doc[repeats], start[repeats]))
    doc, start = (np.concatenate(x) for x in zip(*later, strict=True))
    shelf = _shelf(doc, shelves)
    order = np.lexsort((start, doc, shelf))
    parts = np.split(order, np.flatnonzero(np.diff(shelf[order])) + 1) if len(order) else []
    rows = [
        (int(shelf[p[0]]), *(x.tobytes() for x in np.unique(doc[p], return_counts=True)), pack(start[p])) for p in parts
    ]
    return pd.DataFrame(rows, columns=["shelf", "docs", "counts", "starts"])


def _cleaned(docs: pd.DataFrame, later: pd.DataFrame, size: int) -> pd.DataFrame:
    """The documents of a shelf without their later windows."""
    starts: dict[int, list[np.ndarray]] = {}
    for row in later.itertuples():
        counts = np.frombuffer(row.counts, np.int64)
        for doc, part in zip(np.frombuffer(row.docs, np.int64).tolist(), np.split(unpack(row.starts), np.cumsum(counts)[:-1]), strict=True):
            starts.setdefault(doc, []).append(part)
    out = []
    for doc, text in zip(docs["doc_id"], docs["text"], strict=True):
        parts = words(text)
        gone = spans(np.concatenate(starts[doc]), size) if doc in starts else []
        kept, at = [], 0
        for a, z in gone:
            kept += parts[at:a]
            at = z
        kept += parts[at:]
        out.append((doc, len(parts), len(parts) - len(kept), [{"from": a, "to": z} for a, z in gone], b" ".join(kept)))
    return pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "removed", "text"])


def remove_repeated_passages(docs: DataFrame, size: int = 20) -> DataFrame:
    """doc_id, n_words, n_removed, ``removed`` (word spans [from, to)) and
    ``text``: the words left, joined by one space.

    Windows are judged on the input, not on what is left. A null or empty
    text has no words and keeps an empty text; texts of fewer than ``size``
    words stay whole. Rows that share a doc_id count as one document: exact
    copies of a row all keep what the first would. A null doc_id comes before
    all others. Further columns are ignored; an empty table gives no rows.
    Two different windows share a hash with a chance of about 2**-60 per pair.
    """
    lowest = F.lit(-(1 << 63))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), lowest).alias("doc_id"), F.col("text").cast("binary"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, shelves = 1 + total // BUCKET_BYTES, 1 + total // SHELF_BYTES
    later = (
        _windows(rows, size, buckets)
        .groupBy("bucket")
        .applyInPandas(lambda b: _later_windows(b, shelves), "shelf long, docs binary, counts binary, starts binary")
    )

    on_shelf = rows.withColumn("shelf", F.pmod(F.xxhash64("doc_id"), F.lit(shelves)))
    schema = "doc_id long, n_words long, n_removed long, removed array<struct<from:long,to:long>>, text binary"
    kept = on_shelf.groupBy("shelf").cogroup(later.groupBy("shelf")).applyInPandas(lambda d, x: _cleaned(d, x, size), schema)
    return kept.withColumns({"doc_id": F.nullif("doc_id", lowest), "text": F.col("text").cast("string")})
