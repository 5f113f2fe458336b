"""Byte-level BPE encoding and decoding.

Texts are cut into pieces (contractions, letters, numbers, other signs, white
space) without a regular expression. Every code point gets a class from a
table, and a small automaton over the classes tells where pieces begin.
Running it is a scan: the automaton's step for a class is a function from
state to state, functions compose associatively, and all compositions are
held in one table, so numpy scans a whole batch in blocks. The pieces' bytes
are then merged pair by pair, lowest rank first, behind a cache.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.text import BASE

#: Pieces remembered by a worker, each with its ids.
CACHED = 1 << 19

#: Pieces from this many bytes on are merged one by one with a heap; shorter
#: ones TOGETHER at a time.
SHORTEST_LONG = 48
TOGETHER = 1 << 14

#: Above every rank.
NONE = 1 << 40

#: Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# States of the automaton: at a piece's start, within letters, numbers, other
# signs or white space, after the space that opens a piece, and with one or
# two letters of a contraction to come.
START, LETTERS, NUMBERS, SIGNS, SPACES, OPENED, ONE_MORE, TWO_MORE = range(8)

# Classes: letter, number, other sign; apostrophe with a contraction of one or
# two letters after it; white space with more of it (or the end) after it; the
# last white space before a piece, as a space or another one; end of text.
LETTER, NUMBER, SIGN, SHORT, LONG, WHITE, GLUE, LAST, END = range(9)


@cache
def automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(step of each class, composition table, state from START, begins).

    Steps and their compositions are numbered; table[f, g] is f then g.
    ``begins[state, class]`` tells whether a piece begins at such a character.
    """
    steps, begins = np.zeros((9, 8), int), np.ones((8, 9), bool)
    for kind, state in ((LETTER, LETTERS), (NUMBER, NUMBERS), (SIGN, SIGNS), (SHORT, ONE_MORE), (LONG, TWO_MORE),
                        (WHITE, SPACES), (GLUE, OPENED), (LAST, START), (END, START)):
        steps[kind] = state
    for state, kind, to in (
        (LETTERS, LETTER, LETTERS), (NUMBERS, NUMBER, NUMBERS), (SPACES, WHITE, SPACES),
        (OPENED, LETTER, LETTERS), (OPENED, NUMBER, NUMBERS),
        *((s, k, SIGNS) for s in (OPENED, SIGNS) for k in (SIGN, SHORT, LONG)),
        (TWO_MORE, LETTER, ONE_MORE), (ONE_MORE, LETTER, START),
    ):
        steps[kind, state] = to
        begins[state, kind] = False
    classes = [tuple(s) for s in steps.tolist()]
    found = {tuple(range(8)): 0}
    for f in classes:
        found.setdefault(f, len(found))
    functions = list(found)
    for f in functions:  # grows while it runs, until no composition is new
        for g in classes:
            h = tuple(g[s] for s in f)
            if h not in found:
                found[h] = len(found)
                functions.append(h)
    table = np.array([[found[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint16)
    return np.array([found[f] for f in classes], np.uint16), table, np.array([f[START] for f in functions]), begins


def scan(items: np.ndarray, table: np.ndarray, block: int = 64) -> np.ndarray:
    """Composition of items[0..i] for every i: within blocks side by side, then
    over the blocks' totals in the same way."""
    n = len(items)
    if n <= block:
        out = items.copy()
        for i in range(1, n):
            out[i] = table[out[i - 1], items[i]]
        return out
    grid = np.zeros((-(-n // block)) * block, items.dtype)
    grid[:n] = items
    grid = np.ascontiguousarray(grid.reshape(-1, block).T)
    for i in range(1, block):
        grid[i] = table[grid[i - 1], grid[i]]
    before = np.concatenate(([0], scan(grid[-1], table, block)[:-1])).astype(items.dtype)
    return table[before, grid].T.reshape(-1)[:n]


@cache
def base_classes() -> np.ndarray:
    """LETTER, NUMBER, SIGN or WHITE for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x110000)], np.uint8)
    table[WHITE_SPACE] = WHITE
    return table


def piece_starts(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether a piece begins at each code point. ``ends`` marks one place
    after each text, which belongs to no text."""
    kind = base_classes()[codes]
    kind[ends] = END
    after = np.append(kind[1:], np.uint8(END))
    last = (kind == WHITE) & (after != WHITE) & (after != END)
    kind[last] = np.where(codes[last] == 32, GLUE, LAST)
    quote = np.flatnonzero((codes == ord("'")) & (kind == SIGN))
    near = np.append(codes, np.zeros(2, codes.dtype))
    a, b = near[quote + 1], near[quote + 2]
    kind[quote[np.isin(a, [ord(c) for c in "stmd"])]] = SHORT
    two = np.isin(a.astype(np.int64) << 21 | b, [ord(x) << 21 | ord(y) for x, y in ("re", "ve", "ll")])
    kind[quote[two]] = LONG
    steps, table, from_start, begins = automaton()
    state = np.append(START, from_start[scan(steps[kind], table)][:-1])
    return begins[state, kind] & (kind != END)


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one run after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def distinct_pieces(data: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the distinct pieces of ``data``, and which of them equals each piece.

    Pieces are matched by a 64-bit hash and then compared byte by byte; if two
    different ones ever share a hash, every piece stands for itself.
    """
    if not len(first):
        return first, first
    inside = np.arange(len(data)) - np.repeat(first, sizes)
    powers = np.cumprod(np.full(int(sizes.max()), BASE))
    hashes = np.add.reduceat((data + np.uint64(1)) * powers[inside], first)
    _, kept, same = np.unique(hashes, return_index=True, return_inverse=True)
    twin = kept[same]
    if (sizes == sizes[twin]).all() and (data == data[np.repeat(first[twin], sizes) + inside]).all():
        return kept, same
    return np.arange(len(first)), np.arange(len(first))


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a piece: neighbours are merged while any two form a known token,
    the lowest rank first, the leftmost of equals first."""
    if (whole := ranks.get(piece)) is not None:
        return [whole]
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n))  # part i spans piece[i:end[i]]
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, z = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != z:
            continue  # one of the two parts has changed since
        end[i], end[middle] = z, 0
        if z < n:
            before[z] = i
            if (r := ranks.get(piece[i : end[z]])) is not None:
                heapq.heappush(heap, (r, i, end[z]))
        if (h := before[i]) >= 0 and (r := ranks.get(piece[h:z])) is not None:
            heapq.heappush(heap, (r, h, z))
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i : end[i]]])
        i = end[i]
    return out


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: base64 and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())}


class Encoder:
    """Encodes batches of texts; remembers the ids of about CACHED pieces."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.known = ranks, {}
        pairs = {
            ranks[t[:i]] << 32 | ranks[t[i:]]: r
            for t, r in ranks.items()
            for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks
        }
        self.pairs = np.array(sorted(pairs) or [-1], np.int64)
        self.merged = np.array([pairs.get(k, NONE) for k in self.pairs.tolist()], np.int64)
        self.sizes = np.zeros(max(ranks.values(), default=-1) + 1, np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))
        self.single = np.array([ranks.get(bytes([i]), -1) for i in range(256)], np.int64)

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the token that each a and b form together, or NONE."""
        key = np.where(b < 0, -2, a << 32 | b)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], NONE)

    def merge_together(self, pieces: list[bytes]) -> list[bytes]:
        """`merge` for many pieces of up to SHORTEST_LONG bytes at once, one
        merge of every piece in each turn; ids as 32-bit integers."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        n, width = len(pieces), int(sizes.max())
        token = np.full((n, width + 1), -1, np.int64)
        token[np.arange(width + 1) < sizes[:, None]] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 2, dtype=np.int8), (n, 1))
        before = after - np.int8(2)
        # Rank and place in one number: the least is the lowest rank, leftmost first.
        best = np.full((n, width), NONE << 8, np.int64)
        rows, at = np.nonzero(token[:, 1:] >= 0)
        best[rows, at] = self._rank(token[rows, at], token[rows, at + 1]) << 8 | at
        rows = np.arange(n)
        while len(rows):
            least = best[rows].min(axis=1)
            going = least < NONE << 8
            rows, least = rows[going], least[going]
            i, rank = least & 255, least >> 8
            j = after[rows, i]
            k = after[rows, j]
            token[rows, i], token[rows, j], after[rows, i], before[rows, k] = rank, -1, k, i
            best[rows, j] = NONE << 8
            best[rows, i] = self._rank(rank, token[rows, k]) << 8 | i
            h = before[rows, i]
            inner = h >= 0
            r, h = rows[inner], h[inner]
            best[r, h] = self._rank(token[r, h], rank[inner]) << 8 | h
        left = token >= 0
        ids = token[left].astype(np.int32).tobytes()
        ends = (4 * np.cumsum(left.sum(axis=1))).tolist()
        return [ids[a:z] for a, z in zip([0, *ends], ends, strict=False)]

    def ids(self, pieces: list[bytes]) -> list[bytes]:
        """Each piece's ids as 32-bit integers."""
        if len(self.known) > CACHED:
            self.known.clear()
        new = list(set(pieces).difference(self.known))
        short = [p for p in new if len(p) < SHORTEST_LONG]
        for at in range(0, len(short), TOGETHER):
            part = short[at : at + TOGETHER]
            self.known.update(zip(part, self.merge_together(part), strict=True))
        for piece in new:
            if len(piece) >= SHORTEST_LONG:
                self.known[piece] = np.array(merge(piece, self.ranks), np.int32).tobytes()
        return list(map(self.known.__getitem__, pieces))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids begin and end."""
        codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        octets = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        octets[ends] = 0
        starts = np.flatnonzero(piece_starts(codes, ends))
        data = "".join(texts).encode()
        first = (np.cumsum(octets, dtype=np.int64) - octets)[starts]
        sizes = np.diff(first, append=len(data))  # pieces follow each other without a gap
        kept, same = distinct_pieces(np.frombuffer(data, np.uint8), first, sizes)
        found = self.ids([data[a:z] for a, z in zip(first[kept].tolist(), (first + sizes)[kept].tolist(), strict=True)])
        counts = np.fromiter(map(len, found), np.int64, len(found)) // 4
        places = np.cumsum(counts) - counts
        upto = np.append(0, np.cumsum(counts[same]))
        ids = np.frombuffer(b"".join(found), np.int32)[runs(places[same], counts[same])]
        return ids, np.append(0, upto[np.searchsorted(starts, ends)])

    def offsets(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where each token of `encode`'s result begins in its text, in UTF-8 bytes."""
        upto = np.append(0, np.cumsum(self.sizes[ids]))
        return upto[:-1] - np.repeat(upto[bounds[:-1]], np.diff(bounds))


def portions(batch: pa.RecordBatch, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``most`` bytes of text each, which bounds the encoder's memory."""
    sizes = pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // most)) + 1
    for a, z in zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)], strict=True):
        yield batch.slice(a, z - a)


def encode(docs: DataFrame, ranks: dict[bytes, int], offsets: bool = False) -> DataFrame:
    """doc_id and ids (array of int) of every row of ``docs`` (doc_id, text);
    with ``offsets`` also the byte at which each token begins in its text.

    Null and empty texts have no ids. No text stands for a special token.
    Repeated rows are encoded alike; further columns are ignored; an empty
    table gives no rows.
    """
    # One encoder for all tasks of a worker, so that they share what it remembers.
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (part for batch in batches for part in portions(batch)):
            ids, bounds = shared.value.encode(b.column("text").to_pylist())
            found = {"ids": ids} | ({"offsets": shared.value.offsets(ids, bounds)} if offsets else {})
            ends = pa.array(bounds, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(values, pa.int32())) for values in found.values()]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), *lists], ["doc_id", *found])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>" + (", offsets array<int>" if offsets else ""))


def excerpt(encoded: DataFrame, ranks: dict[bytes, int], start: int, length: int) -> DataFrame:
    """Adds ``bytes``: ``length`` bytes of each text from byte ``start`` on,
    fewer where the text ends before. The ``offsets`` from `encode` tell which
    tokens hold them, so that the rest of a long text is not decoded."""
    end = start + length
    first = F.greatest(F.size(F.filter("offsets", lambda o: o <= start)), F.lit(1))
    last = F.size(F.filter("offsets", lambda o: o < end))
    part = encoded.withColumns({
        "_whole": F.col("ids"),
        "_skip": start - F.coalesce(F.get("offsets", first - 1), F.lit(start)),
        "ids": F.slice("ids", first, F.greatest(last - first + 1, F.lit(0))),
    })
    cut = F.substring("bytes", F.col("_skip") + 1, F.lit(length))
    return decode(part, ranks).withColumns({"bytes": cut, "ids": F.col("_whole")}).drop("_whole", "_skip")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds ``bytes``: what the ids of each row stand for; null ids stand for nothing."""
    tokens = sorted(ranks, key=ranks.get)
    places = np.zeros(max(ranks.values(), default=-1) + 1, np.int64)
    places[sorted(ranks.values())] = np.arange(len(tokens))
    shared = encoded.sparkSession.sparkContext.broadcast((tokens, places))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, places = shared.value
        for b in batches:
            ids, at = b.column("ids"), 0
            flat, out = places[ids.flatten().to_numpy()], []
            for n in ids.value_lengths().fill_null(0).to_pylist():
                out.append(b"".join(map(tokens.__getitem__, flat[at : at + n].tolist())))
                at += n
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(out, pa.binary())], [*b.schema.names, "bytes"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, bytes binary")
