"""Document quality from the lines: which are content, which are boilerplate.

Each line is described by a few yes-or-no features, and a conditional random
field labels the lines of a text together, so a doubtful line goes with its
neighbours. A text is kept if enough of it is content and it passes two plain
rules on length and repetition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm import crf
from marketlake.llm.text import WHITE, bounded_sample, window_hashes, word_hashes, words

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
DIGITS = b"0123456789"

#: Words of the windows whose repetition counts against a text.
REPEAT_WINDOW = 5

#: Lines that training takes as one sequence; a longer text gives several.
STRETCH = 200


def _count(line: bytes, chars: bytes) -> int:
    return len(line) - len(line.translate(None, chars))


def describe(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray, int]:
    """Features of the lines that hold a word, the number of each such line,
    and how many of them equal an earlier one."""
    seen: set[bytes] = set()
    rows, places = [], []
    for place, line in enumerate(lines):
        parts = line.split()
        if not parts:
            continue
        n, size, again = len(parts), len(line), line in seen
        seen.add(line)
        symbols, upper, lower = _count(line, SYMBOLS), _count(line, UPPER), _count(line, LOWER)
        distinct = len(set(parts))
        rows.append((
            again,
            n < 3,
            n < 8,
            n >= 30,
            symbols > 0,
            10 * symbols > n,
            2 * symbols > n,
            upper > lower,
            2 * upper > lower,
            3 * distinct < 2 * n,
            4 * distinct < n,
            4 * _count(line, DIGITS) > size,
            3 * _count(line, b"!?") > n,
            size > 15 * n,
            size < 3 * n,
            line.rstrip(WHITE)[-1:] in b".!?\"'",
        ))
        places.append(place)
    features = np.array(rows, float) if rows else np.zeros((0, 16))
    return features, np.array(places, int), int(features[:, 0].sum())


def repeated_words(parts: list[bytes], size: int = REPEAT_WINDOW) -> int:
    """Words in windows of ``size`` words that the text holds twice or more."""
    hashes = window_hashes(word_hashes(parts), size)
    if not len(hashes):
        return 0
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    many = np.zeros(len(parts), bool)
    many[order[np.r_[False, same] | np.r_[same, False]]] = True
    covered = many.copy()
    for k in range(1, size):
        covered[k:] |= many[:-k]
    return int(covered.sum())


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = 8_000, max_stretches: int = 10_000) -> crf.Crf:
    """Fit the line model to ``docs`` (doc_id, text) with ``labels`` (doc_id, quality).

    No line is labelled by hand. A line counts as content if its text is
    labelled good and no earlier line of the text equals it, else as
    boilerplate. Uses about ``max_labelled`` labelled texts at most, and of
    their stretches of 200 lines at most ``max_stretches``, each chosen by a
    hash, wherever in the text they lie.
    """
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality").distinct()
    chosen = F.broadcast(bounded_sample(known, "doc_id", max_labelled, seed=1))

    def stretches(row: tuple) -> Iterator[tuple]:
        features = describe(row.text.split(b"\n"))[0].astype(np.uint8)
        for at in range(0, len(features), STRETCH):
            yield row.doc_id, at, row.quality, features[at : at + STRETCH].tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [s for row in b.itertuples() for s in stretches(row)]
            yield pd.DataFrame(found, columns=["doc_id", "line", "quality", "features"])

    rows = docs.select("doc_id", F.col("text").cast("binary")).where("text IS NOT NULL").join(chosen, "doc_id")
    cut = rows.select("doc_id", "quality", "text").mapInPandas(run, "doc_id long, line long, quality int, features binary")
    found = cut.orderBy(F.xxhash64("doc_id", "line"), "quality", "features").limit(max_stretches).toPandas()
    sequences = []
    for quality, packed in sorted(zip(found["quality"], found["features"], strict=True)):
        x = np.frombuffer(packed, np.uint8).reshape(-1, 16).astype(float)
        sequences.append((x, (x[:, 0] == 0).astype(int) * int(quality)))
    return crf.fit(sequences)


def judge(docs: DataFrame, model: crf.Crf, min_content: float = 0.5) -> DataFrame:
    """Quality measures and verdict of every row of ``docs`` (doc_id, text).

    n_words; word_chars (code points in words); n_symbols; n_dup_lines (lines
    with a word that equal an earlier line); n_repeat_words (words in
    five-word windows found twice or more); base_failed (fewer than 10 words,
    or over 20% repeated words); content_share (share of the bytes of lines
    with words that lies in content lines); boilerplate (numbers of the lines
    marked so, from 0); kept (not base_failed, and content_share of at least
    ``min_content``). Null and empty texts have no words and are not kept.
    Without a fitted model every line is content. Repeated rows are judged
    alike; further columns are ignored; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def row(doc: int, text: bytes | None) -> tuple:
        text, known = text or b"", shared.value
        lines = text.split(b"\n")
        features, places, again = describe(lines)
        content = np.array(known.decode(features), bool) if len(known.weight) else np.ones(len(places), bool)
        sizes = np.array([len(lines[p]) for p in places], float)
        parts = words(text)
        solid = text.translate(None, WHITE)
        repeated = repeated_words(parts)
        failed = len(parts) < 10 or 100 * repeated > 20 * len(parts)
        share = float(sizes[content].sum() / sizes.sum()) if len(sizes) else 0.0
        chars = int(np.count_nonzero(np.frombuffer(solid, np.int8) >= -64))  # not UTF-8 continuation bytes
        return (
            doc, len(parts), chars, _count(text, SYMBOLS), again, repeated, failed, not failed and share >= min_content,
            share, places[~content].astype(np.int32),
        )

    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
             "content_share", "boilerplate"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame([row(d, t) for d, t in zip(b["doc_id"], b["text"], strict=True)], columns=names)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInPandas(
        run,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, content_share double, boilerplate array<int>",
    )
