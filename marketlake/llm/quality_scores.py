"""Document quality from the probability that each line is good.

A conditional random field reads the lines of a text as one sequence. A line
is described by a few measures of its own and those of the lines around it.
The forward-backward algorithm gives the probability that the line is good,
and the text's score is their mean, each line weighted by its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm import crf
from marketlake.llm.text import bounded_sample

LOWER, UPPER, DIGITS = bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789"
SYMBOLS, SHOUTS, ENDS = b"#*$%&|<>{}[]\\^~=_+@", b"!?", b".!?\"')"

#: Measures of one line, and features of a line with its neighbours.
MEASURES = 12
FEATURES = 3 * MEASURES + 2

#: Lines that training takes as one sequence; a longer text gives several.
STRETCH = 20


def _measures(line: bytes, parts: list[bytes], again: bool) -> tuple:
    """What a line looks like, each measure from 0 to 1."""
    n, solid = len(parts), sum(map(len, parts))
    count = lambda chars: len(line) - len(line.translate(None, chars))
    lower, upper = count(LOWER), count(UPPER)
    return (
        again,
        min(1.0, 2 * count(SYMBOLS) / solid),
        min(1.0, count(SHOUTS) / n),
        upper / max(1, lower + upper),
        count(DIGITS) / solid,
        len(set(parts)) / n,
        1 / n,
        n < 8,
        min(1.0, solid / n / 20),
        solid < 3 * n,
        parts[-1][-1:] in ENDS,
        min(1.0, np.log2(n) / 16),
    )


def describe(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Features (lines x FEATURES) and lengths in bytes of the lines that hold a word."""
    seen: set[bytes] = set()
    rows, sizes = [], []
    for line in text.split(b"\n"):
        parts = line.split()
        if parts:
            rows.append(_measures(line, parts, line in seen))
            sizes.append(len(line))
            seen.add(line)
    out = np.zeros((len(rows), FEATURES))
    if rows:
        own = np.array(rows, float)
        out[:, :MEASURES] = own
        out[1:, MEASURES : 2 * MEASURES] = own[:-1]
        out[:-1, 2 * MEASURES : 3 * MEASURES] = own[1:]
        out[0, -2] = out[-1, -1] = 1  # the first line has none before it, the last none after
    return out, np.array(sizes, float)


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = 8_000, max_stretches: int = 10_000) -> crf.Crf:
    """Fit the line model to ``docs`` (doc_id, text) with ``labels`` (doc_id, quality).

    Every line takes the label of its text. Uses about ``max_labelled``
    labelled texts at most, and of their stretches of 20 lines at most
    ``max_stretches``, each chosen by a hash, wherever in the text they lie.
    Null labels and texts are left out; without any the model is empty.
    """
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality").distinct()
    chosen = F.broadcast(bounded_sample(known, "doc_id", max_labelled, seed=11))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = []
            for row in b.itertuples():
                features = describe(row.text)[0].astype(np.float32)
                found += [(row.doc_id, at, row.quality, features[at : at + STRETCH].tobytes()) for at in range(0, len(features), STRETCH)]
            yield pd.DataFrame(found, columns=["doc_id", "line", "quality", "features"])

    rows = docs.select("doc_id", F.col("text").cast("binary")).where("text IS NOT NULL").join(chosen, "doc_id")
    cut = rows.select("doc_id", "quality", "text").mapInPandas(run, "doc_id long, line long, quality int, features binary")
    found = cut.orderBy(F.xxhash64(F.lit(11), "doc_id", "line"), "quality", "features").limit(max_stretches).toPandas()
    sequences = []
    for quality, packed in zip(found["quality"], found["features"], strict=True):
        x = np.frombuffer(packed, np.float32).reshape(-1, FEATURES).astype(float)
        sequences.append((x, np.full(len(x), int(quality))))
    return crf.fit(sequences, length=STRETCH)


def score_quality(docs: DataFrame, model: crf.Crf, threshold: float = 0.7) -> DataFrame:
    """doc_id, score, predicted and n_lines of every row of ``docs`` (doc_id, text).

    ``score`` (0 to 1) is the mean probability that a line is good, weighted by
    the lines' lengths; ``predicted`` is 1 if it reaches ``threshold``, else 0;
    ``n_lines`` counts the lines that hold a word. A text without words, null
    or not, scores 0; without a fitted model every text does. Repeated rows
    are scored alike; further columns are ignored; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(text: bytes | None) -> tuple[float, int]:
        known, (features, sizes) = shared.value, describe(text or b"")
        if not len(sizes) or not len(known.weight):
            return 0.0, len(sizes)
        return float(np.average(known.marginals(features), weights=sizes)), len(sizes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [score(t) for t in b.column(1).to_pylist()]
            columns = [pa.array([s for s, _ in found], pa.float64()), pa.array([n for _, n in found], pa.int64())]
            yield pa.RecordBatch.from_arrays([b.column(0), *columns], ["doc_id", "score", "n_lines"])

    rows = docs.select("doc_id", F.col("text").cast("binary"))
    scored = rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double, n_lines long")
    return scored.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "n_lines")
