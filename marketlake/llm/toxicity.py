"""Toxicity scoring by two Kneser-Ney bigram models.

One model is fitted to toxic texts, one to ordinary texts. Both are smoothed
in the same way: a word pair backs off to the word's continuation counts in
the class, and those back off to continuation counts shared by both classes.
How much is handed down is shared as well.

The difference of the two log-likelihoods is a sum over words, of which most
terms only tell the language or the subject. Those below MARGIN are left out.
The rest shrink by their evidence: a pair's towards its word's, a word's
towards none, as far as the counts may be chance. So a word seen once tells
next to nothing, and a rare insult already something. The terms are averaged
over the text's length, and a logistic curve, fitted to labelled texts that
the counts left out, turns the average into a probability.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake import session
from marketlake.llm.text import BASE, joined_in_place, word_hashes, words

DISCOUNT = 0.75

#: Least log-likelihood ratio of an expression that counts: e**2, or seven times likelier in toxic text.
MARGIN = 2.0

#: Share of expressions taken to be used differently in toxic texts before anything is counted.
TELLING = 1e-3

#: Ratio per word that is next to nothing: one telling word in some hundreds.
LITTLE = 0.01

#: Terms that every worker can hold (50 MB): those used most. Spark joins the others to the few words that use them.
HELD = 1 << 22

#: Uses from which terms count as equally frequent when those to hold are chosen.
FREQUENT = 10_000

#: Bits that tell which words may have a term that is not held: so many for each term, and at most (64 MB).
BITS_PER_TERM, MOST_BITS = 16, 1 << 29

PUNCTUATION = string.punctuation.encode()

#: Hash of the place before the first word.
START = np.uint64(1)


def _terms(text: bytes | None) -> np.ndarray:
    """Hashes of a text's words, without case and outer punctuation (ASCII)."""
    return word_hashes([w.lower().strip(PUNCTUATION) for w in words(text)])


def _before(terms: np.ndarray) -> np.ndarray:
    """The word before each word."""
    return np.concatenate(([START], terms[:-1])) if len(terms) else terms


def _keys(before: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Hashes of word pairs; with 0 before it, a word's own hash."""
    return before * BASE + terms


@dataclass(frozen=True)
class Lookup:
    """Values by sorted 64-bit key."""

    keys: np.ndarray
    values: np.ndarray

    def __call__(self, keys: np.ndarray, missing: float) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), missing)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], missing)


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter: says of every key that went in, and of few others, that it may be there."""

    bits: np.ndarray

    @classmethod
    def for_keys(cls, n: int) -> Sieve:
        size = 1 << max(int(n * BITS_PER_TERM - 1).bit_length(), 10)
        return cls(np.zeros(min(size, MOST_BITS) // 8, np.uint8))

    def _places(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for mixed in (keys * BASE, (keys ^ (keys >> np.uint64(31))) * BASE):
            at = (mixed >> np.uint64(20)) % np.uint64(len(self.bits) * 8)
            yield at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8)

    def add(self, keys: np.ndarray) -> None:
        for byte, bit in self._places(keys):
            np.bitwise_or.at(self.bits, byte, bit)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        (a, x), (b, y) = self._places(keys)
        return (self.bits[a] & x != 0) & (self.bits[b] & y != 0)


@dataclass(frozen=True)
class ToxicityModel:
    """``terms`` has each word's term by its hash, and for word pairs what they
    add to it by theirs. Of more than HELD terms it has those used most; the
    table ``rare`` (before, word, value) has the others, and ``sieve`` their keys."""

    terms: Lookup
    slope: float = 1.0
    offset: float = 0.0
    rare: DataFrame | None = None
    sieve: Sieve | None = None

    def ratio(self, text: bytes | None) -> float:
        """Decisive log-likelihood ratio per word, on a logarithmic scale so that
        a copy of a training text weighs little more than any toxic text; 0
        without evidence or words. Only held terms count."""
        words = _terms(text)
        if not len(words):
            return 0.0
        found = self.terms(np.concatenate((words, _keys(_before(words), words))), 0.0)
        return float(np.log1p(max(found.sum(dtype=float), 0.0) / len(words) / LITTLE))

    def probability(self, ratio: float | np.ndarray) -> float | np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * ratio + self.offset, -500, 500)))


def _pairs(docs: DataFrame) -> DataFrame:
    """Counts of word pairs per class, over (text, toxic)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for text, toxic in zip(b["text"], b["toxic"], strict=True):
                hashes = _terms(text)
                yield pd.DataFrame({"before": _before(hashes).view(np.int64), "word": hashes.view(np.int64), "toxic": int(toxic)})

    seen = docs.select(F.col("text").cast("binary"), "toxic").mapInPandas(run, "before long, word long, toxic int")
    return seen.groupBy("before", "word").agg(
        F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o")
    )


def _evidence(t: Column, o: Column, share: Column) -> Column:
    """Probability that an expression with ``t`` toxic and ``o`` ordinary uses
    is not one of which ``share`` of the uses are toxic."""
    part = lambda n, s: F.when(n > 0, n * F.log(n / ((t + o) * s))).otherwise(0.0)
    return 1 / (1 + F.exp(-part(t, share) - part(o, 1 - share)) / TELLING)


def _fit_counts(docs: DataFrame) -> DataFrame | None:
    """The terms (before, word, value, uses) from word pairs counted over ``docs``
    (text, toxic); ``before`` is 0 for a word alone. None without both classes."""
    # Sorted, a word's hash is stored once for all its pairs.
    pairs = session.materialize(_pairs(docs).sortWithinPartitions("word", "before"), "toxicity", compression="zstd")
    above = lambda c: F.greatest(F.col(c) - DISCOUNT, F.lit(0.0))
    some = lambda c: F.sum((F.col(c) > 0).cast("long"))

    by_word = pairs.groupBy("word").agg(
        some("t").alias("ct"), some("o").alias("co"), F.count("*").alias("c"), F.sum("t").alias("t"), F.sum("o").alias("o")
    )
    by_word = session.materialize(by_word, "toxicity", compression="zstd")
    total = by_word.agg(
        F.sum(above("ct")).alias("t"), F.sum(above("co")).alias("o"), F.sum("c").alias("n"), F.count("*").alias("kinds"),
        (F.sum("ct") / F.sum(F.col("ct") + F.col("co"))).alias("kinds_toxic"), (F.sum("t") / F.sum(F.col("t") + F.col("o"))).alias("toxic"),
    ).first()
    if not total["t"] or not total["o"]:
        return None
    down = DISCOUNT * total["kinds"] / total["n"]
    own = lambda k: (1 - down) * above(f"c{k}") / total[k] + down * F.col("c") / total["n"]
    telling = lambda ratio: F.when(ratio > MARGIN, ratio).otherwise(0.0)
    alone = _evidence(F.col("ct"), F.col("co"), F.lit(total["kinds_toxic"])) * telling(F.log(F.col("pt") / F.col("po")))
    # A word that no toxic text holds has no term, nor has any of its pairs.
    by_word = by_word.where("ct > 0").withColumns({"pt": own("t"), "po": own("o")}).select(
        "word", "pt", "po", alone.alias("alone"), (F.col("t") + F.col("o")).alias("uses")
    )
    by_word = session.materialize(by_word, "toxicity")

    by_context = pairs.groupBy("before").agg(
        F.sum(above("t")).alias("nt"), F.sum(above("o")).alias("no"), (DISCOUNT * F.count("*") / F.sum(F.col("t") + F.col("o"))).alias("down")
    )
    inside = lambda k: F.when(
        F.col(f"n{k}") > 0, (1 - F.col("down")) * above(k) / F.col(f"n{k}") + F.col("down") * F.col(f"p{k}")
    ).otherwise(F.col(f"p{k}"))
    toxic = total["toxic"] * F.col("pt")
    evidence = _evidence(F.col("t"), F.col("o"), toxic / (toxic + (1 - total["toxic"]) * F.col("po")))
    more = evidence * (telling(F.log(inside("t") / inside("o"))) - F.col("alone"))
    # Without a toxic use, a pair can only take from its word's term.
    by_pair = pairs.join(joined_in_place(by_word.drop("uses")), "word").where("t > 0 OR alone > 0").join(by_context, "before")
    terms = by_pair.select("before", "word", more.alias("value"), (F.col("t") + F.col("o")).alias("uses")).unionByName(
        by_word.select(F.lit(0).cast("long").alias("before"), "word", F.col("alone").alias("value"), "uses")
    )
    return terms.where("value != 0")


def _packed(terms: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and values of terms, one partition at a time, which spares the driver's memory."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            keys = _keys(*(b[c].to_numpy(np.int64).view(np.uint64) for c in ("before", "word")))
            yield pd.DataFrame({"keys": [keys.tobytes()], "values": [b["value"].to_numpy(np.float32).tobytes()]})

    for r in terms.mapInPandas(pack, "keys binary, values binary").toLocalIterator():
        yield np.frombuffer(r["keys"], np.uint64), np.frombuffer(r["values"], np.float32)


def _model(terms: DataFrame) -> ToxicityModel:
    """A model that holds the HELD terms used most, or all if there are no more."""
    terms = session.materialize(terms, "toxicity", compression="zstd")
    sizes = {r["uses"]: r["count"] for r in terms.groupBy(F.least("uses", F.lit(FREQUENT)).alias("uses")).count().collect()}
    least, held = FREQUENT + 1, 0
    for uses in sorted(sizes, reverse=True):
        if held + sizes[uses] > HELD:
            break
        least, held = uses, held + sizes[uses]
    often = F.least("uses", F.lit(FREQUENT)) >= least
    found = list(_packed(terms.where(often))) or [(np.zeros(0, np.uint64), np.zeros(0, np.float32))]
    keys = np.concatenate([k for k, _ in found])
    order = np.argsort(keys)
    model = ToxicityModel(Lookup(keys[order], np.concatenate([v for _, v in found])[order]))
    others = sum(sizes.values()) - held
    if not others:
        return model
    rare, sieve = terms.where(~often).select("before", "word", "value"), Sieve.for_keys(others)
    for keys, _ in _packed(rare):
        sieve.add(keys)
    return replace(model, rare=rare, sieve=sieve)


def _fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve by Newton's method, lightly regularised."""
    scale = x.std() or 1.0
    a = np.column_stack([x / scale, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        grad = a.T @ (weight * (p - y)) + 1e-3 * w
        step = np.linalg.solve((a * (weight * p * (1 - p))[:, None]).T @ a + 1e-3 * np.eye(2), grad)
        w -= step
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0] / scale), float(w[1])


def train(docs: DataFrame, labels: DataFrame, max_curve: int = 10_000) -> ToxicityModel:
    """Fit the models to ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic).

    The logistic curve is fitted to a quarter of each class, ``max_curve`` / 2
    texts at most, chosen by a hash of the doc_id and weighted by the class's
    size. All others are counted whole, however many there are; every word and
    pair counts, however rare, as far as its evidence goes.
    Null labels and null texts are left out. Without two texts of each class
    every score is 0.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int")).distinct()
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    known = session.materialize(known.join(texts.select("doc_id"), "doc_id", "left_semi"), "toxicity")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if min(sizes.get(0, 0), sizes.get(1, 0)) < 2:
        return ToxicityModel(Lookup(np.zeros(0, np.uint64), np.zeros(0)), slope=0.0, offset=-500.0)
    chosen = [
        known.where(F.col("toxic") == k).orderBy(F.xxhash64(F.lit(17), "doc_id"), "doc_id").limit(max(1, min(n // 4, max_curve // 2)))
        for k, n in sizes.items()
    ]
    # At most max_curve rows of 12 bytes, so the texts stay where they are.
    curve = F.broadcast(session.materialize(chosen[0].unionByName(chosen[1]), "toxicity"))
    terms = _fit_counts(texts.join(joined_in_place(known.join(curve, "doc_id", "left_anti")), "doc_id"))
    model = _model(terms) if terms else ToxicityModel(Lookup(np.zeros(0, np.uint64), np.zeros(0)))
    held = _ratios(texts.join(curve, "doc_id"), model, ["toxic"]).toPandas()
    y = held["toxic"].to_numpy(int)
    weight = np.array([sizes[0], sizes[1]]) / np.maximum(np.bincount(y, minlength=2), 1)
    # The weights add up to the number of texts, as if these were drawn alike from both classes.
    weight = weight[y] * len(y) / weight[y].sum()
    slope, offset = _fit_logistic(held["ratio"].to_numpy(float), y, weight)
    return replace(model, slope=slope, offset=offset)


def _columns(rows: DataFrame, *others: str) -> str:
    return ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text"] + list(others))


def _with_rare_terms(rows: DataFrame, model: ToxicityModel, carried: list[str]) -> DataFrame:
    """``carried``, ratio and score of every row when some terms are not held.

    Only words and pairs that may have such a term leave their text, so little
    is shuffled however long the texts are."""
    shared = rows.sparkSession.sparkContext.broadcast(replace(model, rare=None))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, sieve = shared.value.terms, shared.value.sieve
        for b in batches:
            found = []
            for text in b["text"]:
                words = _terms(text)
                before = np.concatenate((np.zeros_like(words), _before(words)))
                both = np.tile(words, 2)
                keys = _keys(before, both)
                maybe = sieve(keys)
                found.append((held(keys, 0.0).sum(dtype=float), len(words), before[maybe].view(np.int64), both[maybe].view(np.int64)))
            sums = pd.DataFrame(found, columns=["_held", "_size", "_before", "_word"], index=b.index)
            yield pd.concat([b[carried], sums], axis=1)

    kinds = _columns(rows, "_held double", "_size long", "_before array<long>", "_word array<long>")
    found = rows.mapInPandas(run, kinds).withColumn("_row", F.monotonically_increasing_id())
    found = session.materialize(found, "toxicity", compression="zstd")
    uses = found.select("_row", F.explode(F.arrays_zip("_before", "_word")).alias("use"))
    uses = uses.select("_row", F.col("use._before").alias("before"), F.col("use._word").alias("word"))
    more = uses.join(model.rare, ["before", "word"]).groupBy("_row").agg(F.sum("value").alias("_more"))
    mean = (F.col("_held") + F.coalesce("_more", F.lit(0.0))) / F.greatest("_size", F.lit(1))
    ratio = F.log1p(F.greatest(mean, F.lit(0.0)) / LITTLE)
    scored = found.join(more, "_row", "left").select(*carried, ratio.alias("ratio"))
    return scored.withColumn("score", 1 / (1 + F.exp(-(model.slope * F.col("ratio") + model.offset))))


def _ratios(docs: DataFrame, model: ToxicityModel, carried: list[str]) -> DataFrame:
    rows = docs.select(*carried, F.col("text").cast("binary"))
    if model.rare is not None:
        return _with_rare_terms(rows, model, carried)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            ratio = np.array([shared.value.ratio(t) for t in b["text"]], float)
            yield b[carried].assign(ratio=ratio, score=shared.value.probability(ratio))

    return rows.mapInPandas(run, _columns(rows, "ratio double", "score double"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1, higher is likelier toxic) and predicted (1 if
    score >= 0.5, else 0) of every row.

    Null and empty texts have no evidence: their ratio is 0 and their score
    what the curve gives for it. Repeated rows are scored alike; further
    columns are ignored; an empty table gives no rows.
    """
    scored = _ratios(docs.select("doc_id", "text"), model, ["doc_id"])
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_ordinary(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` whose text scores below 0.5, with all their columns."""
    if model.rare is not None:
        # The texts stay in place: only digests of the toxic ones are sent to them.
        digest = F.coalesce(F.unhex(F.sha2(F.col("text").cast("binary"), 256)), F.lit(b""))
        scored = _ratios(docs.select(digest.alias("digest"), "text"), model, ["digest"])
        toxic = session.materialize(scored.where("score >= 0.5").select("digest").distinct(), "toxicity")
        return docs.join(joined_in_place(toxic), digest == toxic["digest"], "left_anti")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column(b.schema.get_field_index("text")).cast(pa.binary()).to_pylist()
            yield b.filter(pa.array([bool(shared.value.probability(shared.value.ratio(t)) < 0.5) for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
