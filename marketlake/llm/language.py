"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts, per language, how often each of ``buckets`` hashed
character trigrams occurs; the counts are summed in Spark over all training
texts. The model is a matrix of log-probabilities (languages x buckets) whose
size does not depend on the corpus. It is broadcast, and each Arrow batch is
scored in numpy as one sparse matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters handled at a time, so that a very long text needs little memory.
CHUNK = 1 << 20

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, and a row of log-probabilities for every bucket."""

    languages: list[str]
    log_prior: np.ndarray
    log_prob: np.ndarray


def trigrams(texts: list[str], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed trigrams of lower-cased texts, in chunks of (text number, bucket).

    Each text counts as if a space stood before and after it, so a text of
    one letter has a trigram too.
    """
    ends = np.cumsum([len(t) + 2 for t in texts])
    joined = " " + "  ".join(texts) + " "
    for at in range(0, len(joined) - 2, CHUNK):
        codes = np.frombuffer(joined[at : at + CHUNK + 2].encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = codes.astype(np.uint64)
        value = (codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1]) * np.uint64(0x85EBCA77) + codes[2:]
        value = (value * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - (buckets - 1).bit_length())
        start = np.arange(at, at + len(value))
        text = np.searchsorted(ends, start, "right")
        inside = start + 2 < ends[text]
        yield text[inside], value[inside].astype(np.int64)


def train(docs: DataFrame, buckets: int = 1 << 14, max_languages: int = 500) -> LanguageModel:
    """Fit the model to all rows of ``docs`` (text, lang); rows with a null in
    either are left out. ``buckets`` is a power of two."""
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for b in batches:
            for lang, part in b.groupby("lang"):
                held = totals.setdefault(lang, np.zeros(buckets, np.int64))
                for _, bucket in trigrams([t.lower() for t in part["text"]], buckets):
                    held += np.bincount(bucket, minlength=buckets)
        for lang, held in totals.items():
            used = np.flatnonzero(held)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": held[used]})

    priors = {r["lang"]: r["count"] for r in known.groupBy("lang").count().orderBy("lang").take(max_languages + 1)}
    if len(priors) > max_languages:
        raise ValueError(f"more than {max_languages} languages; raise max_languages if that is right")
    counts = np.full((len(priors), buckets), 0.5)
    place = {lang: i for i, lang in enumerate(priors)}
    # At most languages x buckets rows, whatever the size of the corpus.
    summed = known.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = summed.toPandas()
    counts[rows["lang"].map(place).to_numpy(int), rows["bucket"].to_numpy(int)] += rows["n"].to_numpy(float)
    prior = np.array(list(priors.values()), float)
    return LanguageModel(
        list(priors), np.log(prior / prior.sum()), np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32)
    )


def score(texts: list[str], model: LanguageModel) -> np.ndarray:
    """Posterior probability of each language (columns) for each text (rows)."""
    total = np.tile(model.log_prior, (len(texts), 1))
    for text, bucket in trigrams(texts, len(model.log_prob)):
        if len(text):
            first = np.flatnonzero(np.diff(text, prepend=-1))
            total[text[first]] += np.add.reduceat(model.log_prob[bucket], first, axis=0, dtype=np.float64)
    odds = np.exp(total - total.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (the language's posterior probability) of every row.

    A text that is null or has no letter is ``und`` with score 0; so is every
    text if the model knows no language. Equal posteriors go to the language
    first in order. Repeated rows are scored alike; further columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for b in batches:
            lang, best = np.full(len(b), UNDETERMINED, object), np.zeros(len(b))
            if (lettered := np.flatnonzero(b["lettered"])).size and known.languages:
                odds = score([t.lower() for t in b["text"].iloc[lettered]], known)
                lang[lettered] = np.array(known.languages, object)[odds.argmax(axis=1)]
                best[lettered] = odds.max(axis=1)
            yield pd.DataFrame({"doc_id": b["doc_id"], "lang_pred": lang, "score": best})

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", "text", lettered.alias("lettered")).mapInPandas(
        run, "doc_id long, lang_pred string, score double"
    )
