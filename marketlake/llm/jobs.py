"""Named jobs over the text tables: one function of (spark, source_dir) each.

They read ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic) and ``embeddings`` (vec_id, embedding) whole, and return one
row per document (or per query vector and rank).
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import session
from marketlake.llm import (
    bpe,
    language,
    line_quality,
    mixing,
    near_duplicates,
    passages,
    phrases,
    pseudonyms,
    quality_scores,
    text,
    topk,
    toxicity,
)

RANKS = "byte_bpe_50k.tiktoken"

#: Weights of the sources in order of their names, repeated as often as needed.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)

#: Words of the mix over words of all documents, and how often one document may be used.
MIX_SHARE, MIX_COPIES = 1.5, 2

#: Largest number of sources that a mix handles.
MAX_SOURCES = 1_000_000


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    text.prepare(spark)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _fold(n: int) -> Column:
    """Fold of a document in ``n``-fold splits: by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def _with_fold(scored: DataFrame, folds: int, held_out: int) -> DataFrame:
    return scored.withColumn("held_out", _fold(folds) == held_out)


def quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = _table(spark, source_dir, "documents")
    model = line_quality.train(docs, _table(spark, source_dir, "labels"))
    return line_quality.judge(docs, model)


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of them."""
    docs = _table(spark, source_dir, "documents")
    model = language.train(docs.where(_fold(3) != 1))
    found = _with_fold(language.identify(docs, model), 3, 1)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    rows = _table(spark, source_dir, "embeddings").select("vec_id", F.col("embedding").alias("v"))
    vectors = topk.quantize(rows)
    return topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def toxic_model(spark: SparkSession, source_dir: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity model, learnt from the labels of four fifths of the documents."""
    return toxicity.train(docs, _table(spark, source_dir, "labels").where(_fold(5) != 0))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = _table(spark, source_dir, "documents")
    scored = _with_fold(toxicity.score_toxicity(docs, toxic_model(spark, source_dir, docs)), 5, 0)
    return scored.select("doc_id", "held_out", "score", "predicted")


def source_mix(docs: DataFrame) -> DataFrame:
    """Mix the sources of ``docs`` (doc_id, text, source) by SOURCE_WEIGHTS.

    Returns doc_id, size (words), source_size, target, taken (words of the
    document that the mix uses, repeats counted) and copies. A null source is a
    source of its own, the last; null and empty texts have size 0 and are not
    used; an empty table gives no rows. Raises beyond MAX_SOURCES sources, whose
    sizes the driver holds.
    """
    words = F.size(F.regexp_extract_all("text", F.lit(text.WORD), F.lit(0)))
    size = F.when(F.col("text").isNull(), 0).otherwise(words).cast("long")
    sized = session.materialize(docs.select("doc_id", F.array("source").alias("sources"), size.alias("size")), "mixing")
    sizes = sized.groupBy(F.col("sources")[0].alias("source")).agg(F.sum("size").alias("n")).take(MAX_SOURCES + 1)
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    sizes = sorted(sizes, key=lambda r: (r["source"] is None, r["source"] or ""))
    counts = [r["n"] for r in sizes]
    weights = [SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i in range(len(sizes))]
    targets = mixing.fill_targets(counts, weights, MIX_SHARE * sum(counts), MIX_COPIES)
    mixed = mixing.mix(sized, {r["source"]: t for r, t in zip(sizes, targets, strict=True)}, MIX_COPIES)
    wanted = docs.sparkSession.createDataFrame(
        [(r["source"], n, t) for r, n, t in zip(sizes, counts, targets, strict=True)],
        "source string, source_size long, target double",
    )
    return mixed.join(text.joined_in_place(wanted), mixed["sources"][0].eqNullSafe(wanted["source"])).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("used_for")).alias("taken"),
        F.size("used_for").alias("copies"),
    )


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return source_mix(_table(spark, source_dir, "documents"))


def without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document once passages found earlier are removed."""
    kept = passages.remove_repeated_passages(_table(spark, source_dir, "documents"), size=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def pseudonymized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with personal data replaced by pseudonyms."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, pseudonym_key(spark))


def pseudonym_key(spark: SparkSession) -> str:
    """The session's ``spark.marketlake.pseudonymSecret``, which Spark leaves out of its logs.

    Without one a random key is drawn for the session: equal values stay
    linked within it, and nobody can undo the pseudonyms. Set it to link
    values across sessions.
    """
    name = "spark.marketlake.pseudonymSecret"
    if not spark.conf.get(name, ""):
        spark.conf.set(name, secrets.token_hex(32))
    return spark.conf.get(name)


def tokenizer_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and of the bytes they
    decode to, with the byte at which each token begins."""
    ranks = bpe.read_ranks(tokenizer_path())
    decoded = bpe.decode(bpe.encode(_table(spark, source_dir, "documents"), ranks, offsets=True), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
        "offsets",
    )


def duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    found = near_duplicates.near_duplicates(_table(spark, source_dir, "documents"), shingle=4, radius=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def quality_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of three quarters of them."""
    docs = _table(spark, source_dir, "documents")
    model = quality_scores.train(docs, _table(spark, source_dir, "labels").where(_fold(4) != 2))
    scored = _with_fold(quality_scores.score_quality(docs, model), 4, 2)
    return scored.select("doc_id", "held_out", "score", "predicted")


def frequent_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of each language whose words go together most."""
    return phrases.phrases(_table(spark, source_dir, "documents"))
