"""A corpus for training language models: five stages from raw documents to tokens.

``run`` applies the stages to the ``documents`` table. Each stage's result is
stored under the shared checkpoint folder and read again by the next one, so
a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import session
from marketlake.llm import bpe, jobs, near_duplicates, pseudonyms, text, toxicity


def _ordinary(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic; null and empty texts tell nothing and stay."""
    text.prepare(spark)
    model = jobs.toxic_model(spark, sf_dir, docs)
    return toxicity.keep_ordinary(docs, model)


def _one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates: the one with the smallest
    id, and of several rows with that id the one with the least text by its
    hash. Rows without an id stay, as nothing tells which of them to keep."""
    text.prepare(spark)
    groups = near_duplicates.near_duplicates(docs, shingle=4, radius=4)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi")
    repeated = kept.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select("doc_id")
    row = F.min(F.struct(F.xxhash64("text").alias("order"), F.struct(*docs.columns).alias("row"))).alias("least")
    one = kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(row).select("least.row.*")
    kept = kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(one)
    return kept.unionByName(docs.where("doc_id IS NULL")).select(docs.columns)


def _pseudonymous(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced, and n_chars, if there is one, counted
    anew. Null and empty texts stay as they are."""
    text.prepare(spark)
    counted = "_" + max(docs.columns, key=len)  # longer than any name there is
    changed = pseudonyms.pseudonymize(docs, jobs.pseudonym_key(spark), counted).select(docs.columns)
    if "n_chars" not in docs.columns:
        return changed
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def _mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of all sources: a document that it uses twice has two rows; null
    and empty texts add no words and are left out."""
    text.prepare(spark)
    mixed = jobs.source_mix(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    used = docs.alias("d").join(mixed.alias("m"), F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")))
    return used.select("d.*", F.explode(F.sequence(F.lit(1), "m.copies")).alias("_" + max(docs.columns, key=len))).select(docs.columns)


def _tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and ids of every row, for training; a null text has no ids."""
    text.prepare(spark)
    return bpe.encode(docs, bpe.read_ranks(jobs.tokenizer_path()))


STAGES = [
    ("toxicity", _ordinary),
    ("near-duplicates", _one_of_each),
    ("pseudonyms", _pseudonymous),
    ("mixing", _mixed),
    ("tokens", _tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the finished corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = session.materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
