"""Turns a ``documents`` table into token ids for language-model training.

Stages run in order.  Each gets the documents that the one before kept, and its
result is written as Parquet and read again, so a stage that fails is repeated
on its own.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.llm import bpe, decontamination, language, secrets, simhash
from storecast.llm.queries import LOWER_CASE_BPE, tokenizer_file
from storecast.session import scratch_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language from its text; documents without a letter go."""
    model = language.train(docs)
    found = docs.withColumn("lang", language.identify("text", model)["lang"])
    return found.where(F.col("lang") != language.UNKNOWN).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once if its row is repeated."""
    marks = simhash.near_duplicates(docs).groupBy("doc_id", "component_id").agg(F.count("*").alias("times")).where(
        "times > 1 or doc_id != component_id").checkpoint()
    single = docs.join(marks.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.join(marks.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
    return single.union(repeated.dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = decontamination.find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    marked = found.where(decontamination.is_contaminated(F.col("n_words"), F.col("n_hit"))).select("doc_id")
    return docs.join(marked, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by their kind; every document stays."""
    spans = max(docs.columns, key=len) + "_spans"  # no column of the documents has this name
    found = docs.withColumn(spans, secrets.secret_spans("text"))
    clean = found.withColumn("text", secrets.redact(F.col("text"), F.col(spans)))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return docs.select("doc_id", "lang", "source", bpe.encode(
        F.coalesce("text", F.lit("")), tokenizer_file(LOWER_CASE_BPE)).alias("ids"))


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret redaction", redact_secrets),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the encoded documents."""
    folder = scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
