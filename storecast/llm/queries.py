"""The operators applied to whole tables of a data folder.

Each function takes the session and the folder that holds ``documents``,
``pages`` and ``benchmark`` as Parquet.  Texts and ids are condensed to digests
here, so that results can be compared without carrying them; the operators
return them in full.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.llm import (bpe, decontamination, html_text, language, quality, secrets, simhash, token_counts,
                           token_files, toxicity, vector_clusters, warc)
from storecast.session import scratch_path

LOWER_CASE_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
CONTEXT_TOKENS = 4096
TOXIC_SCORE = 0.3


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with each payload stored once, and read the archives back."""
    folder = scratch_path(spark, "web-archive")
    warc.write_archives(_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder, with_payload=False).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return (_table(spark, data_dir, "pages").select("page_id", "url", html_text.extract_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, and whether they make up a twentieth of it."""
    found = decontamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as lower-case BPE ids, and decoded from them."""
    tokenizer = tokenizer_file(LOWER_CASE_BPE)
    encoded = _table(spark, data_dir, "documents").select("doc_id", bpe.encode(_text(), tokenizer).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", tokenizer), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it meets the quality rules."""
    return quality.judge(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in every document."""
    found = _table(spark, data_dir, "documents").select("doc_id", secrets.secret_spans("text").alias("found"))
    base = ("assign", "access", "hex")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, base), F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(*base))), 256)
                        .alias("base_sha256"), listed(F.col("found")).alias("spans"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as flat token files in id order and read each document's ids back."""
    folder = scratch_path(spark, "token-files")
    token_files.write_tokens(_table(spark, data_dir, "documents"), folder, tokenizer_file(BYTE_BPE), END_OF_DOCUMENT)
    return token_files.read_tokens(spark, folder).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds the context length."""
    counted = _table(spark, data_dir, "documents").select(
        "doc_id", F.octet_length(_text()).cast("long").alias("n_bytes"),
        token_counts.token_count(_text(), tokenizer_file(PIECE_BPE)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def held_out() -> Column:
    """Whether a document's label is kept from training: a third of them, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that saw the labels of two thirds of them."""
    documents = _table(spark, data_dir, "documents")
    model = language.train(documents.where(~held_out()))
    return documents.select("doc_id", held_out().alias("held_out"), language.identify("text", model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that saw the labels of three quarters of them."""
    documents = _table(spark, data_dir, "documents")
    kept_back = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train(documents, _table(spark, data_dir, "labels").where(~kept_back))
    scored = documents.select("doc_id", kept_back.alias("held_out"), toxicity.toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of 40 centroids to every 64-dimensional embedding, with the spread of each cluster and of all."""
    return vector_clusters.cluster(_table(spark, data_dir, "embeddings"), dimensions=64, clusters=40, rounds=5)
