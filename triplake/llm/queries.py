"""Each operator over the whole of its table: functions of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from triplake.llm import (
    language_models, mixing, near_documents, near_vectors, phrases, quality, secrets, sentencepiece, token_counts, toxicity, url_rules, vector_search,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_model() -> bytes:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives its text back."""
    found = sentencepiece.encode_checked(_table(spark, root, "documents").select("doc_id", "text"), tokenizer_model())
    return found.selectExpr("row.doc_id", "ids", "size(ids) n_tokens", "exact")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, root, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), 5)


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles."""
    return near_documents.near_duplicates(_table(spark, root, "documents"), percent=85)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How much more each document resembles those labelled good than all others."""
    return language_models.cross_entropy_difference(_table(spark, root, "documents"), _table(spark, root, "labels").where("quality = 1"))


def duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Vectors linked by a cosine of 0.9 or more."""
    return near_vectors.near_duplicate_vectors(_table(spark, root, "embeddings"), 0.9)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the quarter of the labels held out."""
    held = "crc32(cast(doc_id as string)) % 4 = 2"
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    rated = toxicity.rate_toxicity(docs, _table(spark, root, "labels").where(f"not {held}"), ["doc_id", "lang"])
    return rated.selectExpr(
        "row.doc_id", f"{held.replace('doc_id', 'row.doc_id')} held_out", "score", "cast(score >= 0.3 as int) predicted", "toxic"
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned without labels."""
    return quality.score_quality(_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return url_rules.judge_urls(_table(spark, root, "pages"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix_report(_table(spark, root, "documents"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds credentials."""
    return secrets.secret_report(_table(spark, root, "documents"))


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str, context: int = 1024) -> DataFrame:
    """Tokens of every document, and whether they exceed a model's context."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        counted = token_counts.count_tokens(_table(spark, root, "documents"), file.read())
    return counted.selectExpr("*", f"n_tokens > {int(context)} over_limit")
