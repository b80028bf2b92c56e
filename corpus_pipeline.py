"""Prepares a corpus for training: drops toxic texts and near copies, masks secrets, mixes sources, encodes.

Each stage takes (spark, docs, folder of tables) and returns the documents it keeps;
all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake.llm import mixing, near_documents, queries, secrets, sentencepiece, toxicity
from triplake.llm.storage import written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents over their language's toxicity threshold."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.train_toxicity(docs, labels)
    return toxicity.score_toxicity(docs, model).where("not toxic").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by a shingle similarity of 0.8 or more."""
    return near_documents.distinct_documents(docs, percent=80)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their credentials masked and n_chars set to the new length."""
    masked = secrets.mask_secrets(docs)
    return masked.selectExpr(*["cast(length(text) as long) n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether decoding them gives its text back."""
    found = sentencepiece.encode_checked(docs.select("doc_id", "lang", "source", "text"), queries.tokenizer_model())
    return found.selectExpr("row.*", "ids", "size(ids) n_tokens", "exact")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each one's result is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "stage")
    return docs
