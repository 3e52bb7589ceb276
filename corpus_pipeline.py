"""Turns raw documents into token sequences for training, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitlake.llm import byte_bpe, jaccard, jobs, mixing, personal_data, toxicity
from visitlake.llm.storage import stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the classifier finds more likely toxic than not."""
    model = jobs.toxicity_model(docs, table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model, "_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with mostly the same word shingles."""
    return jaccard.keep_one_of_each_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the name of its kind in place of each piece of personal data."""
    return personal_data.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that all sources weigh the same, and shuffle them."""
    return mixing.mix_sources(docs).drop("repeat")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, in the order of the mixture."""
    return byte_bpe.encode_texts(docs.select("doc_id", "source", "text"), jobs.vocabulary("byte_bpe_50k.tiktoken")).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mixture", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each stage's result is written before the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
