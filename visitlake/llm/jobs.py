"""Jobs over a folder of corpus tables, each with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlake.llm import byte_bpe, collocations, jaccard, minhash, mixing, personal_data, substrings, token_counts, toxicity, url_templates, vectors
from visitlake.llm.storage import table
from visitlake.session import unique_dir

#: Texts with more tokens do not fit a training window.
WINDOW_TOKENS = 2048

#: Parts of the web that are crawled or left out by decision: (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with at least three quarters of their word shingles in common."""
    return jaccard.jaccard_groups(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents found by banded fingerprints and verified."""
    return minhash.near_duplicates(table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE tokens and of the bytes they decode to."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    rows = byte_bpe.encode_texts(table(spark, folder, "documents").select("doc_id", "text"), ranks)
    rows = byte_bpe.decode_ids(rows.select("doc_id", "token_ids"), ranks)
    return rows.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and how they change when its last quarter does."""
    return minhash.fingerprint_edits(table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, from a token cache of its own."""
    counts = token_counts.count_tokens(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), unique_dir(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > WINDOW_TOKENS)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that passages of earlier documents repeat, and a digest of the rest."""
    kept = substrings.remove_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where it lies."""
    rows = personal_data.with_spans(table(spark, folder, "documents").select("doc_id", "text"))

    def printed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s.known)
    counts = map(counted, personal_data.KINDS)
    return rows.select("row.doc_id", *counts, F.sha2(printed(known), 256).alias("base_sha256"), printed(F.col("spans")).alias("spans"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A training order of all documents in which every source has the same share."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def _held_out(doc_id: str) -> Column:
    """Every fifth document by a check sum of its id; its label is for measuring only."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The classifier learned from all labels but the held-out ones."""
    return toxicity.fit_toxicity(docs, labels.where(~_held_out("doc_id")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was kept from the classifier."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, table(spark, folder, "labels")), "score")
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page by its URL: by the crawl's rules, else by templates learned from them."""
    return url_templates.judge_urls(table(spark, folder, "pages"), URL_RULES)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return vectors.similar_vectors(table(spark, folder, "embeddings"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of two and three words that mark each language of the documents."""
    return collocations.collocations(table(spark, folder, "documents"))
