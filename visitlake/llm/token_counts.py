"""Token counts of texts, kept in a cache so that no content is encoded twice."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlake.llm.storage import stored

CACHE = "content binary, n_tokens bigint, tokenizer string"
#: Word counts that a Python process remembers before it starts anew.
REMEMBERED = 500_000
#: Every tokenizer sees these as white space, and no normaliser joins text across them.
_GAP = re.compile("[ \t\r\n]+")
_words: dict[str, int] = {}


@cache
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one process for each core
    from tokenizers import Tokenizer

    _words.clear()
    return Tokenizer.from_file(path)


def count_by_words(texts: list[str], path: str) -> list[int]:
    """Tokens of each text for a tokenizer that drops white space, added up over its words."""
    tokenizer, split = _tokenizer(path), [_GAP.split(text) for text in texts]
    if len(_words) > REMEMBERED:
        _words.clear()
        _words[""] = 0
    new = list({word for words in split for word in words}.difference(_words))
    for at in range(0, len(new), 10_000):
        part = new[at : at + 10_000]
        owners = tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False).word_ids
        _words.update(zip(part, np.bincount(np.array(owners, np.int64), minlength=len(part)).tolist()))
    return [sum(map(_words.__getitem__, words)) for words in split]


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for each row of ``docs``.

    Rows are joined to the cache at ``cache_path`` by a digest of their content,
    with runs of white space made one space, and a digest of the tokenizer file.
    Contents that it lacks are encoded once each and appended. The cache may be
    missing, and several jobs may append at once.

    The tokenizer must drop white space, so that words can be counted on their
    own, and its file must exist on every executor. No special tokens are added,
    and nothing is cut. A null text counts as empty, with no tokens. Repeated
    rows and doc_ids stay as they are.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as file:
        version = sha256(file.read()).hexdigest()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts = []
            for at in range(0, len(texts), 500):
                counts += count_by_words(texts[at : at + 500].to_pylist(), tokenizer_file)
            yield pa.array(counts, pa.int64())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}

    text = F.coalesce("text", F.lit(""))
    clean = F.trim(F.regexp_replace(text, "[ \t\r\n]+", " "))
    rows = docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), clean.alias("clean"))
    rows = rows.withColumn("content", F.unhex(F.sha2("clean", 256)))

    spark.createDataFrame([], CACHE).write.partitionBy("tokenizer").mode("append").parquet(cache_path)
    known = spark.read.schema(CACHE).parquet(cache_path).where(F.col("tokenizer") == version)
    misses = rows.groupBy("content").agg(F.first("clean").alias("clean")).join(known, "content", "left_anti")
    new = misses.select("content", F.arrow_udf(run, "bigint")("clean").alias("n_tokens"), F.lit(version).alias("tokenizer"))
    new.write.partitionBy("tokenizer").mode("append").parquet(cache_path)

    known = spark.read.schema(CACHE).parquet(cache_path).where(F.col("tokenizer") == version)
    counts = stored(known.groupBy("content").agg(F.first("n_tokens").alias("n_tokens")), "counts")
    return rows.select("doc_id", "n_bytes", "content").join(counts, "content", "left").select("doc_id", "n_bytes", "n_tokens")
