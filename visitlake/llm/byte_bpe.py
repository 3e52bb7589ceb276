"""Byte-level BPE encoding and decoding of text columns with a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits a text into the parts that are encoded on their own.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts are encoded in parts of about this many characters.
PART = 50_000
#: Unicode white space, as the split pattern sees it.
_SPACE = r"\t-\r \x85\xa0  -     　"
#: A run of white space too long for the matcher's stack, without its last character if more text follows.
_LONG_SPACE = re.compile(rf"[{_SPACE}]{{{PART},}}(?=[{_SPACE}][^{_SPACE}]|\Z)")
#: No part of the split pattern goes from a letter or digit over to a space or line end.
_SAFE = re.compile(r"(?<=[^\W_])(?=[ \n])")


@cache
def encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoding of a rank file, loaded once in each Python process."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _parts(text: str) -> Iterator[str]:
    """Cut at the first safe boundary after every ``PART`` characters; uncut where there is none."""
    at = 0
    while len(text) - at > PART and (cut := _SAFE.search(text, at + PART)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def encode(text: str, codec: tiktoken.Encoding) -> np.ndarray:
    """Token ids of a text of any length, the same as of the whole text at once."""
    if len(text) <= PART:
        return np.array(codec.encode_ordinary(text), np.int32)
    ids, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        ids += [codec.encode_ordinary(part) for part in _parts(text[at : run.start()])]
        ids.append(codec._encode_single_piece(run[0]))
        at = run.end()
    ids += [codec.encode_ordinary(part) for part in _parts(text[at:])]
    return np.concatenate([np.array(x, np.int32) for x in ids])


def encode_texts(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of its text column in the array column ``ids``.

    A null text gives an empty array. ``rank_file`` must exist on every
    executor. A column already named ``ids`` is replaced.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = encoding(rank_file)
        for texts in batches:
            ids = [encode(x.as_py() or "", codec) for x in texts]
            places = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(places), pa.array(np.concatenate([*ids, np.zeros(0, np.int32)])))

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(ids, F.arrow_udf(run, "array<int>")(F.col(text)))


def decode_ids(rows: DataFrame, rank_file: str, ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """``rows`` with the raw bytes of its token ids in the binary column ``data``.

    Bytes are joined before anything reads them as text, since one character
    can be spread over several tokens. Null ids give empty bytes.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = encoding(rank_file)
        for lists in batches:
            yield pa.array([codec.decode_bytes(x.as_py() or []) for x in lists], pa.binary())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return rows.withColumn(data, F.arrow_udf(run, "binary")(F.col(ids)))
