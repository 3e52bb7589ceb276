"""Document fingerprints: MinHash signatures of word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlake.llm.jaccard import verified_groups
from visitlake.llm.storage import stored
from visitlake.llm.words import find_words, mix, portions, shingle_hashes

#: Values in a signature, and how many of them make one band.
HASHES, BAND = 128, 4
SHINGLE = 5
#: Shingles hashed at once, so that they stay in the processor's cache.
_BLOCK = 1 << 15
_SEEDS = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)).astype(np.uint32)
#: x -> a * x + b with odd a permutes the 32-bit numbers.
_A, _B = _SEEDS[:HASHES] | np.uint32(1), _SEEDS[HASHES:]


def signatures(texts: pa.Array, lower: bool = False) -> np.ndarray:
    """A row of ``HASHES`` numbers for each text: the least value of its shingles under each permutation.

    Shingles are runs of five words, or a shorter text as a whole; ``lower`` turns A-Z into a-z first.
    Null and wordless texts have the largest number everywhere.
    """
    words = find_words(texts, lower)
    hashes = words.hashes()
    out = np.full((len(texts), HASHES), 0xFFFFFFFF, np.uint32)
    full = np.flatnonzero(np.diff(words.first))
    parts, size = [], 0
    for k, text in enumerate(full.tolist()):
        found = shingle_hashes(hashes[words.first[text] : words.first[text + 1]], SHINGLE)
        parts.append((found >> np.uint64(32)).astype(np.uint32))
        size += len(found)
        if size >= _BLOCK or k == len(full) - 1:
            flat, starts = np.concatenate(parts), np.cumsum([0, *map(len, parts[:-1])])
            for n in range(HASHES):
                out[full[k + 1 - len(parts) : k + 1], n] = np.minimum.reduceat(flat * _A[n] + _B[n], starts)
            parts, size = [], 0
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal numbers in each pair of signatures: an estimate of the shingles' Jaccard similarity."""
    return (a == b).mean(axis=1)


def packed(signs: np.ndarray) -> list[bytes]:
    """Signatures as bytes: the lower two of each number."""
    return [row.tobytes() for row in signs.astype(">u2")]


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents linked by similar shingles, found by banded signatures.

    Texts whose signatures agree in a whole band are compared, and only pairs
    with ``percent`` % Jaccard similarity of their shingles are links. A pair at
    75 % has no band in common once in about 190,000 times. Rows, nulls and ids
    are treated as in the exact join.
    """

    def bands(texts: pa.Array) -> np.ndarray:
        signs = np.concatenate([signatures(part, lower=True) for part in portions(texts)]).astype(np.uint64).reshape(len(texts), -1, BAND)
        out = np.broadcast_to(np.arange(signs.shape[1], dtype=np.uint64), signs.shape[:2])
        for k in range(BAND):
            out = mix(out + signs[:, :, k])
        return out

    return verified_groups(docs, bands, SHINGLE, percent)


def _compared(ids: list[int | None], texts: list[str]) -> pa.RecordBatch:
    """Fingerprints of all texts but the last, and of each with its last quarter overwritten from the one after it."""
    edited = [t[: len(t) - len(t) // 4] + after[: len(t) // 4] for t, after in zip(texts, texts[1:])]
    own, changed = signatures(pa.array(texts, pa.string())), signatures(pa.array(edited, pa.string()))
    own, others, texts = own[:-1], own[1:], texts[:-1]
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "n_chars": pa.array(map(len, texts), pa.int64()),
        "edited_sha256": [sha256(x.encode()).digest() for x in edited],
        "fingerprint": packed(own),
        "edited_fingerprint": packed(changed),
        "near_edited": likeness(own, changed),
        "near_next": likeness(own, others),
    }
    return pa.RecordBatch.from_pydict(columns)


_COMPARED = "doc_id bigint, n_chars bigint, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with the next one of the task; the ends go out as text in one last row."""
    number, first, ids, texts = TaskContext.get().partitionId(), None, [], []
    for batch in batches:
        for at in range(0, len(batch), 1000):
            ids += batch["doc_id"][at : at + 1000].to_pylist()
            texts += [x or "" for x in batch["text"][at : at + 1000].to_pylist()]
            first = texts[0] if first is None else first
            yield _with_ends(_compared(ids[:-1], texts), None)
            ids, texts = ids[-1:], texts[-1:]
    if texts:
        yield _with_ends(_compared(ids, ["", ""]), {"part": number, "first": first, "last": texts[0]})


def _with_ends(rows: pa.RecordBatch, ends: dict | None) -> pa.RecordBatch:
    kind = pa.struct({"part": pa.int32(), "first": pa.string(), "last": pa.string()})
    return rows.append_column("ends", pa.array([ends] * len(rows), kind))


def _at_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield _compared([row["doc_id"]], [row["text"], row["after"]])


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint of every text and of the text with its last quarter overwritten.

    The last ``n_chars // 4`` characters make way for as many from the start of
    the next document in order of doc_id, or for all it has; the first follows
    the last. ``near_edited`` and ``near_next`` say how like the fingerprint is
    to that of the edited text and of the next document.

    A null text counts as empty. Null doc_ids come first, and rows with the same
    doc_id follow each other in order of their text. Other columns are ignored.

    Texts are dealt once, by ranges of doc_id. Only the first and last text of
    each range meet those of the next range, in a table of one row for each range.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows = stored(ordered.mapInArrow(_in_order, f"{_COMPARED}, ends struct<part: int, first: string, last: string>"), "fingerprints")
    ends = rows.where("ends is not null").select("doc_id", "ends.*")
    after = F.coalesce(F.lead("first").over(Window.orderBy("part")), F.first("first").over(Window.orderBy("part")))
    ends = ends.select("doc_id", F.col("last").alias("text"), after.alias("after"))
    rows = rows.where("ends is null").drop("ends").union(ends.mapInArrow(_at_ends, _COMPARED))
    return rows.withColumns({c: F.lower(F.hex(c)) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")})
