"""Remove lines that many documents share, with two Bloom filters ahead of the shuffle.

One filter holds the lines seen once, the other those seen at least twice. Both are filled where the
documents lie and merged over the cluster: a line that two tasks have each seen once has all its bits in
both first filters, so their overlap joins the second. Only lines that the second filter knows are
shuffled and counted exactly; lines that occur once, the bulk of a corpus, never leave their task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.tallies import merged_array
from cairn.session import scratch_path, small_batches

_SPACES = b" \t\n\r\x0b\x0c"
FILTER_BITS = 1 << 26
_PROBES = 3


def line_keys(text: str | None) -> list[bytes]:
    """Per line, its bytes without outer white space and with A-Z lower-cased."""
    return [line.strip(_SPACES) for line in (text or "").encode().lower().split(b"\n")]


def _digests(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), dtype="<u8").reshape(-1, 2)


def _slots(digests: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and bits in a filter of a power of two bits, one row per probe."""
    steps = np.arange(_PROBES, dtype=np.uint64)[:, None]
    slots = ((digests[:, 0] + steps * (digests[:, 1] | np.uint64(1))) & np.uint64(bits - 1)).astype(np.int64)
    return slots >> 3, (1 << (slots & 7)).astype(np.uint8)


def _known(table: np.ndarray, at: np.ndarray, bit: np.ndarray) -> np.ndarray:
    """Which digests have all their bits in a filter."""
    return (table[at] & bit).all(axis=0)


def repeated_line_filter(documents: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """Bits of every line key found at least twice in ``documents`` (plus false positives)."""

    def fill(batches):
        once, twice = np.zeros((2, bits >> 3), dtype=np.uint8)
        for batch in batches:
            keys = [key for text in batch["text"].to_pylist() for key in line_keys(text) if key]
            if keys:
                digests, counts = np.unique(_digests(keys), axis=0, return_counts=True)
                at, bit = _slots(digests, bits)
                again = (counts > 1) | _known(once, at, bit)
                np.bitwise_or.at(twice, at[:, again].ravel(), bit[:, again].ravel())
                np.bitwise_or.at(once, at.ravel(), bit.ravel())
        return np.stack([once, twice])

    def merge(a, b):
        return np.stack([a[0] | b[0], a[1] | b[1] | (a[0] & b[0])])

    return merged_array(documents.select("text"), fill, merge)[1]


def _suspected_lines(documents: DataFrame, repeated: np.ndarray) -> DataFrame:
    """Lines the filter knows: doc_id, text_hash, line, key and opens (1 at the key's first line in the row)."""
    bits = len(repeated) * 8
    shared = documents.sparkSession.sparkContext.broadcast(repeated)

    def pick(batches):
        for batch in batches:
            lines = [line_keys(text) for text in batch["text"].to_pylist()]
            keys = [key for own in lines for key in own]
            row = np.repeat(np.arange(len(lines)), [len(own) for own in lines])
            line = np.concatenate([np.arange(len(own)) for own in lines]) if lines else row
            digests = _digests(keys)
            hit = np.flatnonzero(_known(shared.value, *_slots(digests, bits)) & np.array([bool(k) for k in keys], dtype=bool))
            found = np.column_stack([row[hit].astype(np.uint64), digests[hit]])
            opens = np.zeros(len(hit), dtype=np.int32)
            if len(hit):
                opens[np.unique(found, axis=0, return_index=True)[1]] = 1
            owner = pa.array(row[hit])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].take(owner), "text_hash": batch["text_hash"].take(owner),
                "line": pa.array(line[hit], pa.int32()),
                "key_a": pa.array(digests[hit, 0].view(np.int64)), "key_b": pa.array(digests[hit, 1].view(np.int64)),
                "opens": pa.array(opens)})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
            .mapInArrow(pick, f"doc_id {kind}, text_hash long, line int, key_a long, key_b long, opens int"))


def _without_lines(text: Column, dropped: Column) -> Column:
    """``text`` without the lines whose numbers are in ``dropped``, if that is not null."""

    def kept(lines: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.array_join(F.transform(numbers, lambda i: F.get(lines, i)), "\n")

    # an array of one, so that the text is split once and not for every line
    return F.when(dropped.isNull(), text).otherwise(F.get(F.transform(F.array(F.split(text, "\n", -1)), kept), F.lit(0)))


def drop_shared_lines(documents: DataFrame, min_documents: int = 10, keep_first: bool = False,
                      filter_bits: int = FILTER_BITS) -> DataFrame:
    """Drop the lines whose key is found in at least ``min_documents`` rows of ``documents``.

    Keys ignore outer white space and the case of A-Z; blank lines are never dropped. With ``keep_first``
    the occurrence in the smallest doc_id (then the lowest line) stays. Returns all columns of
    ``documents`` with ``text`` replaced by the lines that stay, joined by line feeds, plus ``n_lines``
    (before dropping) and ``n_dropped``, which replace columns of those names. A null text counts as one
    empty line and becomes empty text. Repeated rows count, and are returned, as separate documents. A
    larger ``filter_bits`` (a power of two) saves shuffling on larger corpora and never changes the result.
    """
    spark, root = documents.sparkSession, scratch_path(documents.sparkSession, "shared-lines")
    with small_batches(spark):
        _suspected_lines(documents, repeated_line_filter(documents, filter_bits)).write.parquet(f"{root}/suspected")
    suspected = spark.read.parquet(f"{root}/suspected")
    (suspected.groupBy("key_a", "key_b")
     .agg(F.sum("opens").alias("documents"), F.min(F.struct("doc_id", "line", "text_hash")).alias("first"))
     .where(F.col("documents") >= min_documents).select("key_a", "key_b", "first")
     .write.parquet(f"{root}/shared"))
    dropped = suspected.join(spark.read.parquet(f"{root}/shared"), ["key_a", "key_b"])
    if keep_first:
        dropped = dropped.where(~F.struct("doc_id", "line", "text_hash").eqNullSafe(F.col("first")))
    per_text = (dropped.groupBy(F.col("doc_id").alias("__doc"), F.col("text_hash").alias("__hash"))
                .agg(F.collect_set("line").alias("__lines")))
    text, lines = F.coalesce(documents["text"], F.lit("")), F.col("__lines")
    match = documents["doc_id"].eqNullSafe(F.col("__doc")) & (F.xxhash64(documents["text"]) == F.col("__hash"))
    return (documents.join(per_text, match, "left")
            .withColumns({"n_lines": F.size(F.split(text, "\n", -1)).cast("long"),
                          "n_dropped": F.when(lines.isNull(), 0).otherwise(F.size(lines)).cast("long"),
                          "text": _without_lines(text, lines)})
            .drop("__doc", "__hash", "__lines"))
