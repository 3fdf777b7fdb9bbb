"""Choose training documents by importance resampling over hashed n-grams.

Two generative models describe the corpus: one of all raw text, one of accepted example documents. The
log-ratio of a document's probability under them is its importance weight. Gumbel noise added to the
weights turns taking the k largest into sampling k documents without replacement in proportion to them.

The n-grams are the distinct words of a document and the pairs of word shapes along it, so that both
vocabulary (say, insults) and form (markup debris, shouting, endless repetition) count.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.tallies import merged_array
from cairn.llm.words import SHAPES, word_hashes, word_shapes
from cairn.session import scratch_path, small_batches

log = logging.getLogger(__name__)

WORD_BUCKETS = 1 << 20
EXAMPLES = 20_000
PASSAGE = 20
_ROWS = 512
_STEPS, _LOWEST = 20, -20  # cuts tried per unit of log weight, and the lowest of them


def ngram_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all n-grams of a text column and the row of each.

    Words count once per row, so a rare word that one text repeats stays rare. Pairs of shapes count each
    time and have buckets of their own behind those of the words.
    """
    words, at = word_hashes(column, punctuation=False)
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    once = np.unique(row * WORD_BUCKETS + (words % np.uint64(WORD_BUCKETS)).astype(np.int64))
    shapes, at = word_shapes(column)
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    inside = owner[1:] == owner[:-1]
    pairs = WORD_BUCKETS + (shapes[:-1] * SHAPES + shapes[1:])[inside]
    return np.concatenate([once % WORD_BUCKETS, pairs]), np.concatenate([once // WORD_BUCKETS, owner[1:][inside]])


def _slices(batches):
    for batch in batches:
        for first in range(0, batch.num_rows, _ROWS):
            yield batch.slice(first, _ROWS)


def label_kinds(labels: DataFrame) -> DataFrame:
    """What all rows of ``labels`` (doc_id, quality, toxic) say of a document: doc_id and kind.

    The kind is toxic if any label says so, else poor if any has quality 0, else clean. Rows with a null count
    for nothing.
    """
    known = labels.where("doc_id is not null and quality is not null and toxic is not null")
    kind = F.when(F.max("toxic") > 0, "toxic").when(F.min("quality") < 1, "poor").otherwise("clean")
    return known.groupBy("doc_id").agg(kind.alias("kind"))


def split_examples(kinds: DataFrame, limit: int = EXAMPLES) -> tuple[np.ndarray, DataFrame]:
    """At most ``limit`` clean doc_ids of ``kinds``, chosen by hash, to train on, and the rows held out from that.

    At least a fifth of the clean documents is held out, unless there are fewer than five.
    """
    order = F.struct(F.xxhash64("doc_id").alias("hash"), F.col("doc_id").cast("long").alias("doc_id"))
    rows = kinds.where("kind = 'clean'").select(order.alias("x")).orderBy("x").limit(limit + limit // 4 + 1).collect()
    chosen = [r.x for r in rows[:min(limit, len(rows) - len(rows) // 5)]]
    held_out = F.col("kind") != "clean"
    if chosen:
        last = F.struct(F.lit(chosen[-1].hash).cast("long").alias("hash"), F.lit(chosen[-1].doc_id).cast("long").alias("doc_id"))
        held_out |= order > last
    return np.array([x.doc_id for x in chosen], dtype=np.int64), kinds.where(held_out)


def best_cut(weights: DataFrame, held_out: DataFrame) -> tuple[float, dict[str, float]] | None:
    """The log weight that best parts clean from other documents, and the share of each kind below it.

    ``weights`` has doc_id and log_weight, ``held_out`` doc_id and kind. The cut has the largest difference between the
    share of toxic or of poor documents below it, whichever is smaller, and that of clean ones. It is never above
    0, the weight of a text of which nothing is known. None if clean or rejected documents are missing.
    """
    cell = F.floor(F.greatest(F.least("log_weight", F.lit(0.0)), F.lit(float(_LOWEST))) * _STEPS)
    counts: dict[str, np.ndarray] = {}
    for row in weights.join(held_out, "doc_id").groupBy("kind", cell.alias("cell")).count().collect():
        counts.setdefault(row.kind, np.zeros(1 - _LOWEST * _STEPS))[row.cell - _LOWEST * _STEPS] = row["count"]
    if "clean" not in counts or len(counts) < 2:
        return None
    below = {kind: (np.cumsum(n) - n) / n.sum() for kind, n in counts.items()}
    gain = np.min([share for kind, share in below.items() if kind != "clean"], axis=0) - below["clean"]
    equal = np.flatnonzero(gain >= gain.max() - 1e-9)
    at = equal[len(equal) // 2]
    return float(at + _LOWEST * _STEPS) / _STEPS, {kind: float(share[at]) for kind, share in below.items()}


def log_ratios(documents: DataFrame, examples: np.ndarray, prior: float = 2.0, margin: float = 1.0) -> np.ndarray:
    """Per bucket, the log-ratio of its probability in the example documents and in all ``documents``.

    ``prior`` pseudo-counts keep rare n-grams near 0, and ratios within ``margin`` of 0 become 0: they
    show which languages and topics the examples happen to hold, not what is wrong with a text.
    """
    shared, cells = documents.sparkSession.sparkContext.broadcast(examples), WORD_BUCKETS + SHAPES * SHAPES

    def fill(batches):
        counts = np.zeros((2, cells), dtype=np.int64)
        for batch in _slices(batches):
            buckets, row = ngram_buckets(batch["text"])
            chosen = np.isin(batch["doc_id"].fill_null(-1).to_numpy(), shared.value)[row]
            counts[0] += np.bincount(buckets, minlength=cells)
            counts[1] += np.bincount(buckets[chosen], minlength=cells)
        return counts

    raw, target = merged_array(documents.select("doc_id", "text"), fill, np.add)
    ratios = np.zeros(cells)
    for part in (slice(0, WORD_BUCKETS), slice(WORD_BUCKETS, cells)):
        expected = raw[part] * (target[part].sum() / max(1, raw[part].sum()))
        ratios[part] = np.log((target[part] + prior) / (expected + prior))
    return np.sign(ratios) * np.maximum(np.abs(ratios) - margin, 0)


def importance(documents: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``documents`` with their log importance weight in a column log_weight; 0 for empty or null texts.

    Words add up over the document. Pairs of shapes add up per ``PASSAGE`` pairs of it, as a long text is not
    debris for holding one odd line. A column of the name log_weight is replaced.
    """
    documents = documents.drop("log_weight")
    shared = documents.sparkSession.sparkContext.broadcast(ratios.astype(np.float32))

    def weigh(batches):
        for batch in _slices(batches):
            buckets, row = ngram_buckets(batch["text"])
            form, found = buckets >= WORD_BUCKETS, shared.value[buckets]
            passages = np.maximum(1, np.bincount(row[form], minlength=batch.num_rows) / PASSAGE)
            weights = (np.bincount(row[~form], found[~form], minlength=batch.num_rows)
                       + np.bincount(row[form], found[form], minlength=batch.num_rows) / passages)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(weights)], names=[*batch.schema.names, "log_weight"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(weigh, f"{schema}, log_weight double")


def noisy_weight(temperature: float):
    """The log weight of a row (doc_id, text, log_weight) plus ``temperature`` times standard Gumbel noise.

    The noise depends on the row alone, so a task run again draws the same.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.col("log_weight") - temperature * F.log(-F.log(uniform))


def kth_largest(values: DataFrame, k: int, cells: int = 1024) -> float:
    """The ``k``-th largest number in the only column of the stored table ``values``, without sorting it.

    Each round counts the values in equal cells between the bounds and goes on inside one cell.
    """
    (name,) = values.columns
    low, high = values.agg(F.min(name), F.max(name)).first()
    while low < high:
        inside, width = values.where(F.col(name).between(low, high)), (high - low) / cells
        cell = F.least(F.floor((F.col(name) - low) / width), F.lit(cells - 1)) if width else F.lit(0)
        rows = inside.groupBy(cell.alias("cell")).agg(F.count("*").alias("n"), F.min(name).alias("low"),
                                                      F.max(name).alias("high")).collect()
        for row in sorted(rows, key=lambda r: -r.cell):
            if k <= row.n:
                break
            k -= row.n
        low, high = row.low, row.low if k == row.n else row.high
    return low


def resample(documents: DataFrame, labels: DataFrame, min_log_weight: float | None = None, temperature: float = 0.1,
             examples: int = EXAMPLES) -> DataFrame:
    """Sample the rows of ``documents`` (doc_id, text, ...) that look like those ``labels`` accept.

    As many rows are sampled as have a log importance weight of at least ``min_log_weight``; those with the
    largest noisy weights are taken (rows tied with the last one as well). How far a rejected text falls depends on
    the number of labels, so without a given ``min_log_weight`` labels held out from training set it (see
    ``best_cut``), and the shares of toxic, poor and clean documents below it are logged. Labels of one kind
    only set no cut, and all rows are kept. Rows are weighed once and stored with their weights. A ``temperature`` of 1
    samples in proportion to the weights, towards 0 it takes the best; how many rows below the cut were sampled is
    logged. At most ``examples`` labelled documents train the target model; all documents train the raw
    one. Returns the columns of ``documents`` with log_weight and noisy_weight (replacing columns of these names).
    Empty and null texts weigh 0 and so are kept; without any accepted label nothing is known against a text and
    all rows are kept.
    """
    spark, path = documents.sparkSession, scratch_path(documents.sparkSession, "importance")
    chosen, held_out = split_examples(label_kinds(labels), examples)
    if not len(chosen):
        return documents.withColumns({"log_weight": F.lit(0.0), "noisy_weight": F.lit(0.0)})
    with small_batches(spark):
        weighted = importance(documents.drop("noisy_weight"), log_ratios(documents, chosen))
        weighted.withColumn("noisy_weight", noisy_weight(temperature)).write.parquet(path)
    weighted = spark.read.parquet(path)
    if min_log_weight is None:
        cut = best_cut(weighted, held_out)
        if cut is None:
            return weighted
        min_log_weight, below = cut
        log.info("documents below the cut of %.2f: %s", min_log_weight, ", ".join(f"{k} {v:.1%}" for k, v in sorted(below.items())))
    accepted = F.col("log_weight") >= min_log_weight
    k = weighted.where(accepted).count()
    if not k:
        return weighted.where(F.lit(False))
    sampled = F.col("noisy_weight") >= kth_largest(weighted.select("noisy_weight"), k)
    log.info("%d rows sampled, %d of them below the cut", k, weighted.where(sampled & ~accepted).count())
    return weighted.where(sampled)
