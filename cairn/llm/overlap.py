"""Group documents whose sets of word n-grams overlap, as a blocked sparse product of the incidence matrix.

Rows of the matrix are distinct n-gram sets, columns n-grams. Two sets of sizes m <= n with Jaccard
similarity t share at least t*n columns, so of each row only its rarest columns have to be multiplied to meet
every partner; the bound also discards pairs of too different sizes and pairs with too few shared columns.
Short columns yield their pairs directly. Long ones, which near-copies of one text produce, are gathered into
families whose rows are multiplied in blocks inside tasks, where only a spanning forest of the links leaves
the task. All links are decided by the exact overlap of the full sets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.components import connected_components, spanning_edges
from cairn.llm.tallies import merged_array
from cairn.llm.words import list_column, shingle_sets
from cairn.session import scratch_path, small_batches

_COUNTERS = 1 << 20
_LONG_COLUMN = 32
_SHARED = 3
_BLOCK_ROWS, _BLOCK_CELLS = 1024, 1 << 20
_ROWS = 512
_FILTER_BITS = 1 << 26


def _slices(batches):
    for batch in batches:
        for first in range(0, batch.num_rows, _ROWS):
            yield batch.slice(first, _ROWS)


def _set_key(grams: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63)


def _column_counts(documents: DataFrame, width: int) -> np.ndarray:
    """How often each n-gram occurs, in counters that n-grams share by hash; rank, not value, matters."""

    def fill(batches):
        counts = np.zeros(_COUNTERS, dtype=np.int64)
        for batch in _slices(batches):
            grams = np.concatenate([*shingle_sets(batch["text"], width), np.empty(0, dtype=np.uint64)])
            counts += np.bincount((grams % np.uint64(_COUNTERS)).astype(np.int64), minlength=_COUNTERS)
        return counts

    return merged_array(documents.select("text"), fill, np.add)


def _profiles(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document its set key (node), set size and rarest n-grams, which meet every possible partner."""
    counts = _column_counts(documents, width)
    steps = np.floor(np.log2(counts + 1) * 4).astype(np.uint8)
    shared = documents.sparkSession.sparkContext.broadcast(steps)

    def profile(batches):
        for batch in _slices(batches):
            sets, rare = shingle_sets(batch["text"], width), []
            for grams in sets:
                keep = len(grams) - -(-percent * len(grams) // 100) + _SHARED
                order = np.argsort(shared.value[(grams % np.uint64(_COUNTERS)).astype(np.int64)], kind="stable")
                rare.append(grams[order[:keep]])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "text_hash": batch["text_hash"],
                "node": pa.array([_set_key(g) for g in sets], pa.int64()),
                "n": pa.array([len(g) for g in sets], pa.int64()), "rare": list_column(rare, pa.int64())})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        profile, f"doc_id {kind}, text_hash long, node long, n long, rare array<bigint>")


def _row_key(doc_id: str, text_hash: Column) -> Column:
    return F.xxhash64(F.col(doc_id), text_hash)


def _filter_slots(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and bits of a filter that hold ``keys``, two for each."""
    slots = np.stack([keys, keys >> 32]) & (_FILTER_BITS - 1)
    return slots >> 3, (1 << (slots & 7)).astype(np.uint8)


def _key_filter(keys: DataFrame) -> np.ndarray:
    """A Bloom filter of the only column of ``keys`` (long)."""

    def fill(batches):
        bits = np.zeros(_FILTER_BITS >> 3, dtype=np.uint8)
        for batch in batches:
            np.bitwise_or.at(bits, *_filter_slots(batch.column(0).to_numpy()))
        return bits

    return merged_array(keys, fill, np.bitwise_or)


def _may_be_among(rows: DataFrame) -> Column:
    """Whether a document is one of ``rows`` (doc_id, text_hash), or one of the few others that the filter lets pass.

    Documents are told apart where they lie, so that the texts of the others need not be shuffled.
    """
    bits = rows.sparkSession.sparkContext.broadcast(_key_filter(rows.select(_row_key("doc_id", F.col("text_hash")))))

    def known(keys: pd.Series) -> pd.Series:
        at, bit = _filter_slots(keys.to_numpy())
        return pd.Series((bits.value[at] & bit).all(axis=0))

    return F.pandas_udf(known, "boolean")(_row_key("doc_id", F.xxhash64("text")))


def _sets(documents: DataFrame, needed: DataFrame, width: int) -> DataFrame:
    """The full n-gram sets of at least the ``needed`` nodes (doc_id, text_hash), read from one text each."""

    def read(batches):
        for batch in _slices(batches):
            sets = shingle_sets(batch["text"], width)
            yield pa.RecordBatch.from_pydict({"node": pa.array([_set_key(g) for g in sets], pa.int64()),
                                              "grams": list_column(sets, pa.int64())})

    return documents.where(_may_be_among(needed)).select("text").mapInArrow(
        read, "node long, grams array<bigint>").dropDuplicates(["node"])


def _block_links(percent: int):
    """Links between the rows of one block, or of two, from the product of their matrix with its transpose."""

    def links(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        nodes, lists = table["node"].to_numpy(), table["grams"].combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        sizes = np.diff(lists.offsets.to_numpy())
        _, column, length = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(nodes)), sizes)
        common = length > 1
        number, row = (np.cumsum(common) - 1)[column[common[column]]], row[common[column]]
        order = np.argsort(number, kind="stable")
        number, row = number[order], row[order]
        overlap = np.zeros((len(nodes), len(nodes)), dtype=np.float32)
        for first in range(0, int(common.sum()), _BLOCK_ROWS):
            part = slice(*np.searchsorted(number, [first, first + _BLOCK_ROWS]))
            cells = np.zeros((len(nodes), _BLOCK_ROWS), dtype=np.float32)
            cells[row[part], number[part] - first] = 1
            overlap += cells @ cells.T
        linked = 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)
        a, b = np.nonzero(np.triu(linked, 1))
        a, b = spanning_edges(nodes[a], nodes[b])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return links


def overlap_components(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``documents`` (doc_id, text) linked by a Jaccard similarity of ``percent`` % or more.

    Sets hold the distinct ``width``-word sequences of the whole text, words being separated by white space and
    compared without the case of A-Z; a shorter text is one sequence. Returns doc_id, text_hash, n_shingles,
    component_id, the smallest doc_id that links lead to (a null one last), and component_hash, its text's hash. A text without words (or null) has no n-grams and
    forms its own group. Equal sets are one node of the computation, so copies cost no pairs. Repeated rows are
    returned each. Sets are told apart by 64-bit hashes.
    """
    spark, root = documents.sparkSession, scratch_path(documents.sparkSession, "overlap")
    read = lambda name: spark.read.parquet(f"{root}/{name}")
    with small_batches(spark):
        _profiles(documents, width, percent).write.parquet(f"{root}/profiles")
    profiles = read("profiles")
    (profiles.where("n > 0").groupBy("node")
     .agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")).alias("at"))
     .write.parquet(f"{root}/nodes"))
    nodes = read("nodes")

    cells = profiles.select("node", "n", "rare").dropDuplicates(["node"]).select(F.explode("rare").alias("gram"), "node", "n")
    (cells.withColumn("length", F.count("*").over(Window.partitionBy("gram"))).where("length > 1")
     .write.parquet(f"{root}/cells"))
    cells = read("cells")

    members = F.array_sort(F.collect_list(F.struct("n", "node")))
    short = cells.where(F.col("length") <= _LONG_COLUMN).groupBy("gram").agg(members.alias("m"))
    partners = short.select(F.posexplode("m").alias("i", "x"), "m").select(
        "x", F.explode(F.filter(F.expr("slice(m, i + 2, size(m))"), lambda y: y.n * percent <= F.col("x.n") * 100)).alias("y"))
    (partners.groupBy(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
     .agg(F.count("*").alias("shared"), F.first("y.n").alias("n"))
     .where(F.col("shared") >= F.least(F.lit(_SHARED), F.ceil(F.col("n") * percent / 100)))
     .select("a", "b").write.parquet(f"{root}/pairs"))
    pairs = read("pairs")

    hot = cells.where(F.col("length") > _LONG_COLUMN)
    centres = hot.groupBy("gram").agg(F.min("node").alias("b"))
    hot_nodes = hot.select("node").distinct()
    families = connected_components(hot.join(centres, "gram").select(F.col("node").alias("a"), "b"))
    hot_nodes.join(families, "node", "left").select("node", F.coalesce("label", "node").alias("family")).write.parquet(f"{root}/families")
    families = read("families")

    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).union(families.select("node")).distinct()
    needed = ends.join(nodes, "node").select("at.doc_id", "at.text_hash")
    with small_batches(spark):
        _sets(documents, needed, width).write.parquet(f"{root}/sets")
    sets = read("sets")

    left, right = (sets.select(F.col("node").alias(x), F.col("grams").alias(f"g{x}")) for x in "ab")
    met = pairs.join(left, "a").join(right, "b").withColumn("both", F.size(F.array_intersect("ga", "gb")))
    close = met.where(F.col("both") * 100 >= (F.size("ga") + F.size("gb") - F.col("both")) * percent).select("a", "b")

    rows = families.join(sets, "node")
    sizes = rows.groupBy("family").agg(F.greatest(
        F.ceil(F.count("*") / _BLOCK_ROWS), F.ceil(F.sum(F.size("grams")) / _BLOCK_CELLS)).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    blocks = rows.join(sizes, "family").withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = blocks.select("node", "grams", "family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    inside = dealt.groupBy("family", "i", "j").applyInArrow(_block_links(percent), "a long, b long")

    close.union(inside).write.parquet(f"{root}/links")
    labels = connected_components(read("links"))
    grouped = nodes.select("node", "at").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    lowest = grouped.groupBy("label").agg(F.min("at").alias("first"))
    grouped.join(lowest, "label").select("node", "first").write.parquet(f"{root}/components")
    known = profiles.select("doc_id", "text_hash", "node", F.col("n").alias("n_shingles"))
    first = lambda name: F.when(F.col("n_shingles") == 0, F.col(name)).otherwise(F.col(f"first.{name}"))
    return known.join(read("components"), "node", "left").select(
        "doc_id", "text_hash", "n_shingles", first("doc_id").alias("component_id"), first("text_hash").alias("component_hash"))


def drop_overlapping(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of ``documents`` (doc_id, text, ...) of each group that ``overlap_components`` finds.

    The row whose doc_id names the group stays, and one of its repeats. Texts without words all stay.
    """
    spark, root = documents.sparkSession, scratch_path(documents.sparkSession, "overlap-kept")
    groups = overlap_components(documents, width, percent).where("n_shingles > 0")
    named = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("component_hash"))
    (groups.groupBy(F.col("doc_id").alias("__doc"), F.col("text_hash").alias("__hash"))
     .agg(F.max(named).alias("__first"), F.count("*").alias("copies")).where("not __first or copies > 1")
     .drop("copies").write.parquet(f"{root}/extra"))
    extra = spark.read.parquet(f"{root}/extra")
    suspected = _may_be_among(extra.select(F.col("__doc").alias("doc_id"), F.col("__hash").alias("text_hash")))
    same = documents["doc_id"].eqNullSafe(F.col("__doc")) & (F.xxhash64(documents["text"]) == F.col("__hash"))
    judged = documents.where(suspected).join(extra, same, "left")
    repeated = judged.where("__first").dropDuplicates(["__doc", "__hash"])
    return documents.where(~suspected).unionAll(
        judged.where("__first is null").unionAll(repeated).select(*documents.columns))
