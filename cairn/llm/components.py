"""Connected components of a stored edge table by alternating star contractions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import scratch_path


def spanning_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges (node, smallest node of its component) that connect what the edges ``a``-``b`` connect."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        root = root[root]
        if (root == before).all():
            break
    other = root != np.arange(len(nodes))
    return nodes[other], nodes[root[other]]


def _contract(batches):
    """Replace the edges of one task by as few that connect the same."""
    for batch in batches:
        node, label = spanning_edges(batch["a"].to_numpy(), batch["b"].to_numpy())
        yield pa.RecordBatch.from_pydict({"a": pa.array(node), "b": pa.array(label)})


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (a, b: long, not null) by the smallest node they are connected with.

    Returns node and label for every node that is not its own label. Each round connects every node's
    neighbours to the smallest of them, first the larger ones, then the smaller ones, and stores the edges in
    the shared checkpoint folder; the rounds end when nothing changes.
    """
    spark, root = edges.sparkSession, scratch_path(edges.sparkSession, "components")
    edges.select("a", "b").where("a <> b").mapInArrow(_contract, "a long, b long").write.parquet(f"{root}/0")
    seen, turn = None, 0
    while True:
        now = spark.read.parquet(f"{root}/{turn}")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("label"))
        seen, turn = state, turn + 1
        both = now.union(now.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a <> b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
        smaller.select("col.*").where("a <> b").distinct().write.parquet(f"{root}/{turn}")
