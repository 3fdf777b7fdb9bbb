"""Group near-equal embedding vectors with an inverted multi-index.

Each half of a vector has its own codebook, and pairs of codewords form a grid of cells. Every vector lies in
the cell of its two nearest codewords and looks for partners in the cells nearest to it, visited in the order
of the summed distances of its halves. How many cells are visited follows from a recall target, measured on a
bounded sample against brute force. Candidates are verified by their exact cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.components import connected_components, spanning_edges
from cairn.llm.tallies import merged_array
from cairn.session import scratch_path

SAMPLE = 20_000
_QUERIES = 1_000
_CELL_ROWS = 50
# Every task counts the vectors of all cells, which this keeps to 70 MB; cells of larger tables are cut into more blocks.
_MAX_CODEWORDS = 2048
_BLOCK_ROWS = 2048
_LEAST_INDEXED = 256


def unit_rows(column: pa.Array) -> np.ndarray:
    """The vectors of a list column as rows of length 1 in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)  # keeps tiny and huge vectors finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (rows ** 2).sum(1)[:, None] + (words ** 2).sum(1) - 2 * rows @ words.T


def fit_codebooks(sample: np.ndarray, codewords: int, rounds: int = 12) -> list[np.ndarray]:
    """One k-means codebook for each half of the sampled unit vectors."""
    half, random, books = sample.shape[1] // 2, np.random.default_rng(7), []
    for part in (sample[:, :half], sample[:, half:]):
        words = part[random.choice(len(part), min(codewords, len(part)), replace=False)]
        for _ in range(rounds):
            nearest = _distances(part, words).argmin(1)
            sums = np.zeros_like(words)
            np.add.at(sums, nearest, part)
            sizes = np.bincount(nearest, minlength=len(words))
            words = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], words)
        books.append(words)
    return books


def visited_cells(rows: np.ndarray, books: list[np.ndarray], count: int) -> np.ndarray:
    """Per vector, its ``count`` nearest cells, nearest first; the first is its own cell.

    Only the first ``count`` codewords of each half, by distance, can be part of these cells, and of them the
    pair of ranks (i, j) only if (i + 1) * (j + 1) does not exceed ``count``.
    """
    half = books[0].shape[1]
    orders, nears = [], []
    for part, words in zip((rows[:, :half], rows[:, half:]), books):
        far = _distances(part, words)
        order = np.argsort(far, axis=1, kind="stable")[:, :count]
        orders.append(order)
        nears.append(np.take_along_axis(far, order, axis=1))
    i, j = np.meshgrid(np.arange(orders[0].shape[1]), np.arange(orders[1].shape[1]), indexing="ij")
    able = (i + 1) * (j + 1) <= count
    i, j = i[able], j[able]
    best = np.argsort(nears[0][:, i] + nears[1][:, j], axis=1, kind="stable")[:, :count]
    return np.take_along_axis(orders[0][:, i] * len(books[1]) + orders[1][:, j], best, axis=1)


def cells_for_recall(sample: np.ndarray, books: list[np.ndarray], cosine: float, recall: float) -> int:
    """How many cells a vector must visit to find the share ``recall`` of its partners in the sample.

    Where the sample holds few partners, random ones at exactly the threshold are added.
    """
    queries = sample[:_QUERIES]
    a, b = np.nonzero(queries @ sample.T >= cosine)
    a, b = a[a != b], b[a != b]
    queries, partners = queries[a], sample[b]
    if len(a) < _QUERIES:
        base = sample[:_QUERIES]
        noise = np.random.default_rng(11).normal(size=base.shape)
        noise -= (noise * base).sum(1, keepdims=True) * base
        noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
        queries = np.concatenate([queries, base])
        partners = np.concatenate([partners, cosine * base + np.sqrt(1 - cosine ** 2) * noise])
    own, ranks = visited_cells(partners, books, 1)[:, 0], []
    half, width = books[0].shape[1], len(books[1])
    for first in range(0, len(queries), 500):
        part, cell = queries[first:first + 500], own[first:first + 500]
        lefts, rights = _distances(part[:, :half], books[0]), _distances(part[:, half:], books[1])
        for left, right, (i, j) in zip(lefts, rights, zip(*np.divmod(cell, width))):
            # Cells nearer than the partner's: for each codeword of one half, those of the other half that leave less.
            ranks.append(np.searchsorted(np.sort(right), left[i] + right[j] - left).sum() + 1)
    return min(int(np.quantile(ranks, recall, method="higher")), len(books[0]) * width)


def _block_links(cosine: float):
    """Links between queries and members of one block; each pair is met once, from its smaller node."""

    def links(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        query = table["query"].to_numpy()
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        lists = table["embedding"].combine_chunks()
        rows = unit_rows(lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists)
        asked, members = np.flatnonzero(query), np.flatnonzero(~query)
        found, a, b = np.zeros(len(node), dtype=np.int64), [], []
        for first in range(0, len(asked), 512):
            part = asked[first:first + 512]
            near = (rows[part] @ rows[members].T >= cosine) & (node[part][:, None] < node[members][None, :])
            found[part] += near @ copies[members]
            found[members] += copies[part] @ near
            x, y = np.nonzero(near)
            x, y = spanning_edges(node[part][x], node[members][y])
            a.append(x)
            b.append(y)
        some = np.flatnonzero(found)
        a, b = spanning_edges(np.concatenate([*a, node[:0]]), np.concatenate([*b, node[:0]]))
        return pa.table({"a": np.concatenate([node[some], a]), "b": np.concatenate([node[some], b]),
                         "links": np.concatenate([found[some], np.zeros(len(a), dtype=np.int64)])})

    return links


def _dealt_to_cells(nodes: DataFrame, total: int, cosine: float, recall: float, sample_rows: int) -> DataFrame:
    """Each of the ``total`` vectors of one length as a member of its cell and as a query to all cells it visits, by blocks."""
    sample = unit_rows(nodes.orderBy(F.xxhash64("node")).limit(sample_rows).select("embedding").toArrow()["embedding"].combine_chunks())
    books = fit_codebooks(sample, int(np.clip(np.sqrt(total / _CELL_ROWS), 2, _MAX_CODEWORDS)))
    visits = cells_for_recall(sample, books, cosine, recall)
    cells = len(books[0]) * len(books[1])

    def count(batches):
        sizes = np.zeros((2, cells), dtype=np.int64)
        for batch in batches:
            near = visited_cells(unit_rows(batch["embedding"]), books, visits)
            sizes += [np.bincount(near[:, 0], minlength=cells), np.bincount(near.ravel(), minlength=cells)]
        return sizes

    sizes = merged_array(nodes.select("embedding"), count, np.add)
    member_blocks, query_blocks = -(-sizes // _BLOCK_ROWS)

    def deal(batches):
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            near, node = visited_cells(unit_rows(batch["embedding"]), books, visits), batch["node"].to_numpy()
            sent = []
            for query, wanted, own, other in ((False, near[:, :1], member_blocks, query_blocks),
                                              (True, near, query_blocks, member_blocks)):
                row, cell = np.repeat(np.arange(len(node)), wanted.shape[1]), wanted.ravel()
                times = other[cell]
                row, cell = np.repeat(row, times), np.repeat(cell, times)
                across = np.arange(len(cell)) - np.repeat(np.cumsum(times) - times, times)
                along = node[row] % np.maximum(own[cell], 1)
                sent.append((row, cell, *((across, along) if query else (along, across)), np.full(len(row), query)))
            row, cell, member_block, query_block, query = map(np.concatenate, zip(*sent))
            taken = batch.take(pa.array(row))
            yield pa.RecordBatch.from_pydict({"cell": pa.array(cell), "i": pa.array(member_block), "j": pa.array(query_block),
                                              "query": pa.array(query), "node": taken["node"], "copies": taken["copies"],
                                              "embedding": taken["embedding"]})

    kind = nodes.schema["embedding"].dataType.simpleString()
    return nodes.select("node", "copies", "embedding").mapInArrow(
        deal, f"cell long, i long, j long, query boolean, node long, copies long, embedding {kind}")


def _dealt_by_length(nodes: DataFrame) -> DataFrame:
    """Vectors of rare lengths, each length a cell of one block in which every vector meets all others."""
    zero = F.lit(0).cast("long")
    return nodes.select(F.size("embedding").cast("long").alias("cell"), zero.alias("i"), zero.alias("j"),
                        F.explode(F.array(F.lit(False), F.lit(True))).alias("query"), "node", "copies", "embedding")


def near_vectors(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.99, sample_rows: int = SAMPLE) -> DataFrame:
    """Link the rows of ``vectors`` (vec_id, embedding) whose cosine is at least ``cosine``.

    Returns vec_id, n_links (other rows linked directly), component_id (smallest vec_id that links lead to) and
    kept (whether the row is that one). Rows whose vector is null, empty, zero or holds a null, NaN or infinity link
    with nothing, and vectors link only with others of their length. Equal vectors are one node with many copies. Each
    length gets an index of its own, whose codebooks and number of visited cells are fitted on at most ``sample_rows``
    of its vectors; all are indexed, none of the links reported is below ``cosine``, and about the share ``recall`` of all
    links is found. Only lengths that fewer than ``_LEAST_INDEXED`` vectors have, the most frequent one apart, go without:
    their vectors are all compared.
    """
    spark, root = vectors.sparkSession, scratch_path(vectors.sparkSession, "vectors")
    read = lambda name: spark.read.parquet(f"{root}/{name}")
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))
    marked = vectors.select("vec_id", "embedding", F.when(sound, F.xxhash64(value)).alias("node"))
    (marked.where("node is not null").groupBy("node", "embedding")
     .agg(F.count("*").alias("copies"), F.min("vec_id").alias("lowest")).write.parquet(f"{root}/nodes"))
    nodes = read("nodes")
    totals = {r.n: r["count"] for r in nodes.groupBy(F.size("embedding").alias("n")).count().collect()}
    if not totals:
        return marked.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                             F.lit(True).alias("kept"))

    common = [n for n, total in totals.items() if total >= min(_LEAST_INDEXED, max(totals.values()))]
    dealt = [_dealt_to_cells(nodes.where(F.size("embedding") == n), totals[n], cosine, recall, sample_rows) for n in common]
    if len(common) < len(totals):
        dealt.append(_dealt_by_length(nodes.where(~F.size("embedding").isin(common))))
    for part in dealt:
        (part.groupBy("cell", "i", "j").applyInArrow(_block_links(cosine), "a long, b long, links long")
         .write.mode("append").parquet(f"{root}/links"))
    links = read("links")
    counts = links.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    labels = connected_components(links.select("a", "b"))
    grouped = (nodes.select("node", "copies", "lowest").join(counts, "node", "left").join(labels, "node", "left")
               .withColumn("label", F.coalesce("label", "node")))
    lowest = grouped.groupBy("label").agg(F.min("lowest").alias("component_id"))
    (grouped.join(lowest, "label")
     .select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
     .write.parquet(f"{root}/found"))
    found = marked.join(read("found"), "node", "left").withColumn("component_id", F.coalesce("component_id", "vec_id"))
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
                        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
