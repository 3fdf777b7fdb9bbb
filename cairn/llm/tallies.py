"""Fixed-size arrays that every task fills for its own rows and that are then merged over the cluster.

An array is cut into blocks; each task sends every block once, and the task that receives a block
merges its copies as a stream, so memory stays at a few blocks whatever the number of tasks. Blocks
travel compressed, as most tasks fill few cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCHEMA = "block int, payload binary"
_BLOCK_BYTES = 1 << 18


def merged_array(df: DataFrame, fill: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
                 merge: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Fill one array per task of ``df`` with ``fill`` and merge them all with ``merge``.

    ``fill`` returns an array of the same shape and type in every task; its length, not the number of
    rows, bounds what is shuffled and returned. ``merge`` must be associative and commutative and act on
    every slice along the last axis alone. Without rows the result is what ``fill`` gives for none.
    """
    result = fill(iter(()))
    kind, rows, cells = result.dtype, result.shape[:-1], result.shape[-1]
    cell_bytes = result.nbytes // cells
    step = max(1, _BLOCK_BYTES // cell_bytes)

    def packed(block: int, part: np.ndarray) -> pa.RecordBatch:
        payload = pa.compress(np.ascontiguousarray(part), codec="zstd", asbytes=True)
        return pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()),
                                           "payload": pa.array([payload], pa.binary())})

    def unpacked(block: int, payload: bytes) -> np.ndarray:
        width = min(step, cells - block * step)
        data = pa.decompress(payload, width * cell_bytes, codec="zstd")
        return np.frombuffer(data, dtype=kind).reshape(*rows, width)

    def send(batches):
        filled = fill(batches)
        for block, first in enumerate(range(0, cells, step)):
            part = filled[..., first:first + step]
            if part.any():
                yield packed(block, part)

    def receive(batches):
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, payload in zip(batch["block"].to_pylist(), batch["payload"].to_pylist()):
                part = unpacked(block, payload)
                held[block] = merge(held[block], part) if block in held else part
        yield from (packed(block, part) for block, part in held.items())

    tasks = min(-(-cells // step), df.sparkSession.sparkContext.defaultParallelism)
    sent = df.mapInArrow(send, _SCHEMA).repartition(tasks, F.col("block"))
    for row in sent.mapInArrow(receive, _SCHEMA).collect():
        part = unpacked(row.block, bytes(row.payload))
        result[..., row.block * step:row.block * step + part.shape[-1]] = part
    return result
