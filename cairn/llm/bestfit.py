"""Pack documents into windows of token ids with little padding, by best fit decreasing.

Overlong documents are first cut into full windows; what remains of every document goes, longest first, into
the open window with the least room that still holds it. Pieces of equal length are interchangeable, so this
is worked out on how many pieces there are of each length: neither the plan nor the work for it grows with
the number of documents.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.session import scratch_path

WINDOW_TOKENS = 1024
# How byte-level tokenizers of this family split a text before they join bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SAMPLE = "It's 42 o'clock,  “naïve”  cafés…\n\n\t{x: [1.5]} 漢字 नमस्ते \U0001f600 <|endoftext|> end \n"
_RANK_BITS = 44


class ByteTokenizer:
    """Token ids of whole texts, the same as the tokenizers library gives for ``definition``.

    Where the definition is a byte-level one whose ids follow its merges, tiktoken computes the same ids several times faster;
    other definitions, and texts on which tiktoken gives up, are left to the library itself.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_str(definition)
        self._fast = self._fast_twin(json.loads(definition))
        if self._fast and not np.array_equal(self.encode(_SAMPLE), self._library_ids(_SAMPLE)):
            self._fast = None

    @staticmethod
    def _fast_twin(parts: dict):
        import tiktoken

        if parts["normalizer"] or (parts["pre_tokenizer"] or {}).get("type") != "ByteLevel" or parts["pre_tokenizer"]["add_prefix_space"]:
            return None
        # Bytes that are not printable in Latin-1 are written as the characters from U+0100 on.
        printed = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        letters = {chr(b): b for b in printed} | {chr(0x100 + i): b for i, b in enumerate(sorted({*range(256)} - printed))}
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in parts["model"]["vocab"].items() if token not in special}
        return tiktoken.Encoding("twin", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def _library_ids(self, text: str) -> np.ndarray:
        return np.array(self._library.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def encode(self, text: str | None) -> np.ndarray:
        """Ids as little-endian unsigned 32-bit integers; none for a null or empty text."""
        if self._fast:
            try:
                return self._fast.encode_to_numpy(text or "", allowed_special="all").astype("<u4", copy=False)
            except ValueError:  # such as millions of spaces in a row
                pass
        return self._library_ids(text or "")


def window_pieces(documents: DataFrame, tokenizer_file: str, window: int = WINDOW_TOKENS, separator_id: int = 0,
                  keep_ids: bool = False) -> DataFrame:
    """Tokenise ``documents`` (doc_id, text) and cut those longer than ``window`` into full windows and a rest.

    Every document ends with ``separator_id``; a null or empty text is that one token. Returns doc_id, start
    (tokens of the document before the piece), length, ids_crc32, doc_tokens and, with ``keep_ids``, the ids;
    and the piece's place among those of its length: the number ``inside`` of the task ``part``. Store the
    result before use, so that these places stay as they are. Repeated rows and null doc_ids are kept.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def cut(batches):
        tokenizer, part, seen = ByteTokenizer(shared.value), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows, some = [], batch.slice(first, 256)
                for doc_id, text in zip(some["doc_id"].to_pylist(), some["text"].to_pylist()):
                    ids = np.append(tokenizer.encode(text), np.array([separator_id], "<u4"))
                    for start in range(0, len(ids), window):
                        piece = ids[start:start + window]
                        rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), part, seen[len(piece)], piece))
                        seen[len(piece)] += 1
                kinds = [some.schema.field("doc_id").type, *[pa.int64()] * 4, pa.int32(), pa.int64()]
                columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
                if keep_ids:
                    columns.append(pa.array([r[-1].astype(np.int32) for r in rows], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=names[:len(columns)])

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "inside", "ids"]
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, part int, inside long"
    return documents.select("doc_id", "text").mapInArrow(cut, schema + ", ids array<int>" * keep_ids)


class OpenWindows:
    """Windows that still have room, found by it in a segment tree; runs of equal ones are kept together."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._runs = [0] * 2 * self._leaves  # per node of the tree, the number of runs below it
        self._by_room: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def _count(self, room: int, change: int) -> None:
        node = self._leaves + room
        while node:
            self._runs[node] += change
            node //= 2

    def add(self, room: int, first: int, count: int) -> None:
        """Windows ``first`` and on, ``count`` of them, have ``room`` left."""
        if room and count:
            self._by_room[room].append((first, count))
            self._count(room, 1)

    def take(self, room: int) -> tuple[int, int]:
        self._count(room, -1)
        return self._by_room[room].pop()

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that an open window has."""
        node = self._leaves + length
        while not self._runs[node]:
            while node & 1:  # nothing with more room below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._runs[2 * node])
        return node - self._leaves


def best_fit_plan(histogram: dict[int, int], window: int) -> np.ndarray:
    """Where the pieces of each length go: rows (length, first piece, first window, pieces per window, offset).

    ``histogram`` has the number of pieces by length. Pieces of one length are numbered from 0; a row holds
    until the next one of its length. The result is that of placing piece by piece. A window takes fewer than
    sqrt(2 * window) different lengths and each length splits two runs at most, which bounds the rows.
    """
    windows, rows, used = OpenWindows(window), [], 0
    for length in sorted(histogram, reverse=True):
        placed, pieces = 0, histogram[length]
        while placed < pieces:
            room = windows.tightest(length)
            if room is None:
                room, first, count = window, used, -(-(pieces - placed) // (window // length))
                used += count
            else:
                first, count = windows.take(room)
            each = min(room // length, pieces - placed)
            filled = min(count, (pieces - placed) // each)
            rows.append((length, placed, first, each, window - room))
            placed += filled * each
            windows.add(room - each * length, first, filled)
            windows.add(room, first + filled, count - filled)
    return np.array(rows, dtype=np.int64).reshape(-1, 5)


def pack_windows(pieces: DataFrame, window: int = WINDOW_TOKENS) -> DataFrame:
    """Give every stored piece (see ``window_pieces``) a sequence_id and its offset there, gapless from 0.

    Only counts per task and length are summed up to number the pieces; no length, however frequent, is sorted
    or gathered anywhere. An empty table gives an empty result.
    """
    counts = pieces.groupBy("part", "length").count()
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = best_fit_plan(histogram, window)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    shared = pieces.sparkSession.sparkContext.broadcast(((plan[:, 0] << _RANK_BITS) + plan[:, 1], plan))
    earlier = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    numbered = pieces.join(counts.select("part", "length", earlier.alias("before")), ["part", "length"])
    kept = [c for c in pieces.columns if c not in ("part", "inside")]

    def place(batches):
        keys, rows = shared.value
        for batch in batches:
            number = batch["number"].to_numpy()
            length, first_piece, first, each, offset = rows[np.searchsorted(
                keys, (batch["length"].to_numpy() << _RANK_BITS) + number, side="right") - 1].T
            sequence, turn = np.divmod(number - first_piece, each)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(first + sequence), pa.array(offset + turn * length)],
                names=[*kept, "sequence_id", "offset"])

    schema = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in kept)
    return numbered.select(*kept, (F.col("before") + F.col("inside")).alias("number")).mapInArrow(
        place, f"{schema}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer_file: str, window: int = WINDOW_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Tokenise ``documents`` and pack them into windows; see ``window_pieces`` for the columns."""
    spark, path = documents.sparkSession, scratch_path(documents.sparkSession, "window-pieces")
    window_pieces(documents, tokenizer_file, window, keep_ids=keep_ids).write.parquet(path)
    return pack_windows(spark.read.parquet(path), window)
