"""Pack tokenised documents into fixed-size training sequences with minimum slack.

Documents are cut only when longer than a sequence. Pieces of equal length are interchangeable, so the
search for full sequences works on a histogram of lengths, which is never longer than a sequence. For
each sequence a bitset subset-sum search over the lengths still available finds the fullest combination
around the longest piece left; the combination is then removed as often as the histogram allows.
"""

from __future__ import annotations

import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.session import scratch_path, small_batches

SEQUENCE_TOKENS = 2048
_CACHED_WORDS = 800_000
_PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
# Letters below this one are single characters in every normal form, and so are their lower-case forms.
_COMPOSED_END = "\u0130"
# Byte-level tokenizers write bytes that are not printable in Latin-1 as the characters from U+0100 on.
_PRINTED = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_LETTERS = {byte: 0x100 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTED)}
_PIECES_PER_BUCKET = 50_000


class WordTokenizer(dict):
    """Token ids of whole texts; a mapping from words to ids that encodes each distinct word once.

    Exact for tokenizers that ignore case and never join text across a space or from a letter or digit to a
    punctuation mark behind it; the constructor tries this on a few words and refuses others.
    """

    def __init__(self, definition: str):
        super().__init__()
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._plain = False
        self._plain = all(self._model_ids(w) == self[w.encode()] for w in ("abcdefghijklm", "nopqrstuvwxyz", "\u00e0\u00e9\u00f1\u00f6\u00df"))
        sample = ("It's one, (two) three... FOUR?! five-six \u00c9t\u00e9. \u201chello\u201d, \u00abno\u00bb. so\u2026? 5\u20ac. 7%! "
                  "\u0928\u092e\u0938\u094d\u0924\u0947! \u0130.")
        if self.encode(sample) != self._ids(self._tokenizer.encode(sample, add_special_tokens=False).ids):
            raise ValueError("this tokenizer's tokens depend on case or span words; encode whole texts instead")

    @staticmethod
    def _ids(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def _model_ids(self, word: str) -> bytes:
        """Ids of a lower-case word without the steps ahead of the model, which only spell out its bytes."""
        return self._ids([x.id for x in self._model.tokenize(word.encode().decode("latin-1").translate(_BYTE_LETTERS))])

    def __missing__(self, word: bytes) -> bytes:
        stem = word if b"<|" in word else word.rstrip(_PUNCTUATION)
        text = word.decode()
        # Behind other characters, such as a closing quote or a combining mark, punctuation belongs to one run with them.
        if stem != word and (last := stem.decode()[-1:]).isalnum() and last < _COMPOSED_END:
            ids = self[stem] + self[word[len(stem):]]
        elif self._plain and text.isalpha() and max(text) < _COMPOSED_END:
            ids = self._model_ids(text.lower())
        else:
            ids = self._ids(self._tokenizer.encode(text, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if len(self) > _CACHED_WORDS:
            self.clear()
        data = (text or "").encode().replace(b"\n", b" ")
        # Special tokens keep their case, and so do letters before U+0300 to U+033F, as some compose in lower case only.
        words = (data if b"<|" in data or b"\xcc" in data else data.lower()).split(b" ")
        return b"".join(map(self.__getitem__, words))


def token_pieces(documents: DataFrame, tokenizer_file: str, max_tokens: int = SEQUENCE_TOKENS,
                 separator_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Tokenise ``documents`` (doc_id, text) and cut those longer than ``max_tokens``.

    Every document ends with ``separator_id``; a null or empty text is that one token. Returns doc_id,
    piece, start (tokens of the document before the piece), length, ids_crc32 and, with ``keep_ids``, the
    token ids themselves. Repeated rows are tokenised and kept like any others; a null doc_id is kept.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    end, width = struct.pack("<I", separator_id), 4 * max_tokens

    def cut(batches):
        tokenizer = WordTokenizer(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                rows = [(doc_id, i, ids[at:at + width])
                        for doc_id, ids in zip(part["doc_id"].to_pylist(), map(tokenizer.encode, part["text"].to_pylist()))
                        for ids in [ids + end] for i, at in enumerate(range(0, len(ids), width))]
                columns = {"doc_id": pa.array([r[0] for r in rows], part.schema.field("doc_id").type),
                           "piece": pa.array([r[1] for r in rows], pa.int32()),
                           "start": pa.array([r[1] * max_tokens for r in rows], pa.int64()),
                           "length": pa.array([len(r[2]) // 4 for r in rows], pa.int64()),
                           "ids_crc32": pa.array([zlib.crc32(r[2]) for r in rows], pa.int64())}
                if keep_ids:
                    columns["ids"] = pa.array([np.frombuffer(r[2], "<u4").astype(np.int32) for r in rows],
                                              pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def fullest_combination(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill ``capacity`` best, longest lengths first among equals.

    Bit i of the set ``reached`` says that some pieces add up to i. Lengths with many pieces enter in
    groups of 1, 2, 4, ... pieces, which covers every number of them.
    """
    reached, steps, full = 1, [], 1 << capacity
    room = (full << 1) - 1
    for length in sorted(counts, reverse=True):
        left, group = min(counts[length], capacity // length), 1
        while left and not reached & full:
            take = min(group, left)
            steps.append((length, take, reached))
            reached |= (reached << (length * take)) & room
            left, group = left - take, group * 2
        if reached & full:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def packing_plan(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths with the number of sequences that use each.

    A combination is used until some length in it has fewer pieces left than it needs, so there are at
    most capacity * (1 + ln(capacity)) combinations, however many pieces there are.
    """
    left, plan = {k: v for k, v in histogram.items() if v}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest_combination({k: v for k, v in left.items() if v}, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[k] // n for k, n in chosen.items())
        plan.append((chosen, times))
        for k, n in chosen.items():
            left[k] -= n * times
            if not left[k]:
                del left[k]
    return plan


def _slots(plan: list[tuple[dict[int, int], int]]) -> dict[int, np.ndarray]:
    """Per length, rows (first rank, first sequence, pieces per sequence, first offset) by rank."""
    used: dict[int, int] = {}
    rows: dict[int, list] = {}
    sequence = 0
    for chosen, times in plan:
        offset = 0
        for length in sorted(chosen, reverse=True):
            rows.setdefault(length, []).append((used.get(length, 0), sequence, chosen[length], offset))
            used[length] = used.get(length, 0) + chosen[length] * times
            offset += chosen[length] * length
        sequence += times
    return {k: np.array(v, dtype=np.int64) for k, v in rows.items()}


def pack(pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece (doc_id, piece, length, ...) a sequence_id and its offset there, gapless from 0.

    ``pieces`` must be stored (read back from files), as it is read twice. Repeated rows are packed as
    separate pieces; lengths must be between 1 and ``max_tokens``. An empty table gives an empty result.
    Pieces are ranked per length inside hashed buckets, so no length, however frequent, is sorted in one task.
    """
    spark = pieces.sparkSession
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = spark.sparkContext.broadcast(_slots(packing_plan(histogram, max_tokens)))
    buckets = 1 + sum(histogram.values()) // _PIECES_PER_BUCKET
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    earlier = (dealt.groupBy("length", "bucket").count()
               .withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("bucket")) - F.col("count"))
               .drop("count"))
    inside = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")) - 1
    ranked = (dealt.withColumn("inside", inside).join(earlier, ["length", "bucket"])
              .withColumn("rank", F.col("before") + F.col("inside"))
              .select(*pieces.columns, "rank"))

    def place(batches):
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            sequence, offset = np.empty_like(rank), np.empty_like(rank)
            for one in np.unique(length):
                own, table = length == one, slots.value[int(one)]
                first, base, per, start = table[np.searchsorted(table[:, 0], rank[own], side="right") - 1].T
                sequence[own] = base + (rank[own] - first) // per
                offset[own] = start + (rank[own] - first) % per * one
            kept = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence), pa.array(offset)],
                                             names=[*kept.schema.names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer_file: str, max_tokens: int = SEQUENCE_TOKENS,
                   keep_ids: bool = False) -> DataFrame:
    """Tokenise ``documents`` and pack them; see ``token_pieces`` and ``pack`` for the columns."""
    spark, path = documents.sparkSession, scratch_path(documents.sparkSession, "token-pieces")
    with small_batches(documents.sparkSession):
        token_pieces(documents, tokenizer_file, max_tokens, keep_ids=keep_ids).write.parquet(path)
    return pack(spark.read.parquet(path), max_tokens)
