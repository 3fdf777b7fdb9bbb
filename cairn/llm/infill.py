"""Rearrange documents so that a model learns to fill in their middle.

A document is cut at two random places and written as prefix, suffix, middle (or suffix, prefix, middle), each
part behind a marker. Cuts are looked up and texts sliced in their UTF-8 bytes; code points are counted with
an index that holds multibyte characters only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"


class CharacterIndex:
    """Converts places in a text between code points and UTF-8 bytes.

    It records where multibyte characters are and how many bytes they have beyond one. The place behind any
    stretch of ASCII then follows by adding the excess of the characters before it.
    """

    def __init__(self, data: np.ndarray):
        self._bytes = np.flatnonzero(data >= 0xC0)
        first = data[self._bytes]
        excess = 1 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)
        self._excess = np.concatenate([[0], np.cumsum(excess)])
        self._characters = self._bytes - self._excess[:-1]

    def to_characters(self, at: int) -> int:
        """Code points in front of byte ``at``, which starts a character or is the end."""
        return int(at - self._excess[np.searchsorted(self._bytes, at)])

    def to_bytes(self, at: int) -> int:
        """Bytes in front of code point ``at``."""
        return int(at + self._excess[np.searchsorted(self._characters, at)])


def _unit_starts(data: np.ndarray) -> np.ndarray:
    """Whether a byte starts a unit: a run of ASCII letters, or any other character."""
    letter = ((data | 0x20) - np.uint8(0x61)) < 26
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return starts


def rearrange(data: bytes, draws: tuple[int, int, int, int], plain_percent: int, suffix_first_percent: int,
              whole_words: bool) -> tuple[int, str, int | None, int | None, bytes]:
    """Units, form, code points of prefix and middle, and the rearranged text of one document."""
    text = np.frombuffer(data, np.uint8)
    index = CharacterIndex(text)
    starts = np.flatnonzero(_unit_starts(text)) if whole_words else None
    n = len(starts) if whole_words else index.to_characters(len(data))
    if not data or draws[2] % 100 >= 100 - plain_percent or any(m in data for m in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, data
    units = sorted(d % (n + 1) for d in draws[:2])
    if whole_words:
        first, second = (len(data) if u == n else int(starts[u]) for u in units)
        before, upto = index.to_characters(first), index.to_characters(second)
    else:
        before, upto = units
        first, second = map(index.to_bytes, units)
    prefix, middle, suffix = data[:first], data[first:second], data[second:]
    if draws[3] % 100 < suffix_first_percent:
        return n, "spm", before, upto - before, b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return n, "psm", before, upto - before, b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def fill_in_middle(documents: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20,
                   whole_words: bool = True) -> DataFrame:
    """Rearrange every document of ``documents`` (doc_id, text).

    Returns doc_id, n (units that can be cut between), form, prefix_chars, middle_chars (code points) and
    output. Units are runs of ASCII letters and single other characters, or all single characters without
    ``whole_words``. All draws come from a hash of ``seed`` and doc_id, so a repeated run gives the same
    result, and rows with equal doc_id get equal draws; a null doc_id counts as empty there. Form is ``plain``, with the text
    unchanged and null sizes, for ``plain_percent`` of the documents, for null and empty texts and for texts
    that contain a marker. Texts of any length are read whole; other columns are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]

    def rewrite(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                some = batch.slice(first, 256)
                texts = some["text"].cast(pa.binary()).to_pylist()
                rows = [rearrange(text or b"", draw, plain_percent, suffix_first_percent, whole_words)
                        for text, draw in zip(texts, zip(*(some[f"draw{i}"].to_pylist() for i in range(4))))]
                kinds = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.string()}
                yield pa.RecordBatch.from_pydict({"doc_id": some["doc_id"]} | {
                    name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(kinds.items())})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", *draws).mapInArrow(
        rewrite, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``output``.

    A rearranged text has each marker once, as texts that contain one stay plain.
    """
    parts = F.split(output, "<[PSM]>")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
