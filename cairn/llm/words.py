"""Vectorised word hashing over Arrow text columns, shared by the jobs that compare texts by words.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed and carriage
return, with A-Z lower-cased. A whole batch is hashed at once with NumPy, so no Python object is made
per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SPACES = b" \t\n\r\x0b\x0c"
_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_BASE = 0x9E3779B97F4A7C15 | 1
_SHIFT = np.uint64(33)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> _SHIFT)) * _M1
    h = (h ^ (h >> _SHIFT)) * _M2
    return h ^ (h >> _SHIFT)


def _letter_codes(gaps: bytes) -> np.ndarray:
    """A hash per byte, the same for both cases of A-Z and 0 for bytes between words."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    codes[list(gaps)] = 0
    return codes


_CODES = {True: _letter_codes(_SPACES),
          False: _letter_codes(bytes(c for c in range(128) if not chr(c).isalnum()))}
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64 and their inverses, grown on demand."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, 1 << 20)
        inverse = pow(_BASE, -1, 1 << 64)
        _powers[:] = [np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, b, dtype=np.uint64)]))
                      for b in (_BASE, inverse)]
    return _powers[0], _powers[1]


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column laid end to end, and the n + 1 offsets of its rows; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(at):
        return np.empty(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def _unspaced(data: np.ndarray) -> np.ndarray:
    """Where characters of scripts that put no spaces between words begin: Chinese, Japanese, Thai, Lao, Burmese, Khmer.

    They take three bytes each; U+3000 to U+9FFF are all those that begin with E3 to E9.
    """
    east = np.flatnonzero((data - np.uint8(0xE3)) < 7)
    south = np.flatnonzero((data & 0xFE) == 0xE0)
    first, second = data[south], data[np.minimum(south + 1, len(data) - 1)]
    thai = (first == 0xE0) & (second >= 0xB8) & (second <= 0xBB)
    burmese = (first == 0xE1) & ((second >= 0x80) & (second <= 0x82) | (second == 0x9E) | (second == 0x9F))
    return np.concatenate([east, south[thai | burmese]])


def _word_starts(data: np.ndarray, at: np.ndarray, codes: np.ndarray, split_unspaced: bool = False) -> np.ndarray:
    """Where words begin; no word goes on into the next row."""
    inside = codes[data] != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = at[:-1][at[:-1] < at[1:]]
    begins[firsts] = inside[firsts]
    if split_unspaced and len(single := _unspaced(data)):
        begins[single] = True
        behind = single[single + 3 < len(data)] + 3
        begins[behind] |= inside[behind]
    return np.flatnonzero(begins)


def word_hashes(column: pa.Array, punctuation: bool = True, split_unspaced: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a text column in order, and the n + 1 word offsets of its rows.

    Without ``punctuation``, every ASCII character but letters and digits also ends a word. With
    ``split_unspaced``, characters of scripts without spaces between words are words of their own.
    """
    (data, at), codes = utf8_column(column), _CODES[punctuation]
    starts = _word_starts(data, at, codes, split_unspaced) if len(data) else data
    if not len(starts):
        return np.empty(0, dtype=np.uint64), np.zeros(len(at), dtype=np.int64)
    powers, inverses = _power_tables(len(data))
    terms = codes[data]
    terms *= powers[:len(data)]
    return mix(np.add.reduceat(terms, starts) * inverses[starts]), np.searchsorted(starts, at)


def _shape_flags() -> np.ndarray:
    flags = np.full(256, 16, dtype=np.uint8)
    flags[[c for c in range(128) if chr(c).islower()]] = 1
    flags[[c for c in range(128) if chr(c).isupper()]] = 2
    flags[[c for c in range(128) if chr(c).isdigit()]] = 4
    flags[list(b".,;:!?'\"()-")] = 8
    flags[128:] = 32
    flags[list(_SPACES)] = 0
    return flags


_SHAPES = _shape_flags()
SHAPES = 128


def word_shapes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per word, which kinds of characters it has and whether it repeats the word before, as a number
    below ``SHAPES``; and the n + 1 word offsets of the rows.

    The kinds are lower and upper case, digits, sentence punctuation, other ASCII and non-ASCII.
    """
    words, at = word_hashes(column)
    if not len(words):
        return np.empty(0, dtype=np.int64), at
    data, rows = utf8_column(column)
    shapes = np.bitwise_or.reduceat(_SHAPES[data], _word_starts(data, rows, _CODES[True])).astype(np.int64)
    shapes[1:] |= (words[1:] == words[:-1]).astype(np.int64) << 6
    return shapes, at


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Per row, the sorted distinct hashes of its ``width``-word shingles.

    A row with fewer words has its whole word sequence as the only shingle; one without words has none.
    """
    words, at = word_hashes(column)
    rolled = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for i in range(width):
        rolled = mix(rolled + words[i:len(words) - width + 1 + i] + np.uint64(i + 1)) if len(rolled) else rolled
    sets = []
    for first, last in zip(at[:-1].tolist(), at[1:].tolist()):
        if last - first >= width:
            own = np.sort(rolled[first:last - width + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif last > first:
            one = np.uint64(last - first)
            for word in words[first:last]:
                one = mix(np.array([one ^ word], dtype=np.uint64))[0]
            sets.append(np.array([one], dtype=np.uint64))
        else:
            sets.append(np.empty(0, dtype=np.uint64))
    return sets


def list_column(parts: list[np.ndarray], dtype: pa.DataType) -> pa.Array:
    """An Arrow list column with one NumPy array per row."""
    offsets = np.zeros(len(parts) + 1, dtype=np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    flat = np.concatenate(parts) if parts else np.empty(0, dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64) if flat.dtype == np.uint64 else flat, type=dtype))
