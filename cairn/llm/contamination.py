"""Find benchmark items inside training documents with a BM25 index of the items.

Documents are cut into overlapping passages and each passage is a query. Terms are three-word sequences, so
most passages share none with any item and cost nothing; in scripts without spaces every character counts as a word.
For the others, block-max WAND walks the posting
lists and skips items whose best possible score stays below the threshold. Items found are then verified:
both the question and the answer must occur in the passage.
"""

from __future__ import annotations

import pickle
import re

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.words import mix, word_hashes
from cairn.session import scratch_path, small_batches

_WIDTH = 3
# One changed word touches up to _WIDTH sequences, which is at most half of this many.
_LEAST = 2 * _WIDTH
_BLOCK = 64
_K1, _B = 1.2, 0.75
_SIEVE_BITS = 1 << 20
_ROWS = 512
_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(texts, punctuation=False, split_unspaced=True)


def _terms(words: np.ndarray, width: int = _WIDTH) -> np.ndarray:
    """Hashes of the ``width`` words from each word on."""
    if len(words) < width:
        return np.empty(0, dtype=np.uint64)
    terms = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        terms = mix(terms + words[i:len(words) - width + 1 + i] + np.uint64(i + 1))
    return terms


class _Cursor:
    """A position in one posting list, with the best impact of the list and of each of its blocks."""

    __slots__ = ("items", "impacts", "best", "blocks", "at", "item")

    def __init__(self, items, impacts, best, blocks):
        self.items, self.impacts, self.best, self.blocks = items, impacts, best, blocks
        self.at, self.item = 0, items[0]

    def advance(self, item: int) -> None:
        while self.at < len(self.items) and self.items[self.at] < item:
            behind = (self.at // _BLOCK + 1) * _BLOCK
            self.at = behind if behind < len(self.items) and self.items[behind] <= item else self.at + 1
        self.item = self.items[self.at] if self.at < len(self.items) else None

    def block(self, item: int) -> tuple[float, int]:
        """Best impact of the block that would hold ``item``, and the last item of that block."""
        at = self.at // _BLOCK
        while (at + 1) * _BLOCK < len(self.items) and self.items[(at + 1) * _BLOCK - 1] < item:
            at += 1
        return self.blocks[at], self.items[min((at + 1) * _BLOCK, len(self.items)) - 1]


class ItemIndex:
    """Inverted index of benchmark items whose BM25 scores are shares of each item's score for itself."""

    def __init__(self, items: list[tuple[object, str, str]]):
        self.ids = [item_id for item_id, _, _ in items]
        texts = [f"{question} {answer}" for _, question, answer in items]
        words, at = _words(pa.array(texts, pa.string()))
        terms, pairs = _terms(words), _terms(words, 2)
        answers = np.diff(_words(pa.array([answer for *_, answer in items], pa.string()))[1])
        # Two words have no term, so such items are looked up whole; two single characters would be found anywhere.
        self.pairs: dict[int, list[int]] = {}
        for i in np.flatnonzero(np.diff(at) == 2).tolist():
            if len(re.findall(r"\w\w+", texts[i])) == 2:
                self.pairs.setdefault(int(pairs[at[i]]), []).append(i)
        self.pair_terms = np.array(list(self.pairs), dtype=np.uint64)
        self.longest = int(np.diff(at).max(initial=0))
        self.parts: list[tuple[set[int], set[int]]] = []
        counts: list[dict[int, int]] = []
        for i, (first, last) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
            own = terms[first:max(first, last - _WIDTH + 1)].tolist()
            closing = max(_LEAST, int(answers[i]))
            if len(own) - closing < _LEAST:
                closing = len(own)
            self.parts.append((set(own[:len(own) - closing]), set(own[len(own) - closing:])))
            counts.append({t: own.count(t) for t in own})
        found = [t for own in counts for t in own]
        spread = dict(zip(*(x.tolist() for x in np.unique(np.array(found, dtype=np.uint64), return_counts=True))))
        mean = np.mean([sum(c.values()) for c in counts]) if counts else 1.0
        postings: dict[int, list[tuple[int, float]]] = {}
        for i, own in enumerate(counts):
            norm = _K1 * (1 - _B + _B * sum(own.values()) / mean)
            weights = {t: np.log(1 + (len(counts) - spread[t] + 0.5) / (spread[t] + 0.5)) * n * (_K1 + 1) / (n + norm)
                       for t, n in own.items()}
            total = sum(weights.values())
            for t, w in weights.items():
                postings.setdefault(t, []).append((i, float(w / total)))
        self.postings = {}
        for t, entries in postings.items():
            numbers, impacts = [e[0] for e in entries], [e[1] for e in entries]
            blocks = [max(impacts[k:k + _BLOCK]) for k in range(0, len(impacts), _BLOCK)]
            self.postings[t] = (numbers, impacts, max(blocks), blocks)
        self.terms = np.sort(np.array(list(self.postings), dtype=np.uint64))
        self.sieve = np.zeros(_SIEVE_BITS, dtype=bool)
        self.sieve[(self.terms & np.uint64(_SIEVE_BITS - 1)).astype(np.int64)] = True

    def known(self, terms: np.ndarray) -> np.ndarray:
        """Positions of the terms that some item has."""
        maybe = np.flatnonzero(self.sieve[(terms & np.uint64(_SIEVE_BITS - 1)).astype(np.int64)])
        if not len(self.terms):
            return maybe[:0]
        near = np.minimum(np.searchsorted(self.terms, terms[maybe]), len(self.terms) - 1)
        return maybe[self.terms[near] == terms[maybe]]

    def search(self, terms: set[int], threshold: float) -> list[tuple[int, float]]:
        """All items that score at least ``threshold`` for ``terms``, by block-max WAND."""
        cursors, found = [_Cursor(*self.postings[t]) for t in terms], []
        while cursors:
            cursors.sort(key=lambda c: c.item)
            bound, pivot = 0.0, None
            for i, cursor in enumerate(cursors):
                bound += cursor.best
                if bound >= threshold:
                    pivot = cursor.item
                    break
            if pivot is None:
                break
            while i + 1 < len(cursors) and cursors[i + 1].item == pivot:
                i += 1
            ahead = cursors[:i + 1]
            blocks = [c.block(pivot) for c in ahead]
            if sum(best for best, _ in blocks) < threshold:
                target = min(last for _, last in blocks) + 1
                if i + 1 < len(cursors):
                    target = min(target, cursors[i + 1].item)
                target = max(target, pivot + 1)
            elif ahead[0].item == pivot:
                score = sum(c.impacts[c.at] for c in ahead)
                if score >= threshold:
                    found.append((pivot, score))
                target = pivot + 1
            else:
                target = pivot
            for cursor in ahead:
                cursor.advance(target)
            cursors = [c for c in cursors if c.item is not None]
        return found

    def leaks(self, column: pa.Array, threshold: float, overlap: float) -> list[tuple[int, int, float, float, float]]:
        """Per row and item found in it: row, item, score, and the shares of question and answer that occur."""
        words, at = _words(column)
        terms = _terms(words)
        hits = self.known(terms)
        rows = np.searchsorted(at, hits, side="right") - 1
        inside = hits + _WIDTH <= at[rows + 1]
        hits, rows = hits[inside], rows[inside]
        stride, results = max(1, self.longest), []
        cuts = np.flatnonzero(np.diff(rows)) + 1
        for own, row in zip(np.split(hits, cuts), rows[np.concatenate([[0], cuts])].tolist() if len(rows) else []):
            place = (own - at[row]) // stride
            values, best = terms[own], {}
            for passage in np.unique(place).tolist():  # two strides long, so each item lies within one passage
                query = set(values[(place == passage) | (place == passage + 1)].tolist())
                for item, score in self.search(query, threshold):
                    question, answer = (len(part & query) / len(part) if part else 1.0 for part in self.parts[item])
                    if min(question, answer) >= overlap and score > best.get(item, (0.0,))[0]:
                        best[item] = (score, question, answer)
            results += [(row, item, *facts) for item, facts in sorted(best.items())]
        if self.pairs:
            terms = _terms(words, 2)
            hits = np.flatnonzero(np.isin(terms, self.pair_terms))
            rows = np.searchsorted(at, hits, side="right") - 1
            inside = hits + 2 <= at[rows + 1]
            whole = {(row, item) for hit, row in zip(hits[inside], rows[inside].tolist()) for item in self.pairs[int(terms[hit])]}
            results += [(*found, 1.0, 1.0, 1.0) for found in sorted(whole)]
        return results


def _indexes(items: DataFrame, items_per_index: int) -> list:
    """Broadcast (pickled) indexes of at most ``items_per_index`` items each, one item set at a time."""
    known = items.select("item_id", F.coalesce("question", F.lit("")), F.coalesce("answer", F.lit("")))
    context, rows, indexes = items.sparkSession.sparkContext, [], []
    for row in known.toLocalIterator():
        rows.append(tuple(row))
        if len(rows) == items_per_index:
            indexes.append(context.broadcast(cloudpickle.dumps(ItemIndex(rows))))
            rows = []
    return indexes + ([context.broadcast(cloudpickle.dumps(ItemIndex(rows)))] if rows else [])


def find_leaks(documents: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.5,
               items_per_index: int = 100_000) -> DataFrame:
    """Every benchmark item (item_id, question, answer) that occurs in a row of ``documents`` (doc_id, text).

    An item is found where a passage reaches ``threshold`` of the item's BM25 score for itself and holds at
    least the share ``overlap`` of the three-word sequences of its question and of its answer. An answer of fewer
    than six sequences is extended by the end of the question, and a question with fewer left counts as part of
    the answer, so that no single changed word hides an item that is otherwise whole. Returns
    doc_id, item_id, score, question_overlap and answer_overlap, once per row and item. Larger sets of items
    are searched in several indexes. An item of two words is found where both stand together; null and empty texts and
    items of a single word match nothing. Repeated documents and items are reported each.
    """
    indexes = _indexes(items, items_per_index)
    doc_kind, item_kind = documents.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()

    def find(batches):
        loaded = [pickle.loads(shared.value) for shared in indexes]
        for batch in batches:
            for part in (batch.slice(first, _ROWS) for first in range(0, batch.num_rows, _ROWS)):
                for index in loaded:
                    found = index.leaks(part["text"], threshold, overlap)
                    columns = list(zip(*found)) or [()] * 5
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": part["doc_id"].take(pa.array(columns[0], pa.int64())),
                        "item_id": pa.array([index.ids[i] for i in columns[1]], _ARROW[item_kind]),
                        **{name: pa.array(values, pa.float64())
                           for name, values in zip(("score", "question_overlap", "answer_overlap"), columns[2:])}})

    return documents.select("doc_id", "text").mapInArrow(
        find, f"doc_id {doc_kind}, item_id {item_kind}, score double, question_overlap double, answer_overlap double")


def drop_contaminated(documents: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.5,
                      items_per_index: int = 100_000) -> DataFrame:
    """The rows of ``documents`` in which ``find_leaks`` finds no item, with all their columns.

    They are stored once, so that the texts pass through Python in small batches whatever the session's settings.
    """
    spark, path = documents.sparkSession, scratch_path(documents.sparkSession, "clean-documents")
    indexes = _indexes(items, items_per_index)

    def keep(batches):
        loaded = [pickle.loads(shared.value) for shared in indexes]
        for batch in batches:
            for part in (batch.slice(first, _ROWS) for first in range(0, batch.num_rows, _ROWS)):
                clean = np.ones(part.num_rows, dtype=bool)
                for index in loaded:
                    clean[[row for row, *_ in index.leaks(part["text"], threshold, overlap)]] = False
                yield part.filter(pa.array(clean))

    with small_batches(spark):
        documents.mapInArrow(keep, documents.schema).write.parquet(path)
    return spark.read.parquet(path)


def question_and_answer(texts: DataFrame) -> DataFrame:
    """Items from plain benchmark texts (item_id, text): the last sentence is the answer, the rest the question."""
    split = texts.select("item_id", "text", F.regexp_extract("text", r"(?s)([^.!?]*[.!?\s]*)$", 1).alias("answer"))
    return split.select("item_id", F.expr("left(text, length(text) - length(answer))").alias("question"), "answer")
