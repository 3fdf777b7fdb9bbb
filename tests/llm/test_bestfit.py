"""Packing into windows: token ids, the plan, and whole documents put together again."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cairn.llm import bestfit

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["", None, " ", "a", "It's  two\n\nlines \t here ", "漢字かな " * 400, "नमस्ते! é́ \x85x y ½ Ⅷ", "x" * 5000, "<|endoftext|> in a text",
         "one two three " * 1500, "\U0001f600" * 50, "same text", "same text", " " * 1_500_000 + "x"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def expected(library, text):
    return [*library.encode(text or "", add_special_tokens=False).ids, 0]


def test_tokens_equal_the_library(library):
    with open(FILE, encoding="utf-8") as f:
        tokenizer = bestfit.ByteTokenizer(f.read())
    assert tokenizer._fast
    letters = random.Random(5)
    made = ["".join(letters.choices("ab E'stll19 \n\t.,!-_é漢́  ", k=40)) for _ in range(3000)]
    for text in TEXTS + made:
        assert [*tokenizer.encode(text).tolist(), 0] == expected(library, text)


def test_other_tokenizers_are_left_to_the_library():
    with open(os.path.join(os.path.dirname(FILE), "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    tokenizer = bestfit.ByteTokenizer(definition)
    assert tokenizer._fast is None
    assert tokenizer.encode("Hello there").tolist() == Tokenizer.from_str(definition).encode("Hello there", add_special_tokens=False).ids


def one_by_one(lengths, window):
    """Room left in each window after placing piece by piece, longest first, where it fits best."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [room for room in rooms if room >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else window) - length)
    return sorted(rooms)


@pytest.mark.parametrize("window", [1, 7, 64, 100])
def test_plan_equals_placing_piece_by_piece(window):
    dice = random.Random(window)
    for _ in range(60):
        histogram = {dice.randint(1, window): dice.choice([1, 2, 5, 40]) for _ in range(dice.randint(1, 12))}
        plan, used, seen = bestfit.best_fit_plan(histogram, window), defaultdict(list), Counter()
        for i, (length, placed, first, each, offset) in enumerate(plan.tolist()):
            after = [r[1] for r in plan.tolist()[i + 1:] if r[0] == length]
            for piece in range(placed, after[0] if after else histogram[length]):
                sequence, turn = divmod(piece - placed, each)
                used[first + sequence].append((offset + turn * length, length))
                seen[length] += 1
        assert seen == histogram and sorted(used) == list(range(len(used)))
        rooms = []
        for pieces in used.values():
            end = 0
            for offset, length in sorted(pieces):
                assert offset == end
                end += length
            rooms.append(window - end)
        assert sorted(rooms) == one_by_one([n for n, k in histogram.items() for _ in range(k)], window)


def test_plan_stays_small_for_billions_of_pieces():
    dice = random.Random(1)
    plan = bestfit.best_fit_plan({n: dice.randint(1, 10**9) for n in range(1, 1025)}, 1024)
    assert len(plan) < 60_000


def test_documents_are_packed_whole(spark, library):
    rows = [(i, text, i, "x") for i, text in enumerate(TEXTS)] + [(11, "same text", 0, "y"), (None, "no id", 0, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length int, sequence_id string").repartition(5)
    packed = bestfit.pack_documents(documents, FILE, keep_ids=True).collect()
    by_window, texts = defaultdict(list), defaultdict(list)
    for r in packed:
        assert len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        by_window[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append((r.start, r.ids, r.doc_tokens))
    for pieces in by_window.values():
        pieces.sort()
        assert [offset for offset, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 1024
    wanted = {i: expected(library, text) for i, text in enumerate(TEXTS)} | {None: expected(library, "no id")}
    wanted[11] = wanted[11] * 2
    for doc_id, pieces in texts.items():
        together = [i for _, ids, _ in sorted(pieces, key=lambda p: p[0]) for i in ids]
        assert together == wanted[doc_id]
        assert doc_id == 11 or {p[2] for p in pieces} == {len(together)}
    assert texts.keys() == wanted.keys()
    assert len(by_window) == len(one_by_one([r.length for r in packed], 1024))
    assert bestfit.pack_documents(documents.where("false"), FILE).count() == 0
