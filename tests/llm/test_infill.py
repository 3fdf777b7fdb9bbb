"""Rearranged documents against a version that works on characters alone."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.llm import infill

TEXTS = ["", None, "a", "é", "two words", "naïve café, 漢字 and \U0001f600 mixed\nlines ", "ends with <S", "<P", "a<M>b", "S> P> <", "漢字" * 300,
         "\x00\r\n\t", "é combining", "word " * 40_000 + "\U0001f600 end"] + [f"text {i} – with a dash" for i in range(150)]


def by_characters(doc_id, text, whole_words):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text) if whole_words else list(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("whole_words", [True, False])
def test_equals_a_version_on_characters(spark, whole_words):
    rows = [(i, text, 1, "draw") for i, text in enumerate(TEXTS)] + [(3, "again", 2, ""), (None, "no id", 0, None)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, n int, draw0 string")
    made = infill.fill_in_middle(documents, whole_words=whole_words)
    got = made.withColumn("again", infill.restored(F.col("output"), F.col("form"))).collect()
    key = lambda r: (str(r[0]), r[-1])
    assert sorted((tuple(r) for r in got), key=key) == sorted(
        ((i, *by_characters(i, text, whole_words), text or "") for i, text, *_ in rows), key=key)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(documents.where("false")).count() == 0


def test_index_converts_both_ways():
    text = "aé漢\U0001f600z" * 7 + "plain end"
    index = infill.CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    for characters in range(len(text) + 1):
        at = len(text[:characters].encode())
        assert (index.to_bytes(characters), index.to_characters(at)) == (at, characters)
