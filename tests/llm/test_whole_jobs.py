"""Corpus jobs as a whole: against plain versions over random rows, over empty tables, and stage by stage."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from cairn.llm import archives, lines, personal, queries

TABLES = ["documents", "pages", "embeddings", "benchmark", "labels"]


@pytest.fixture(scope="module")
def empty_dir(spark, data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").where("false").write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", [
    queries.benchmark_leaks, queries.quality_sample, queries.page_languages, queries.packed_sequences, queries.archived_pages,
    queries.personal_data, queries.overlapping_documents, queries.documents_without_shared_lines, queries.near_embeddings,
    queries.page_texts, queries.packed_windows, queries.infilling_documents, queries.clustered_embeddings])
def test_empty_tables_give_empty_results(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def plain_spans(text):
    """Identifiers by format, matched one by one."""
    digits = lambda s: re.sub("[^0-9]", "", s)

    def luhn(number):
        return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(number))) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) < 256 for x in s.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)}
    found = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, (shape, holds)) in enumerate(kinds.items())
             for m in re.finditer(shape, text) if holds(m.group())]
    return ",".join(span for *_, span in sorted(found))


def test_formats_equal_matching_one_by_one(spark):
    random.seed(11)
    # made-up identifiers between random characters
    parts = ["4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (202) 555-0100", "10.0.0.1", "256.1.1.1", "a.b@c-d.example", "@", "é", "𝄞", "\n", "x", "+", ".", "-", " ", "7"]
    rows = [(i, "".join(random.choices(parts, k=random.randint(0, 30)))) for i in range(400)]
    found = personal.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r.base for r in found.select("doc_id", personal.span_text(found["base"]).alias("base")).collect()}
    assert got == {i: plain_spans(text) for i, text in rows}


def test_shared_lines_equal_counting_them_all(spark):
    random.seed(12)
    choices = [" One", "one\t", "two", "", "  ", "three", "É", "é", "four\r"] + [f"own {i}" for i in range(300)]
    rows = [(i, "\n".join(random.choices(choices, weights=[30] * 9 + [1] * 300, k=random.randint(1, 12)))) for i in range(80)]
    key = lambda line: re.sub("[A-Z]", lambda m: m.group().lower(), line.strip(" \t\n\r\x0b\x0c"))
    held = Counter(k for _, text in rows for k in {key(line) for line in text.split("\n")})
    expected = {}
    for i, text in rows:
        kept = [line for line in text.split("\n") if not key(line) or held[key(line)] < 25]
        expected[i] = ("\n".join(kept), text.count("\n") + 1, text.count("\n") + 1 - len(kept))
    got = lines.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_documents=25)
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got.collect()} == expected
    assert any(dropped for *_, dropped in expected.values())


def test_archives_equal_comparing_all_payloads(spark, tmp_path):
    random.seed(13)
    pages = [(i, f"https://example.org/{i}", random.choice([None, "", "same", "é" * 9, f"page {i}"])) for i in range(120)]
    same = defaultdict(list)
    for i, _, html in pages:
        same[html or ""].append(i)
    packages = archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "zips"), package_bytes=2000)
    got = {r.page_id: r for r in archives.read_archives(packages, str(tmp_path / "zips")).collect()}
    assert packages.count() > 1 and len(got) == 120
    for i, url, html in pages:
        payload, first = (html or "").encode(), max(same[html or ""])
        assert (got[i].url, got[i].payload_bytes, got[i].refers_to) == (url, len(payload), None if i == first else first)
        assert got[i].record_type == ("response" if i == first else "revisit")
        assert archives.base64.b32decode(got[i].payload_digest) == hashlib.sha1(payload).digest()
        assert got[i].payload == (payload if i == first else None)
