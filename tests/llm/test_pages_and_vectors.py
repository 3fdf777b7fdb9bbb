"""Archives, languages, embeddings and the whole corpus pipeline."""

import io
import os
import zipfile

import numpy as np
import pytest
from cairn.llm import archives, components, language, vectors


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a.example/x y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b.example", None), (4, "http://b.example", "one"), (4, "http://b.example", "one")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = f"file://{tmp_path}/packages"
    packages = archives.write_archives(pages, folder, package_bytes=500)
    got = {(r.page_id, r.record_type, r.refers_to, r.payload_bytes, bytes(r.payload) if r.payload else None) for r in archives.read_archives(packages, folder).collect()}
    assert got == {(1, "revisit", 2, 9, None), (2, "response", None, 9, "<p>é</p>".encode()),
                   (3, "response", None, 0, None), (4, "response", None, 3, b"one")}


def test_zip64_directories_are_read():
    sink = io.BytesIO()
    with zipfile.ZipFile(sink, "w") as package:
        with package.open("big", "w", force_zip64=True) as member:
            member.write(b"hello")
        for i in range(65_600):  # more members than the plain directory can count
            package.writestr(f"m{i}", b"")
    members = archives.zip_members(sink, sink.tell())
    assert len(members) == 65_601
    sink.seek(archives.member_start(sink, members[0]))
    assert sink.read(members[0].size) == b"hello"


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 50), (100, 60), (70, 70)]
    table = spark.createDataFrame(edges, "a long, b long").repartition(7)
    got = {r.node: r.label for r in components.connected_components(table).collect()}
    assert got == {i: 1 for i in range(2, 41)} | {100: 50, 60: 50}
    assert components.connected_components(table.where("false")).count() == 0


def test_near_vectors_against_brute_force(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(40, 16))
    rows = np.concatenate([np.repeat(centres, 12, axis=0) + 0.1 * random.normal(size=(480, 16)), np.repeat(centres[:1], 20, axis=0)])
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [1.0, 2.0]]
    table = spark.createDataFrame([(i, [float(x) for x in row]) for i, row in enumerate(rows)]
                                  + [(900 + i, row) for i, row in enumerate(odd)], "vec_id long, embedding array<float>")
    unit = rows.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = {r.vec_id: r for r in vectors.near_vectors(table).collect()}
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum()
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(900, 905))


def test_vectors_of_every_length_are_compared(spark, monkeypatch):
    monkeypatch.setattr(vectors, "_LEAST_INDEXED", 20)  # two lengths get an index, the others are rare
    random = np.random.default_rng(5)
    rows = []
    for size, groups, copies in ((16, 30, 8), (5, 6, 4), (2, 4, 5), (1, 3, 4)):
        rows += (np.repeat(random.normal(size=(groups, size)), copies, axis=0) + 0.1 * random.normal(size=(groups * copies, size))).tolist()
    rows += [rows[0], rows[-1], [], [3e38] * 3, [3e38, 3e38, 2.9e38]]
    rows = [np.float32(row).astype(float).tolist() for row in rows]
    table = spark.createDataFrame([(i, row, "x") for i, row in enumerate(rows)], "vec_id long, embedding array<float>, node string").repartition(3)
    unit = [np.array(row) / max(np.abs(row)) if row else row for row in rows]
    links = [sum(len(a) == len(b) > 0 and i != j and a @ b >= 0.9 * np.linalg.norm(a) * np.linalg.norm(b) for j, b in enumerate(unit))
             for i, a in enumerate(unit)]
    got = [r.n_links for r in vectors.near_vectors(table).orderBy("vec_id").collect()]
    assert got[264:-5] == links[264:-5] and got[-3:] == [0, 1, 1]
    assert all(g <= w for g, w in zip(got, links)) and sum(got) >= 0.9 * sum(links)


@pytest.mark.parametrize("size", [1, 2])
def test_tables_of_short_vectors(spark, size):
    table = spark.createDataFrame([(i, [float(x)] * size) for i, x in enumerate((1, 2, -1, 0, 3, -5, 1))], "vec_id long, embedding array<double>")
    got = [(r.n_links, r.component_id) for r in vectors.near_vectors(table).orderBy("vec_id").collect()]
    assert got == [(3, 0), (3, 0), (1, 2), (0, 3), (3, 0), (1, 2), (3, 0)]


def test_languages_of_pages(spark):
    texts = [(i, f"the house and the garden {i}", "en") for i in range(20)] + [(50 + i, f"das Haus und der Garten {i}", "de") for i in range(20)]
    languages, model = language.train(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    pages = [(1, "http://x.example.de/a", "<html lang=en><p>und der Garten das Haus</p>"), (2, None, "<p>and the garden</p>"),
             (3, "http://x.example.de/b", None), (4, "http://[bad", '<html lang="de-AT">'),
             (5, None, f'<!-- <html lang="en"> {"licence " * 2000}--><html class="x" lang="de">')]
    got = language.identify(spark.createDataFrame(pages, "page_id long, url string, html string"), languages, model)
    assert {r.page_id: r.lang for r in got.collect()} == {1: "de", 2: "en", 3: "de", 4: "de", 5: "de"}
    assert {r.page_id: r.declared for r in got.collect()} == {1: "en", 2: None, 3: None, 4: "de", 5: "de"}
