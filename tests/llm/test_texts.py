"""Corpus jobs over small invented texts, against brute force, exact expectations or a round trip."""

import os
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cairn.llm import contamination, extraction, lines, overlap, packing, personal, quality
from cairn.llm.words import shingle_sets, word_hashes

WORDS = [f"w{i}" for i in range(300)]


def prose(seed: int, n: int) -> str:
    random.seed(seed)
    return " ".join(random.choices(WORDS, k=n))


def frame(spark, rows):
    """Documents with a clashing extra column, as callers may have."""
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string")


def test_words_ignore_the_case_of_ascii_letters_only():
    hashes, at = word_hashes(pa.array(["Ab É", None, "", " \t\n", "aB é"]))
    assert at.tolist() == [0, 2, 2, 2, 2, 4]
    assert hashes[0] == hashes[2] and hashes[1] != hashes[3]
    assert [len(s) for s in shingle_sets(pa.array(["a b c a b c", "a b", None]), 3)] == [3, 1, 0]


def test_shared_lines(spark):
    rows = [(i, f"Shared line \nown {i}") for i in range(10)] + [(10, "  SHARED LINE"), (11, None), (12, ""), (12, "")]
    got = lines.drop_shared_lines(frame(spark, rows), min_documents=11, filter_bits=1 << 12)
    found = Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect())
    assert found == Counter([(i, f"own {i}", 2, 1) for i in range(10)] + [(10, "", 1, 1), (11, "", 1, 0)] + [(12, "", 1, 0)] * 2)
    first = lines.drop_shared_lines(frame(spark, rows), min_documents=11, keep_first=True, filter_bits=1 << 12)
    assert {r.doc_id: r.text for r in first.collect()}[0] == "Shared line \nown 0"
    assert lines.drop_shared_lines(frame(spark, rows).where("false"), filter_bits=1 << 12).count() == 0


def test_tasks_that_look_for_shared_lines_need_little_memory(spark, monkeypatch):
    merged_array, sizes, peaks = lines.merged_array, [], []

    def measured(df, fill, merge):
        count = lambda batches: (pa.RecordBatch.from_pydict({"n": pa.array([b.nbytes], pa.int64())}) for b in batches)
        sizes.extend(r.n for r in df.mapInArrow(count, "n long").collect())
        tracemalloc.start()
        fill(iter(df.limit(500).toArrow().to_batches()))
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        return merged_array(df, fill, merge)

    monkeypatch.setattr(lines, "merged_array", measured)
    rows = spark.range(0, 4000, 1, 1).selectExpr("id as doc_id", "concat(repeat('shared line\n', 300), 'own ', id) as text")
    kept = lines.drop_shared_lines(rows)
    assert {(r.text == f"own {r.doc_id}", r.n_dropped) for r in kept.collect()} == {(True, 300)}
    assert sum(sizes) > 14e6 and max(sizes) < 5e6
    assert max(peaks) < 64e6


def test_texts_whose_sequences_are_compared_reach_python_in_small_batches(spark, monkeypatch):
    merged_array, sizes = overlap.merged_array, []

    def measured(df, fill, merge):
        count = lambda batches: (pa.RecordBatch.from_pydict({"n": pa.array([b.nbytes], pa.int64())}) for b in batches)
        sizes.extend(r.n for r in df.mapInArrow(count, "n long").collect())
        return merged_array(df, fill, merge)

    monkeypatch.setattr(overlap, "merged_array", measured)
    rows = spark.range(0, 3000, 1, 1).selectExpr("id as doc_id", "repeat(concat('word', id % 1500, ' '), 300) as text")
    assert overlap.drop_overlapping(rows).count() == 1500
    assert sum(sizes) > 6e6 and max(sizes) < 2e6


def test_overlap_groups_match_brute_force(spark):
    rows = [(i, prose(i, 60)) for i in range(30)]
    base = prose(99, 120).split()
    for i in range(30, 110):  # more near-copies than a column may yield pairs for
        words = list(base)
        random.seed(i)
        words[random.randrange(len(words))] = f"edit{i}"
        rows.append((i, " ".join(words)))
    rows += [(200, None), (201, ""), (202, "two words"), (203, "Two  WORDS"), (204, rows[0][1]), (204, rows[0][1])]
    sets = {i: {tuple(w[k:k + 3]) for k in range(len(w) - 2)} or ({tuple(w)} if w else set())
            for i, t in rows for w in [(t or "").lower().split()]}
    label = {i: i for i in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = overlap.overlap_components(frame(spark, rows), width=3, percent=90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), label[i]) for i in sets}
    kept = Counter(r.doc_id for r in overlap.drop_overlapping(frame(spark, rows), width=3, percent=90).collect())
    assert kept == Counter({*label.values()})


def test_only_texts_to_compare_leave_their_task(spark):
    rows = frame(spark, [(i, prose(i, 20)) for i in range(300)] + [(None, "no id"), (5, None)])
    wanted = rows.where("doc_id % 100 = 7 or doc_id is null or text is null").select("doc_id", F.xxhash64("text").alias("text_hash"))
    found = [r.doc_id for r in rows.where(overlap._may_be_among(wanted)).collect()]
    assert Counter(found) == Counter([7, 107, 207, None, 5])


def test_documents_without_partner_stay_where_they_are_when_others_are_dropped(spark):
    rows = [(i, prose(i, 20)) for i in range(60)] + [(100 + i, prose(i, 20)) for i in range(5)]
    documents = frame(spark, rows).repartition(3, "doc_id")
    places = lambda df: {r.doc_id: r.p for r in df.select("doc_id", F.spark_partition_id().alias("p")).collect()}
    before, threshold = places(documents), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        assert places(overlap.drop_overlapping(documents)) == {i: before[i] for i in range(60)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_fullest_combinations_and_gapless_sequences(spark):
    assert packing.fullest_combination({5: 2, 3: 3, 2: 1}, 11) == {5: 1, 3: 2}
    random.seed(5)
    rows = [(i, 0, random.randint(1, 64)) for i in range(500)] + [(600, 0, 64), (600, 0, 64)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    by_sequence = {}
    for r in packing.pack(pieces, 64).collect():
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in by_sequence.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 64
    assert sum(map(len, by_sequence.values())) == len(rows)
    bins = []  # first-fit decreasing
    for length in sorted((r[2] for r in rows), reverse=True):
        fit = next((i for i, free in enumerate(bins) if free >= length), None)
        if fit is None:
            bins.append(64)
            fit = -1
        bins[fit] -= length
    assert len(by_sequence) <= len(bins)


def test_word_by_word_token_ids_equal_those_of_whole_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    plain, cached = Tokenizer.from_str(definition), packing.WordTokenizer(definition)
    for text in ["", "It's A  test...\nÉté, (x)", "tab\there there 1,234.5%", "<|endoftext|> A<|ENDOFTEXT|>", "é İx",
                 "“Hello”, «no». so…? 5€. x²!", "नमस्ते! \u0958! İ. привет, 你好.", "J\u030c H\u0331."]:
        assert np.frombuffer(cached.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_benchmark_items_are_found_whole_and_only_whole(spark):
    items = [(i, prose(1000 + i, 30), prose(2000 + i, 6)) for i in range(150)] + [(500, None, None)]
    table = spark.createDataFrame(items, "item_id long, question string, answer string")
    rows = [(1, f"{prose(1, 200)} {items[7][1]} {items[7][2]} {prose(2, 90)}"), (2, f"{prose(3, 50)} {items[8][1]}"),
            (3, prose(4, 400)), (4, None), (5, ""), (6, f"{items[9][1]} {items[9][2]}".upper())]
    for size in (1000, 60):  # one index, or several
        got = contamination.find_leaks(frame(spark, rows), table, items_per_index=size)
        assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(1, 7), (6, 9)]
    assert sorted(r.doc_id for r in contamination.drop_contaminated(frame(spark, rows), table).collect()) == [2, 3, 4, 5]


def test_items_without_spaces_and_very_short_ones_are_found(spark):
    random.seed(6)
    # invented strings of real characters, not sentences
    made = lambda first, n: "".join(chr(first + random.randrange(300)) for _ in range(n))
    chinese, japanese, thai = made(0x4E00, 40), "カタ" + made(0x5200, 30) + "かな", "".join(chr(0xE01 + random.randrange(40)) for _ in range(50))
    items = [(1, chinese[:30], chinese[30:]), (2, japanese, ""), (3, thai, ""), (4, "Grelbo", "finkwast."), (5, "one", ""), (6, "中", "国"), (7, "", None)]
    rows = [(1, made(0x4E00, 500) + chinese + made(0x4E00, 90)), (2, f"前{japanese}。後"), (3, thai), (4, "the grelbo-finkwast of one 中国"),
            (5, "finkwast grelbo"), (6, made(0x4E00, 3000)), (7, "grelbo"), (8, "finkwast"), (9, chinese[:12])]
    got = contamination.find_leaks(frame(spark, rows).coalesce(1), spark.createDataFrame(items, "item_id long, question string, answer string"))
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_leaks_equal_comparing_every_item_with_every_text(spark):
    items = [(i, prose(3000 + i, 12 + i % 20), prose(4000 + i, 1 + i % 9)) for i in range(60)]
    rows = []
    for i in range(240):  # whole items, halves of items and plain texts
        whole = f"{items[i % 60][1]} {items[i % 60][2]}".split()
        rows.append((i, " ".join([prose(i, 60), *(whole, whole[:len(whole) // 3], [], whole)[i % 4], prose(9000 + i, 40)])))
    terms = lambda text: {tuple(w) for words in [re.findall("[a-z0-9]+", text.lower())] for w in zip(words, words[1:], words[2:])}
    own = {i: terms(f"{q} {a}") for i, q, a in items}
    want = {(doc, item) for doc, text in rows for found in [terms(text)] for item in own if len(own[item] & found) > 0.9 * len(own[item])}
    got = contamination.find_leaks(frame(spark, rows), spark.createDataFrame(items, "item_id long, question string, answer string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want and len(want) >= 120
    assert contamination.find_leaks(frame(spark, rows).where("false"), spark.createDataFrame(items, "item_id long, question string, answer string")).count() == 0


def test_one_changed_word_does_not_hide_a_benchmark_item(spark):
    items = [(1, prose(11, 30), "yes"), (2, "who was it", prose(12, 30)), (3, prose(13, 30), prose(14, 4))]
    rows = []
    for item, question, answer in items:
        words = f"{question} {answer}".split()
        rows += [(100 * item + i, " ".join([*words[:i], "changed", *words[i + 1:]])) for i in range(len(words))]
    got = contamination.find_leaks(frame(spark, rows), spark.createDataFrame(items, "item_id long, question string, answer string"))
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(i, i // 100) for i, _ in rows]


def test_resampling_drops_what_labels_reject(spark):
    # invented debris and insults
    good = [(i, prose(i, 80)) for i in range(300)]
    debris = [(1000 + i, " ".join(w + " | %%%" for w in prose(i, 60).split())) for i in range(60)]
    rude = [(2000 + i, prose(i, 70) + " numbskull dimwit twerp") for i in range(60)]
    labels = [(i, 1, 0) for i, _ in good[::2]] + [(i, 0, 0) for i, _ in debris[::2]] + [(i, 1, 1) for i, _ in rude[::2]] + [(None, 1, 0), (1, None, 0)]
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    documents = frame(spark, good + debris + rude + [(5000, None), (5001, "")])
    kept = {r.doc_id for r in quality.resample(documents, table).collect()}
    assert len(kept & {i for i, _ in good}) >= 290 and {5000, 5001} <= kept
    assert not kept & {i for i, _ in debris + rude}
    assert quality.resample(documents, table.where("false")).count() == documents.count()


def test_held_out_labels_set_the_cut_where_few_examples_make_weak_weights(spark):
    # invented insult, one a text
    good, rude = [(i, prose(i, 80)) for i in range(300)], [(2000 + i, prose(900 + i, 80) + " numbskull") for i in range(36)]
    table = spark.createDataFrame([(i, 1, 0) for i, _ in good[::2]] + [(i, 1, 1) for i, _ in rude[::2]], "doc_id long, quality int, toxic int")
    rows = quality.resample(frame(spark, good + rude), table).collect()
    assert sum(r.doc_id < 2000 for r in rows) >= 290 and sum(r.doc_id >= 2000 for r in rows) <= 2
    weights = spark.createDataFrame([(1, -0.5), (2, -0.1), (3, -3.0), (4, 1.0)], "doc_id long, log_weight double")
    kinds = spark.createDataFrame([(1, "toxic"), (2, "clean"), (3, "poor"), (4, "clean")], "doc_id long, kind string")
    cut, below = quality.best_cut(weights, kinds)
    assert -0.5 < cut <= -0.1 and below == {"toxic": 1.0, "poor": 1.0, "clean": 0.0}
    assert quality.best_cut(weights, kinds.where("kind = 'clean'")) is None


def test_documents_are_drawn_in_proportion_to_their_weights(spark, tmp_path):
    rows = spark.range(60_000).selectExpr("id as doc_id", "'same' as text", "ln(1 + id % 3) as log_weight")
    rows.withColumn("noisy_weight", quality.noisy_weight(1.0)).write.parquet(str(tmp_path / "drawn"))
    drawn = spark.read.parquet(str(tmp_path / "drawn"))
    least = quality.kth_largest(drawn.select("noisy_weight"), 3000)
    counts = Counter(r.doc_id % 3 for r in drawn.where(F.col("noisy_weight") >= least).collect())
    assert sum(counts.values()) == 3000
    assert all(abs(counts[i] - 500 * (i + 1)) < 120 for i in range(3))  # weights 1, 2 and 3


@pytest.mark.parametrize("k", [1, 2, 5, 400])
def test_kth_largest(spark, k):
    values = [round(random.random(), 2) for _ in range(400)]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    assert quality.kth_largest(table, k, cells=4) == sorted(values, reverse=True)[k - 1]


def test_personal_data(spark):
    # invented addresses and numbers; 4111111111111111 is the well-known test card
    rows = [(1, "é a@b.c_d@e.f 1.2.3.4 256.1.1.1"), (2, "+1 (017) 555-7713 and 4111 1111 1111 1111"), (3, None), (4, "9 " * 9000)]
    got = {r.doc_id: r.s for r in personal.find_personal_data(frame(spark, rows))
           .select("doc_id", personal.span_text(personal.F.col("base")).alias("s")).collect()}
    assert got == {1: "email:2:7,email:7:13,ip:14:21", 2: "phone:0:17,card:22:41", 3: "", 4: ""}
    wording = [(i, f"badge X{i}@corp.example here") for i in range(40)] + [(50, "badge X77-corp99 here"), (51, "plain X77-corp99x here")]
    wording += [(52, "My badge AB-12345.")]
    wording += [(100 + i, f"dial +1 (609) 555-{7000 + i}") for i in range(40)] + [(53, "dial 5550-199, now")]
    found = personal.find_personal_data(frame(spark, wording)).where("doc_id between 50 and 99").collect()
    assert all(not r.base for r in found)
    assert {r.doc_id: [(s.start, s.end) for s in r.spans] for r in found} == {50: [(6, 16)], 51: [], 52: [(9, 17)], 53: [(5, 13)]}


def test_long_texts_take_seconds(spark):
    codes = " ".join(f"code A{i:07} at user{i}@corp.example" for i in range(20_000))
    start = time.monotonic()
    found = personal.find_personal_data(frame(spark, [(1, codes), (2, "code B1234567")])).select("doc_id", F.size("base").alias("n"), F.expr("get(base, 19999)").alias("last")).collect()
    assert {r.doc_id: r.n for r in found} == {1: 20_000, 2: 0}
    last = next(r.last for r in found if r.doc_id == 1)
    assert codes[last.start:last.end] == "user19999@corp.example"
    middle = time.monotonic()
    shared = "\n".join(f"line {i}" for i in range(20_000))
    kept = lines.drop_shared_lines(frame(spark, [(i, f"{shared}\nown {i}") for i in range(10)]), min_documents=10, filter_bits=1 << 20)
    assert {(r.text, r.n_dropped) for r in kept.collect()} == {(f"own {i}", 20_000) for i in range(10)}
    assert middle - start < 90 and time.monotonic() - middle < 90


def test_main_text():
    page = """<html><head><title>t</title></head><body><nav><a>Menu</a></nav><div class="cookie-notice">We use</div>
    <article><h1>A &amp; B</h1><p>One <b>two<br>three<p>Of.</p><script>var a="</p>";</script>
    <section class="comments"><p>Me too</p></section></article><footer>End"""
    assert extraction.main_text(page) == "A & B\nOne two three\nOf."
    assert extraction.main_text(None) == extraction.main_text("") == ""
