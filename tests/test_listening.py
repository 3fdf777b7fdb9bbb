from collections import Counter

import pytest
from pyspark.sql import functions as F

from cairn.operators import listening as ops
from cairn.plans import listening as plans
from tests.oracle import assert_same_rows

LISTEN_SCHEMA = "user_id string, track_id string, local_plays bigint, radio_plays bigint, skips bigint"


@pytest.fixture
def small_listens(spark):
    rows = [
        ("u1", "t1", 1, 0, 0),
        ("u1", "t1", 0, 2, 9),
        ("u1", "t2", 3, 0, 1),
        ("u2", "t10", 0, 2, 0),
        ("u2", "t3", 0, 0, 4),
    ]
    return spark.createDataFrame(rows, LISTEN_SCHEMA)


def test_play_records_count_lines_and_skip_unplayed(small_listens):
    got = {r.track_id: r.play_records for r in ops.track_play_records(small_listens).collect()}
    assert got == {"t1": 2, "t10": 1, "t2": 1}


def test_merge_track_stats_fills_missing_side_with_zero(small_listens):
    got = {r.track_id: tuple(r)[1:] for r in ops.merge_track_stats(small_listens).collect()}
    assert got["t3"] == (0, 0, 4)
    assert got["t1"] == (2, 3, 9)


def test_hit_parade_orders_ids_as_text(small_listens):
    got = [tuple(r) for r in ops.hit_parade(small_listens).orderBy("rank").collect()]
    assert got == [(1, "t10", 1, 2), (2, "t2", 1, 2), (3, "t1", 1, -6), (4, "t3", 0, -4)]


def test_rank_is_independent_of_partitioning(spark, small_listens):
    a = ops.hit_parade(small_listens.repartition(5)).orderBy("rank").collect()
    b = ops.hit_parade(small_listens.coalesce(1)).orderBy("rank").collect()
    assert a == b


def test_pair_keys_stay_separate(spark):
    df = spark.createDataFrame([("ab", "c", 1, 0, 0), ("a", "bc", 1, 0, 0)], LISTEN_SCHEMA)
    assert ops.merge_listens(df).count() == 2


def test_counter_batches_add_up_file_by_file(spark, tmp_path):
    schema = "file_name string, " + LISTEN_SCHEMA
    rows = [("2", "u1", "t1", 1, 0, 0), ("2", "u1", "t1", 1, 0, 0), ("02", "u1", "t1", 0, 0, 7), ("", "u2", "t1", 0, 2, 1),
            (None, "u1", "t2", 5, 5, 5), ("a/b=c", "u2", "t1", 1, 0, 0)]
    root = str(tmp_path / "counters")
    stored = plans.store_counter_batches(spark.createDataFrame(rows, schema), root)
    assert sorted(map(tuple, stored.collect())) == [("u1", "t1", 2, 0, 7), ("u1", "t2", 5, 5, 5), ("u2", "t1", 1, 2, 1)]
    early = plans.counters_after(spark, root, "02")
    assert sorted(map(tuple, early.collect())) == [("u1", "t1", 0, 0, 7), ("u2", "t1", 0, 2, 1)]
    with pytest.raises(Exception):
        plans.store_counter_batches(spark.createDataFrame(rows, schema), root)


def test_every_file_has_its_snapshot(spark, tmp_path):
    rows = [(f"log-{n:02}", user, "t", n, 1, 0) for n in range(11) for user in ("u", f"u{n % 3}")]
    listens, root = spark.createDataFrame(rows, "file_name string, " + LISTEN_SCHEMA), str(tmp_path / "counters")
    plans.store_counter_batches(listens, root, fanout=2)
    for n in range(11):
        got = plans.counters_after(spark, root, f"log-{n:02}", fanout=2)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, ops.merge_listens(listens.where(f"file_name <= 'log-{n:02}'")).collect()))
    assert sorted(p.name for p in (tmp_path / "counters").iterdir()) == ["files", "level=0", "level=1", "level=2", "level=3"]


def test_top_k_shorter_than_k(small_listens):
    assert ops.hit_parade_top_k(small_listens, 10).count() == 4
    assert [r.track_id for r in ops.hit_parade_top_k(small_listens, 2).orderBy("rank").collect()] == ["t10", "t2"]


@pytest.mark.parametrize("query,sql", [
    (plans.read_listens, plans.READ_LISTENS_SQL),
    (plans.merge_listens, plans.MERGED_LISTENS_SQL),
    (plans.track_play_records, plans.TRACK_PLAY_RECORDS_SQL),
    (plans.track_totals, plans.TRACK_TOTALS_SQL),
    (plans.merge_track_stats, plans.TRACK_STATS_SQL),
    (plans.track_listeners, plans.TRACK_LISTENERS_SQL),
    (plans.track_scores, plans.TRACK_SCORES_SQL),
    (plans.hit_parade, plans.HIT_PARADE_SQL),
    (plans.hit_parade_top_k, plans.HIT_PARADE_TOP10_SQL),
    (plans.hit_parade_by_file, plans.HIT_PARADE_BY_FILE_SQL),
    (plans.track_report, plans.TRACK_REPORT_SQL),
    (plans.write_keyed_text, plans.TRACK_TOTALS_TEXT_SQL),
    (plans.read_keyed_text, plans.TRACK_TOTALS_KEYED_SQL),
    (plans.load_counters_once, plans.MERGED_LISTENS_SQL),
    (plans.counter_table_attempts, plans.COUNTER_TABLE_ATTEMPTS_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, query, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(query(spark, data_dir), data_dir, sql)


def test_line_breaks_at_the_end_make_a_line_invalid(spark):
    from cairn.sources import logs

    lines = spark.createDataFrame([("1", 1, "u t 1 2 3"), ("1", 2, "u t 1 2 3\n")], "file_name string, line_no bigint, line string")
    assert [r.line_no for r in logs.read_listens(lines).collect()] == [1]


def test_file_names_that_look_alike_as_numbers_count_once_each(spark, tmp_path):
    from cairn.plans import listening

    rows = [("1", 1, "u t 1 0 0"), ("01", 1, "u t 10 0 0"), ("", 1, "u t 100 0 0")]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.parquet(str(tmp_path / "listen_lines.parquet"))
    assert [r.local_plays for r in listening.upsert_counters(spark, str(tmp_path)).collect()] == [111]


def test_listeners_and_scores(small_listens):
    assert dict(ops.track_listeners(small_listens).collect()) == {"t10": 1, "t2": 1, "t1": 1, "t3": 0}
    assert dict(ops.track_scores(small_listens).collect()) == {"t10": 2, "t2": 2, "t1": -6, "t3": -4}


def test_lines_are_dealt_by_pair_before_they_are_summed(spark):
    rows = [("f", f"u{i % 7}", f"t{i % 3}", 1, 0, 0) for i in range(50)]
    listens = spark.createDataFrame(
        rows, "file_name string, user_id string, track_id string, local_plays long, radio_plays long, skips long")
    merged = ops.merge_listens(ops.gathered(listens, *ops.KEYS))
    for result in (merged, ops.track_listeners(listens), ops.hit_parade_top_k(listens)):
        plan = result._jdf.queryExecution().sparkPlan().toString()
        assert plan.rindex("Aggregate") < plan.index("REPARTITION_BY_NUM")
    assert {(r.user_id, r.track_id): r.local_plays for r in merged.collect()} == Counter(r[1:3] for r in rows)
