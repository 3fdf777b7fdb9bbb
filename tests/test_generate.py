import pytest
from pyspark.sql import functions as F

from cairn.operators import generate
from cairn.sources import logs, text
from tests.oracle import assert_same_rows


def test_generated_values_do_not_depend_on_partitioning(spark):
    fields = generate.listen_log_fields() + [generate.ListField("tags", generate.LabelField("t", 5), "+", 1, 4),
                                             generate.DateField("day"), generate.IntField("depends", 0, 1000, parent="user")]
    a = generate.generate_table(spark, fields, 500).repartition(7)
    b = generate.generate_table(spark, fields, 500).coalesce(1)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    rows = a.collect()
    assert all(1 <= int(r.local) < 20 and r.user.startswith("user") for r in rows)
    assert all(1 <= len(r.tags.split("+")) < 4 for r in rows)
    by_user = {}
    for r in rows:
        assert by_user.setdefault(r.user, r.depends) == r.depends


def test_written_log_parses_back(spark, tmp_path):
    fields = generate.listen_log_fields()
    path = generate.write_generated(generate.generate_table(spark, fields, 300), fields, str(tmp_path / "gen"), 3)
    lines = text.read_log_lines(spark, path)
    assert lines.where(F.col("line").endswith(" ")).count() == 300
    assert logs.read_listens(lines).count() == 300
    assert len(list((tmp_path / "gen").glob("part-*"))) == 3
    direct = generate.generate_table(spark, fields, 300, num_partitions=4)
    again = generate.write_generated(direct, fields, str(tmp_path / "gen4"), 4)
    assert len(list((tmp_path / "gen4").glob("part-*"))) == 4
    assert sorted(r.line for r in text.read_log_lines(spark, again).collect()) == sorted(
        r.line for r in lines.collect())


def test_replicate_copies_every_row(spark):
    df = spark.createDataFrame([(1,), (1,), (2,)], "x bigint")
    out = generate.replicate(df, 4)
    assert out.count() == 12 and out.where("x = 1").count() == 8
    assert sorted(r.copy for r in out.where("x = 2").collect()) == [0, 1, 2, 3]


def test_quarantine_summary_accounts_for_every_line(spark, odd_dir):
    from cairn.plans.quality import quarantine_summary

    summary = {(r.table, r.reason): r.n_lines for r in quarantine_summary(spark, odd_dir).collect()}
    for table in ("listen_lines", "search_lines", "purchase_lines", "point_lines"):
        total = spark.read.parquet(f"{odd_dir}/{table}.parquet").count()
        assert sum(n for (t, _), n in summary.items() if t == table) == total
        assert any(t == table and reason is not None for (t, reason) in summary)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_summary_matches_reference_sql(spark, data_root, folder):
    from cairn.plans.quality import QUARANTINE_SUMMARY_SQL, quarantine_summary

    data_dir = f"{data_root}/{folder}"
    assert_same_rows(quarantine_summary(spark, data_dir), data_dir, QUARANTINE_SUMMARY_SQL)
