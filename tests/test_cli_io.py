import os

import pytest

from pyspark.sql import functions as F

from cairn import cli
from cairn.sources import logs, storage, text


def _write_logs(folder, files):
    os.makedirs(folder)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")


def test_merge_pipeline_from_text_logs(spark, tmp_path):
    src = str(tmp_path / "logs")
    _write_logs(src, {"a.log": ["u1 t1 1 0 0 ", "u1 t1 0 2 9", "bad line", "u2 t3 0 0 4\t"],
                      "b.log": ["u1 t2 3 0 1 ", "u2 t10 0 2 0"]})
    out = str(tmp_path / "out")
    cli.main(["merge_track_stats", src, out, "--master", "local[2]", "--single-file"])
    lines = [r.value for r in text.read_text_numbered(spark, f"{out}/merged").orderBy("line_no").collect()]
    assert lines == ["t1\t2 3 9", "t10\t1 2 0", "t2\t1 3 1", "t3\t0 0 4"]
    raw = text.read_log_lines(spark, src)
    assert {(r.file_name.rsplit("/", 1)[1], r.line_no) for r in raw.where(F.col("line") == "bad line").collect()} == {("a.log", 3)}


def test_keyed_text_round_trip_keeps_global_order(spark, tmp_path):
    df = spark.createDataFrame([(f"k{i}", i, -i) for i in range(50)], "k string, a bigint, b bigint").repartition(7)
    path = text.write_keyed_text(df, "k", ["a", "b"], str(tmp_path / "kt"))
    numbered = [r.value.split("\t")[0] for r in text.read_text_numbered(spark, path).orderBy("line_no").collect()]
    assert numbered == sorted(numbered)
    back = {r.key: r.vals for r in text.read_keyed_text(spark, path).collect()}
    assert back["k7"] == [7, -7]
    bad = spark.createDataFrame([("no tab here",), ("k\t1 x",), ("k\t1 2 ",)], "value string")
    reasons = [r.reason for r in text.parse_keyed_text(bad).collect()]
    assert reasons[0] is not None and reasons[1] is not None and reasons[2] is None


def test_sequence_file_round_trip(spark, tmp_path):
    # made-up values with a tab, a newline and non-ASCII text
    df = spark.createDataFrame([(1, "a\tb"), (2, "line\nbreak"), (2, "ünï"), (-5, "")], "k bigint, v string")
    path = text.write_sequence_file(df, "k", "v", str(tmp_path / "seq"))
    assert sorted(map(tuple, text.read_sequence_file(spark, path).collect())) == sorted(map(tuple, df.collect()))
    big = spark.createDataFrame([(3_000_000_000, "x"), (-(2 ** 40), "y")], "k bigint, v string")
    path = text.write_sequence_file(big, "k", "v", str(tmp_path / "seq-big"))
    assert sorted(map(tuple, text.read_sequence_file(spark, path).collect())) == sorted(map(tuple, big.collect()))
    mixed = df.unionByName(big)
    path = text.write_sequence_file(mixed, "k", "v", str(tmp_path / "seq-mixed"))
    assert sorted(map(tuple, text.read_sequence_file(spark, path).collect())) == sorted(map(tuple, mixed.collect()))
    header = next((tmp_path / "seq-mixed").glob("part-*")).read_bytes()[:80]
    assert b"org.apache.hadoop.io.LongWritable" in header and b"org.apache.hadoop.io.Text" in header
    with pytest.raises(Exception, match="null value"):
        text.write_sequence_file(spark.sql("select 1L as k, cast(null as string) as v"), "k", "v", str(tmp_path / "seq-null"))


def test_listen_quarantine_accounts_for_every_line(spark):
    lines = spark.createDataFrame(
        [("f", i, l) for i, l in enumerate(["u t 1 2 3 ", "u t 1 2", "u\tt 1 2 3", "u t -1 2 3", "u t 1.5 2 3", "",
                                            "# comment", "u  t 1 2 3", "u t 1 2 3 4", "u t 99999999999999999999 0 0",
                                            "u t 9223372036854775807 0 0\r"])],
        "file_name string, line_no bigint, line string")
    parsed = logs.parse_listen_lines(lines)
    valid = logs.valid_rows(parsed, logs.LISTEN_COLUMNS).count()
    bad = logs.quarantined_rows(parsed).count()
    assert (valid, bad) == (2, 9)
    counters = {r.local_plays for r in logs.read_listens(lines).collect()}
    assert counters == {1, 9223372036854775807}


def test_sales_per_category_cli_reports_counts(spark, sf001, tmp_path, capsys):
    cli.main(["sales_per_category", sf001, str(tmp_path / "work"), "--master", "local[2]"])
    printed = [l for l in capsys.readouterr().out.splitlines() if "\t" in l]
    assert printed and sum(int(l.rsplit("\t", 1)[1]) for l in printed) == \
        spark.read.parquet(f"{sf001}/sale_facts.parquet").where("product_id is not null").count()


def test_pairs_text_needs_a_new_folder(spark, tmp_path):
    pairs, target = spark.createDataFrame([("toys", 5), ("tools", -1)], "k string, v bigint"), str(tmp_path / "pairs")
    text.write_pairs_text(pairs, "k", "v", target)
    assert sorted(r.value for r in spark.read.text(target).collect()) == ["tools:-1", "toys:5"]
    with pytest.raises(Exception, match="(?i)exist"):
        text.write_pairs_text(pairs, "k", "v", target)


def test_a_job_runs_again_on_one_output_path(spark, tmp_path):
    logs_dir, out = str(tmp_path / "logs"), str(tmp_path / "out")
    _write_logs(logs_dir, {"a.log": ["u1 t1 1 0 0"]})
    cli.main(["track_totals", logs_dir, out, "--versions", "--master", "local[2]"])
    with open(f"{logs_dir}/b.log", "w") as fh:
        fh.write("u1 t1 4 0 2\n")
    cli.main(["track_totals", logs_dir, out, "--versions", "--master", "local[2]"])
    os.makedirs(f"{out}/version=000003")  # as a failed run leaves it
    latest = storage.latest_version(spark, out)
    assert latest.endswith("version=000002")
    assert [tuple(r) for r in text.read_keyed_text(spark, latest).collect()] == [("t1", [5, 2])]
    assert storage.new_version(spark, out).endswith("version=000004")


def test_till_logs_load_into_one_warehouse(spark, tmp_path):
    from cairn.operators.till_warehouse import read_dimension

    for name, line in (("a", "01_02_2021_10_00 s1 5 pen art"), ("b", "01_02_2021_11_00 s1 6 pen art")):
        (tmp_path / "logs").mkdir(exist_ok=True)
        (tmp_path / "logs" / name).write_text(line + "\n")
        cli.main(["load_sales_warehouse", str(tmp_path / "logs"), str(tmp_path / "warehouse")])
    assert [tuple(r) for r in read_dimension(spark, str(tmp_path / "warehouse"), "products").collect()] == [("pen", "art", 6, 2, 0)]
