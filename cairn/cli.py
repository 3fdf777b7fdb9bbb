"""Command-line entry points for the batch jobs.

    python -m cairn.cli <job> <input> <output> [options]

Inputs are raw log lines, either a Parquet table ``(file_name, line_no, line)``
(a path ending in ``.parquet``) or a folder of plain text log files. Outputs
are new folders: a job refuses an output folder that already exists rather
than deleting anything. With ``--versions`` a job can run on one output path
again and again: each run writes a new version below it, and the newest
complete one (``cairn.sources.storage.latest_version``) replaces those before.
"""

from __future__ import annotations

import argparse
import logging
import time

from pyspark.sql import functions as F

from cairn.operators import listening, sales, search, till_warehouse
from cairn.operators.generate import replicate_table
from cairn.session import build_session
from cairn.sources import logs, text
from cairn.sources.storage import complete_version, new_version, path_exists

log = logging.getLogger("cairn")


def _fresh(spark, path: str) -> str:
    if path_exists(spark, path):
        raise SystemExit(f"output {path} already exists; choose a new folder")
    return path


def _listens(spark, path):
    return logs.read_listens(text.read_log_lines(spark, path))


def track_play_records(spark, args):
    result = listening.track_play_records(_listens(spark, args.input))
    text.write_keyed_text(result, "track_id", ["play_records"], _fresh(spark, args.output), single_file=args.single_file)


def track_totals(spark, args):
    result = listening.track_totals(_listens(spark, args.input))
    text.write_keyed_text(result, "track_id", ["plays", "skips"], _fresh(spark, args.output), single_file=args.single_file)


def merge_track_stats(spark, args):
    """The three-job pipeline: play records and totals as text, read back, merged per track."""
    out = _fresh(spark, args.output)
    listens = _listens(spark, args.input)
    text.write_keyed_text(listening.track_play_records(listens), "track_id", ["play_records"], f"{out}/play_records")
    text.write_keyed_text(listening.track_totals(listens), "track_id", ["plays", "skips"], f"{out}/totals")
    records = text.read_keyed_text(spark, f"{out}/play_records").select(
        F.col("key").alias("track_id"), F.col("vals")[0].alias("play_records"))
    totals = text.read_keyed_text(spark, f"{out}/totals").select(
        F.col("key").alias("track_id"), F.col("vals")[0].alias("plays"), F.col("vals")[1].alias("skips"))
    merged = listening.merge_keyed_results(records, totals)
    text.write_keyed_text(merged, "track_id", ["play_records", "plays", "skips"], f"{out}/merged",
                          single_file=args.single_file)


def hit_parade(spark, args):
    ranked = listening.hit_parade(_listens(spark, args.input))
    text.write_keyed_text(ranked.withColumn("rank", F.format_string("%012d", "rank")), "rank",
                          ["track_id", "listeners", "score"], _fresh(spark, args.output), single_file=args.single_file)


def upsert_counters(spark, args):
    """Store the counters of each listen file of the input as a batch of the counter table in the output folder."""
    from cairn.plans.listening import store_counter_batches

    store_counter_batches(_listens(spark, args.input), _fresh(spark, args.output))


def search_slot_stats(spark, args):
    stats = search.slot_stats(logs.read_searches(text.read_log_lines(spark, args.input)))
    text.write_by_month(stats, _fresh(spark, args.output))


def revenue_by_category(spark, args):
    revenue = sales.revenue_by_category(logs.read_sales(text.read_log_lines(spark, args.input)))
    text.write_pairs_text(revenue, "category", "revenue", args.output)


def best_seller_by_category(spark, args):
    best = sales.best_seller_by_category(logs.read_sales(text.read_log_lines(spark, args.input)))
    text.write_pairs_text(best, "category", "product", args.output)


def replicate(spark, args):
    source = spark.read.parquet(args.input)
    copies = replicate_table(source, args.rows, args.output)
    log.info("wrote %d copies", copies)


def sequence_file(spark, args):
    table = spark.read.parquet(args.input)
    text.write_sequence_file(table, args.key, args.value, args.output)


def sales_per_category(spark, args):
    """The three sales-per-category variants over a folder of stored tables, each timed separately.

    The denormalised tables are kept under the output folder and built only
    when absent, so a second run measures the lookups alone.
    """
    from cairn.plans import warehouse

    variants = {
        "normalised": lambda: warehouse.sales_per_category(spark, args.input),
        "via products": lambda: warehouse.sales_per_category_via_products(spark, args.input, f"{args.output}/products2"),
        "via sales": lambda: warehouse.sales_per_category_via_sales(spark, args.input, f"{args.output}/sales2"),
    }
    for label, build in variants.items():
        start = time.perf_counter()
        rows = build().orderBy("category_name").collect()
        log.info("sales per category, %s: %d names in %.3fs", label, len(rows), time.perf_counter() - start)
    for row in rows:
        print(f"{row.category_name}\t{row.n_sales}")


def load_sales_warehouse(spark, args):
    """Add till logs to the warehouse at the output path, which the first load creates."""
    log.info("loaded %s", till_warehouse.load_lines(text.read_log_lines(spark, args.input), args.output))


def stream_hashtag_bursts(spark, args):
    """Store an alert for every minute in which a hashtag appears far more often than in the half hour before."""
    from cairn.streaming import bursts
    from cairn.streaming.replay import stream_folder

    posts = stream_folder(spark, args.input, "post_id bigint, ts timestamp, received_at timestamp, text string")
    bursts.run_alerts(bursts.minute_counts(posts), args.output, f"{args.output}/checkpoint",
                      available_now=not args.follow).awaitTermination()


def stream_top_hashtags(spark, args):
    """Follow the ten most frequent hashtags of a folder of arriving post files, printing each closed window."""
    from cairn.streaming import hashtags
    from cairn.streaming.replay import stream_folder

    schema = "post_id bigint, ts timestamp, received_at timestamp, text string"
    posts = stream_folder(spark, args.input, schema)
    length, slide = ("14 seconds", "7 seconds") if args.sliding else ("1 second", None)
    counts = hashtags.tag_window_counts(posts, length, slide)
    query = hashtags.run_window_counts(counts, f"{args.output}/top", f"{args.output}/checkpoint", top_k=10,
                                       echo=True, available_now=not args.follow)
    query.awaitTermination()


def _points(spark, args):
    from cairn.streaming.replay import stream_folder

    return stream_folder(spark, args.input, "ts timestamp, received_at timestamp, line string")


def stream_circle_ratio(spark, args):
    """Estimate pi from the points of each second, as files of 'x y' lines arrive."""
    from cairn.streaming import points

    windows = points.ratio_per_window(_points(spark, args))
    points.run_ratio_windows(windows, f"{args.output}/ratios", f"{args.output}/checkpoint", echo=True,
                             available_now=not args.follow).awaitTermination()


def stream_running_circle_ratio(spark, args):
    """Estimate pi from all points so far, as files of 'x y' lines arrive."""
    from cairn.streaming import points

    totals = points.running_ratio(_points(spark, args))
    points.run_running_ratio(totals, f"{args.output}/totals", f"{args.output}/checkpoint", echo=True,
                             available_now=not args.follow).awaitTermination()


def stream_counters(spark, args):
    """Keep the (user, track) counter table as files of listen lines arrive; a later run goes on where this one stopped."""
    from cairn.streaming import state_tables
    from cairn.streaming.replay import stream_folder

    lines = stream_folder(spark, args.input, "file_name string, line_no bigint, line string")
    state_tables.run_counter_increments(lines, f"{args.output}/table", f"{args.output}/checkpoint",
                                        available_now=not args.follow).awaitTermination()


JOBS = {
    "track_play_records": track_play_records,
    "track_totals": track_totals,
    "merge_track_stats": merge_track_stats,
    "hit_parade": hit_parade,
    "upsert_counters": upsert_counters,
    "search_slot_stats": search_slot_stats,
    "revenue_by_category": revenue_by_category,
    "best_seller_by_category": best_seller_by_category,
    "replicate_table": replicate,
    "write_sequence_file": sequence_file,
    "sales_per_category": sales_per_category,
    "load_sales_warehouse": load_sales_warehouse,
    "stream_hashtag_bursts": stream_hashtag_bursts,
    "stream_top_hashtags": stream_top_hashtags,
    "stream_circle_ratio": stream_circle_ratio,
    "stream_running_circle_ratio": stream_running_circle_ratio,
    "stream_counters": stream_counters,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cairn.cli", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--single-file", action="store_true", help="write one sorted output file")
    parser.add_argument("--rows", type=int, default=1, help="replicate_table: target row count")
    parser.add_argument("--key", default="key", help="write_sequence_file: integer key column")
    parser.add_argument("--value", default="value", help="write_sequence_file: text value column")
    parser.add_argument("--sliding", action="store_true", help="stream_top_hashtags: 14 s windows every 7 s")
    parser.add_argument("--follow", action="store_true", help="streams: keep running for new files")
    parser.add_argument("--versions", action="store_true", help="write a new version below the output folder (not for streams)")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(f"cairn-{args.job}", args.master)
    start = time.perf_counter()
    if args.versions:
        args.output = new_version(spark, args.output)
    JOBS[args.job](spark, args)
    if args.versions:
        complete_version(spark, args.output)
    log.info("%s finished in %.2fs", args.job, time.perf_counter() - start)


if __name__ == "__main__":
    main()
