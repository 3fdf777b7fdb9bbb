"""Recommendations: exact lookup of the best unplayed tracks, and hits on plays held back from learning."""

import logging
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.operators import recommend
from cairn.plans import listening
from cairn.sources import logs


@pytest.mark.parametrize("block", [7, 64, 1000])
def test_lookup_equals_scoring_everything(spark, block):
    dice = np.random.default_rng(4)
    users, tracks = dice.normal(size=(60, 4)), dice.normal(size=(64, 4)) * dice.exponential(size=(64, 1))
    played = dice.random((60, 64)) < dice.random((60, 1)) * 0.5
    played[0], played[1], played[2, 3:] = True, False, True  # everything, nothing, all but three tracks
    table = lambda rows, name: spark.createDataFrame([(f"{name[0]}{i}", v.tolist()) for i, v in enumerate(rows)], f"{name} string, vector array<double>")
    plays = spark.createDataFrame([(f"u{u}", f"t{t}") for u, t in zip(*np.nonzero(played))], "user_id string, track_id string")
    got = recommend.best_unplayed(table(users, "user_id"), table(tracks, "track_id"), plays, 10, block).collect()
    scores = np.where(played, -np.inf, users @ tracks.T)
    want = {(f"u{u}", rank + 1, f"t{t}") for u, row in enumerate(scores) for rank, t in enumerate(np.argsort(-row)[:10]) if row[t] > -np.inf}
    assert {(r.user_id, r["rank"], r.track_id) for r in got} == want and len(got) == len(want)
    assert all(abs(r.score - scores[int(r.user_id[1:]), int(r.track_id[1:])]) < 1e-9 for r in got)


def test_learns_what_similar_users_play(spark):
    # two circles of users, each with 30 tracks of its own; popularity alone cannot tell them apart
    dice = np.random.default_rng(9)
    rows = [(f"u{u}", f"t{u % 2}-{t}", int(later)) for u in range(80) for t, later in zip(dice.permutation(30)[:18], np.arange(18) < 4)]
    pairs = spark.createDataFrame(rows, "user_id string, track_id string, later int").withColumn("n", F.lit(1))
    learned, later = pairs.where("later = 0"), pairs.where("later = 1")
    found = recommend.best_unplayed(*recommend.learn_vectors(learned), learned)
    other_circle = found.where("cast(substring(user_id, 2) as int) % 2 <> cast(substring(track_id, 2, 1) as int)").count()
    assert other_circle <= 8 and found.count() == 800
    assert recommend.count_hits(found, later) > 1.3 * recommend.count_hits(recommend.most_played(learned), later)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_log(spark, data_root, folder, caplog):
    with caplog.at_level(logging.INFO, logger="cairn"):
        got = listening.recommend_tracks(spark, f"{data_root}/{folder}").toPandas()
    hits, baseline = map(int, re.search(r"lines: (\d+); .*: (\d+)", caplog.text).groups())
    assert 2 * hits >= baseline > 0
    plays = logs.read_listens(spark.read.parquet(f"{data_root}/{folder}/listen_lines.parquet")).where("local_plays + radio_plays > 0").toPandas()
    learned = plays[plays.line_no % 10 != 0]
    own, tracks = learned.groupby("user_id").track_id.agg(set), set(learned.track_id)
    assert set(got.user_id) == {u for u, played in own.items() if played != tracks}
    for user, rows in got.sort_values("rank").groupby("user_id"):
        assert rows["rank"].tolist() == list(range(1, min(10, len(tracks - own[user])) + 1))
        assert rows.score.is_monotonic_decreasing and rows.track_id.is_unique and set(rows.track_id) <= tracks - own[user]
