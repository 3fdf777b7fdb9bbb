"""Track recommendations learned from who played what.

Users and tracks get short vectors from a matrix factorisation, so that the product of a user's and a track's
vector tells how likely the user plays the track. The best unplayed tracks are then looked up exactly, without
scoring every user against every track: a product is at most the product of the two lengths, so tracks are
visited by falling length and a user is done as soon as no later track can make the list.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators.ordering import global_rank
from cairn.session import scratch_path

# Tracks scored at a time: the most that a task holds, and the most of a user's plays that it looks at together.
BLOCK_TRACKS = 16_384
_SLICE_USERS = 256


def _numbered(plays: DataFrame, column: str, number: str) -> DataFrame:
    """Every value of ``column`` with a number from 1."""
    ranked = global_rank(plays.select(column).distinct(), [F.col(column)], number)
    return ranked.withColumn(number, F.col(number).cast("int"))


def learn_vectors(plays: DataFrame, size: int = 8, rounds: int = 6, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Vectors of all users ``(user_id, vector)`` and tracks ``(track_id, vector)`` of ``plays``.

    ``plays`` is ``(user_id, track_id, n)`` with one row per pair; a larger ``n`` makes the pair more certain.
    """
    users, tracks = _numbered(plays, "user_id", "user_no"), _numbered(plays, "track_id", "track_no")
    known = plays.join(users, "user_id").join(tracks, "track_id").select("user_no", "track_no", F.col("n").cast("float").alias("n"))
    model = ALS(rank=size, maxIter=rounds, seed=seed, implicitPrefs=True, alpha=1.0, regParam=0.1,
                userCol="user_no", itemCol="track_no", ratingCol="n").fit(known)
    of_users, of_tracks = model.userFactors.toDF("user_no", "vector"), model.itemFactors.toDF("track_no", "vector")
    return users.join(of_users, "user_no").select("user_id", "vector"), tracks.join(of_tracks, "track_no").select("track_id", "vector")


def _padded(column: pa.Array, k: int, kind, fill) -> np.ndarray:
    """Lists of at most ``k`` values as rows of equal length."""
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.full((len(column), k), fill, dtype=kind)
    rows[np.arange(k) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


def _scorer(tracks: list, next_length: float | None, k: int):
    """Adds the block ``tracks`` to each user's best list; without a next block every user is done."""
    names = np.array([t.track_id for t in tracks], dtype=object)
    vectors = np.array([t.vector for t in tracks], dtype=np.float64)

    def score(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, _SLICE_USERS):
                some = batch.slice(first, _SLICE_USERS)
                users = some["vector"].flatten().to_numpy().reshape(some.num_rows, -1)
                scores = users @ vectors.T
                played = some["played"]
                counts = np.nan_to_num(played.value_lengths().to_numpy(zero_copy_only=False)).astype(int)
                scores[np.repeat(np.arange(len(users)), counts), played.flatten().to_numpy()] = -np.inf
                top = np.argpartition(-scores, min(k, len(names)) - 1, axis=1)[:, :k]
                scores = np.hstack([_padded(some["scores"], k, np.float64, -np.inf), np.take_along_axis(scores, top, axis=1)])
                titles = np.hstack([_padded(some["tracks"], k, object, None), names[top]])
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                scores, titles = np.take_along_axis(scores, best, axis=1), np.take_along_axis(titles, best, axis=1)
                found = scores > -np.inf
                ends = pa.array(np.concatenate([[0], found.sum(axis=1).cumsum()]), pa.int32())
                done = np.full(len(users), next_length is None)
                if next_length is not None and scores.shape[1] == k:
                    done = scores[:, -1] >= np.linalg.norm(users, axis=1) * next_length
                yield pa.RecordBatch.from_arrays(
                    [some["user_id"], some["vector"], pa.ListArray.from_arrays(ends, pa.array(scores[found])),
                     pa.ListArray.from_arrays(ends, pa.array(titles[found], pa.string())), pa.array(done)],
                    names=["user_id", "vector", "scores", "tracks", "done"])
    return score


def best_unplayed(users: DataFrame, tracks: DataFrame, plays: DataFrame, k: int = 10, block_tracks: int = BLOCK_TRACKS) -> DataFrame:
    """For every user the ``k`` tracks of highest score among those without a row in ``plays``.

    ``users`` is ``(user_id, vector)`` and ``tracks`` is ``(track_id, vector)``, each id once; a score is the product
    of two vectors. Returns ``user_id, rank, track_id, score`` with ranks from 1, fewer than ``k`` only where the
    user has fewer tracks left. Each pass loads one block of tracks and reads only users that are not done.
    """
    spark, root = users.sparkSession, scratch_path(users.sparkSession, "recommend")
    plain = F.transform("vector", lambda x: x.cast("double"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    by_length = tracks.select("track_id", plain.alias("vector")).withColumn("length", length)
    placed = global_rank(by_length, [F.desc("length"), F.col("track_id")], "place").withColumn("place", F.col("place") - 1)
    placed.write.parquet(f"{root}/tracks")
    placed = spark.read.parquet(f"{root}/tracks")
    plays.join(placed.select("track_id", "place"), "track_id").select("user_id", "place").write.parquet(f"{root}/played")
    played = spark.read.parquet(f"{root}/played")
    waiting = users.select("user_id", plain.alias("vector"), F.expr("cast(array() as array<double>)").alias("scores"),
                           F.expr("cast(array() as array<string>)").alias("tracks"))
    passes = []
    while True:
        first = len(passes) * block_tracks
        # One track more than the block holds: its length bounds all scores that are still to come.
        block = placed.where(F.col("place").between(first, first + block_tracks)).orderBy("place").collect()
        if not block:
            break
        own, after = block[:block_tracks], block[block_tracks:]
        in_block = played.where(F.col("place").between(first, first + len(own) - 1)).groupBy("user_id").agg(
            F.collect_set((F.col("place") - first).cast("int")).alias("played"))
        scored = waiting.join(in_block, "user_id", "left").mapInArrow(
            _scorer(own, after[0].length if after else None, k),
            f"user_id {users.schema['user_id'].dataType.simpleString()}, vector array<double>, scores array<double>, tracks array<string>, done boolean")
        passes.append(f"{root}/pass-{len(passes)}")
        scored.write.parquet(passes[-1])
        waiting = spark.read.parquet(passes[-1]).where("not done").drop("done")
        if not after or waiting.isEmpty():
            break
    if not passes:
        return spark.createDataFrame([], "user_id string, rank int, track_id string, score double")
    listed = spark.read.parquet(*passes).where("done").select("user_id", F.posexplode(F.arrays_zip("tracks", "scores")).alias("at", "best"))
    return listed.select("user_id", (F.col("at") + 1).alias("rank"), F.col("best.tracks").alias("track_id"), F.col("best.scores").alias("score"))


def most_played(plays: DataFrame, k: int = 10) -> DataFrame:
    """For every user the ``k`` unplayed tracks that most users have played: what any learned list is measured against."""
    tracks = plays.groupBy("track_id").agg(F.array(F.count(F.lit(1)).cast("double")).alias("vector"))
    users = plays.select("user_id").distinct().withColumn("vector", F.array(F.lit(1.0)))
    return best_unplayed(users, tracks, plays, k)


def count_hits(recommended: DataFrame, later_plays: DataFrame) -> int:
    """How many recommended tracks their user plays in ``later_plays``."""
    return recommended.join(later_plays, ["user_id", "track_id"], "left_semi").count()
