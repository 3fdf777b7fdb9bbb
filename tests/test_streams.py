import datetime
import os

import pytest
from cairn.streaming import  points

EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)


def _at(seconds):
    return EPOCH + datetime.timedelta(seconds=seconds)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _forget_commit(checkpoint, batch_id=None):
    """Drop the record that a batch finished, as a crash right after its output was written would."""
    names = [n for n in os.listdir(f"{checkpoint}/commits") if n.isdigit()]
    last = str(max(map(int, names))) if batch_id is None else str(batch_id)
    os.remove(f"{checkpoint}/commits/{last}")
    crc = f"{checkpoint}/commits/.{last}.crc"
    if os.path.exists(crc):
        os.remove(crc)


def test_ratio_of_each_second(spark):
    rows = [(_at(1.2), _at(1.2), "0 0"), (_at(1.9), _at(2), "1 0"), (_at(2), _at(2), "0.5 0.5"), (_at(2.5), _at(900), "0 0"), (_at(3), _at(3), "x y")]
    got = points.ratio_per_window(spark.createDataFrame(rows, "ts timestamp, received_at timestamp, line string"))
    assert {int(r.window_start.timestamp()): (r.n_points, r.n_inside, r.ratio) for r in got.collect()} == {1: (2, 1, 2.0), 2: (1, 1, 4.0)}
