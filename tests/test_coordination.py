import pytest

from cairn.operators import coordination as ops
from cairn.plans import coordination as plans
from pyspark.sql import functions as F
from tests.oracle import assert_same_rows

SCHEMA = "seq bigint, kind string, actor string, topic string, payload string"


def test_pubsub_small_case(spark):
    log = [(1, "subscribe", "s1", "t", None), (2, "subscribe", "s1", "t", None), (3, "publish", "p", "t", "m1"),
           (4, "subscribe", "s2", "t", None), (5, "publish", "p", "t", "m2"), (6, "publish", "p", "u", "lost"),
           (7, "publish", "p", "T", "case"), (8, "publish", "p", None, "no topic")]
    ev = spark.createDataFrame(log, SCHEMA)
    got = sorted((r.subscriber, r.seq) for r in ops.deliveries(ev).collect())
    assert got == [("s1", 3), ("s1", 5), ("s2", 5)]
    fan = {r.seq: r.n_recipients for r in ops.fanout(ev).collect()}
    assert fan == {3: 1, 5: 2, 6: 0, 7: 0, 8: 0}
    assert [tuple(r) for r in ops.inbox(ev, "s1", "t").orderBy("position").collect()] == [(1, 3, "m1"), (2, 5, "m2")]


def test_membership_after_every_event(spark):
    log = [(2, "join", "ann", None, None), (3, "leave", "bob", None, None), (5, "join", "bob", None, None),
           (6, "join", "ann", None, None), (8, "leave", "ann", None, None), (9, "leave", "ann", None, None),
           (12, "join", "cyd", None, None), (15, "join", "ann", None, None)]
    ev = spark.createDataFrame(log, SCHEMA)
    history = {r.seq: (r.changed, r.n_members) for r in ops.member_count_history(ev).collect()}
    assert history == {2: (True, 1), 3: (False, 1), 5: (True, 2), 6: (False, 2), 8: (True, 1), 9: (False, 1),
                       12: (True, 2), 15: (True, 3)}
    assert {r[0] for r in ops.active_members(ev).collect()} == {"ann", "bob", "cyd"}
    assert {r[0] for r in ops.active_members(ev, as_of=9).collect()} == {"bob"}


@pytest.mark.parametrize("query,sql", [
    (plans.topic_deliveries, plans.TOPIC_DELIVERIES_SQL),
    (plans.subscriber_inbox, plans.SUBSCRIBER_INBOX_SQL),
    (plans.message_fanout, plans.MESSAGE_FANOUT_SQL),
    (plans.active_members, plans.ACTIVE_MEMBERS_SQL),
    (plans.member_count_history, plans.MEMBER_COUNT_HISTORY_SQL),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, query, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(query(spark, data_dir), data_dir, sql)


def test_salted_join_equals_a_plain_join_with_a_hot_key(spark):
    from cairn.operators.joins import hot_keys, skew_join

    # "hot" holds a third of the rows; NULL keys are never hot and match nothing.
    big_rows = [(i, "hot" if i % 3 == 0 else f"k{i % 11}" if i % 3 == 1 else None) for i in range(600)]
    big = spark.createDataFrame(big_rows, "id bigint, key string")
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("k1", 3), ("k5", 4), ("nowhere", 5)], "key string, v bigint")
    assert hot_keys(big, "key", min_share=0.2) == ["hot"]
    for how in ("inner", "left"):
        salted = skew_join(big, small, "key", how=how, salt_from="id", buckets=8, min_share=0.2)
        got = sorted((r.id, r.v) for r in salted.select("b.id", "s.v").collect())
        plain = big.join(small, "key", how)
        want = sorted((r.id, r.v) for r in plain.select("id", "v").collect())
        assert got == want
