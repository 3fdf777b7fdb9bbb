"""Publish/subscribe deliveries and group membership, computed from an event log.

The log is ``(seq, kind, actor, topic, payload)`` with ``kind`` one of
``subscribe``, ``publish``, ``join`` and ``leave``; a larger ``seq`` is later.
Actors and topics compare exactly. A NULL topic matches no topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators.joins import skew_join
from cairn.operators.ordering import global_rank, keyed_previous, keyed_running_total, running_total


def subscriptions(events: DataFrame) -> DataFrame:
    """One row per (topic, subscriber) with the seq of its first subscription; repeats change nothing."""
    subs = events.where((F.col("kind") == "subscribe") & F.col("topic").isNotNull())
    return subs.groupBy("topic", F.col("actor").alias("subscriber")).agg(F.min("seq").alias("sub_seq"))


def messages(events: DataFrame) -> DataFrame:
    return events.where(F.col("kind") == "publish").select("seq", "topic", "payload")


def deliveries(events: DataFrame) -> DataFrame:
    """Each message delivered to every subscriber of its topic who subscribed before it was published.

    A hot topic would put all of its messages in one task of a plain join, so
    messages of hot topics are salted over several tasks (see ``skew_join``).
    """
    return deliver(messages(events), subscriptions(events))


def deliver(msgs: DataFrame, subs: DataFrame) -> DataFrame:
    """Join messages to subscriptions ``(topic, subscriber, sub_seq)`` made before each message."""
    msgs = msgs.where(F.col("topic").isNotNull())
    joined = skew_join(msgs, subs, "topic", condition=F.col("s.sub_seq") < F.col("b.seq"), salt_from="seq")
    return joined.select(F.col("s.subscriber").alias("subscriber"), F.col("b.topic").alias("topic"),
                         F.col("b.seq").alias("seq"), F.col("b.payload").alias("payload"))


def inbox(events: DataFrame, subscriber: str, topic: str) -> DataFrame:
    """The messages ``subscriber`` received on ``topic``, numbered 1, 2, ... in publication order."""
    first = (events.where((F.col("kind") == "subscribe") & (F.col("actor") == subscriber) & (F.col("topic") == topic))
             .agg(F.min("seq").alias("sub_seq")))
    msgs = messages(events).where(F.col("topic") == topic)
    received = msgs.join(F.broadcast(first), F.col("seq") > F.col("sub_seq"))
    return global_rank(received.select("seq", "payload"), [F.col("seq")], "position").select("position", "seq", "payload")


def fanout(events: DataFrame) -> DataFrame:
    """For every publish event, the number of distinct subscribers it reached (0 when lost).

    Subscriptions (+1 at their first seq) and messages (0) are merged per
    topic in seq order; a message's count is the running total of
    subscriptions before it. This costs one pass over events, instead of one
    row per delivery.
    """
    subs = subscriptions(events).select(F.col("sub_seq").alias("seq"), "topic", F.lit(1).alias("step"),
                                        F.lit(False).alias("is_msg"))
    msgs = messages(events)
    marks = msgs.where(F.col("topic").isNotNull()).select("seq", "topic", F.lit(0).alias("step"), F.lit(True).alias("is_msg"))
    counted = keyed_running_total(subs.unionByName(marks), ["topic"], "seq", F.col("step"), "n_recipients")
    reached = counted.where("is_msg").select("seq", "topic", "n_recipients")
    lost = msgs.where(F.col("topic").isNull()).select("seq", "topic", F.lit(0).cast("bigint").alias("n_recipients"))
    return reached.unionByName(lost)


def membership_events(events: DataFrame, as_of: int | None = None) -> DataFrame:
    jl = events.where(F.col("kind").isin("join", "leave")).select("seq", "actor", "kind")
    return jl if as_of is None else jl.where(F.col("seq") <= as_of)


def active_members(events: DataFrame, as_of: int | None = None) -> DataFrame:
    """Members after the last kept event, with the seq of the join that began their membership.

    A member is an actor whose last join is after its last leave; the current
    membership began at the first join after that leave. Both are aggregates,
    so hot actors combine map-side; the join between them is salted.
    """
    jl = membership_events(events, as_of)
    last_leave = jl.groupBy("actor").agg(F.max(F.when(F.col("kind") == "leave", F.col("seq"))).alias("last_leave"))
    joins = jl.where(F.col("kind") == "join")
    after = skew_join(joins, last_leave, "actor",
                      condition=F.col("s.last_leave").isNull() | (F.col("b.seq") > F.col("s.last_leave")),
                      salt_from="seq")
    return after.groupBy(F.col("b.actor").alias("member")).agg(F.min(F.col("b.seq")).alias("joined_seq"))


def member_count_history(events: DataFrame) -> DataFrame:
    """After every join or leave event: whether it changed membership, and the member count."""
    jl = membership_events(events)
    with_prev = keyed_previous(jl, "actor", "seq", ["kind"])
    was = F.coalesce(F.col("prev_kind") == "join", F.lit(False))
    now = F.col("kind") == "join"
    changed = with_prev.withColumn("changed", was != now)
    step = F.when(F.col("changed") & now, 1).when(F.col("changed"), -1).otherwise(0)
    counted = running_total(changed, [F.col("seq")], step, "n_members")
    return counted.select("seq", "actor", "kind", "changed", "n_members")
