"""Queries over the coordination log (table ``coord_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.operators import coordination as ops
from cairn.session import read_table

# The inbox shown by the inbox query: a subscriber of the busiest topic.
INBOX_SUBSCRIBER, INBOX_TOPIC = "sub-hot-1", "alerts"


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "coord_events")


def topic_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.deliveries(events(spark, data_dir))


def subscriber_inbox(spark: SparkSession, data_dir: str, subscriber: str = INBOX_SUBSCRIBER,
                     topic: str = INBOX_TOPIC) -> DataFrame:
    return ops.inbox(events(spark, data_dir), subscriber, topic)


def message_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.fanout(events(spark, data_dir))


def active_members(spark: SparkSession, data_dir: str, as_of: int | None = None) -> DataFrame:
    return ops.active_members(events(spark, data_dir), as_of)


def member_count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.member_count_history(events(spark, data_dir))


COORD_CTE = """
WITH subs AS (
  SELECT topic, actor AS subscriber, min(seq) AS sub_seq FROM coord_events
  WHERE kind = 'subscribe' AND topic IS NOT NULL GROUP BY topic, actor
), msgs AS (
  SELECT seq, topic, payload FROM coord_events WHERE kind = 'publish'
), jl AS (
  SELECT seq, actor, kind FROM coord_events WHERE kind IN ('join', 'leave')
)
"""

TOPIC_DELIVERIES_SQL = COORD_CTE + """
SELECT s.subscriber, m.topic, m.seq, m.payload FROM msgs m JOIN subs s ON s.topic = m.topic AND s.sub_seq < m.seq
"""

SUBSCRIBER_INBOX_SQL = COORD_CTE + """
SELECT CAST(row_number() OVER (ORDER BY m.seq) AS BIGINT) AS position, m.seq, m.payload
FROM msgs m JOIN subs s ON s.topic = m.topic AND s.sub_seq < m.seq
WHERE s.subscriber = 'sub-hot-1' AND m.topic = 'alerts'
"""

MESSAGE_FANOUT_SQL = COORD_CTE + """
SELECT m.seq, m.topic, CAST(count(s.subscriber) AS BIGINT) AS n_recipients
FROM msgs m LEFT JOIN subs s ON s.topic = m.topic AND s.sub_seq < m.seq
GROUP BY m.seq, m.topic
"""

ACTIVE_MEMBERS_SQL = COORD_CTE + """
, ll AS (SELECT actor, max(seq) FILTER (WHERE kind = 'leave') AS last_leave FROM jl GROUP BY actor)
SELECT j.actor AS member, min(j.seq) AS joined_seq
FROM jl j JOIN ll USING (actor)
WHERE j.kind = 'join' AND (ll.last_leave IS NULL OR j.seq > ll.last_leave)
GROUP BY j.actor
"""

MEMBER_COUNT_HISTORY_SQL = COORD_CTE + """
, x AS (SELECT *, lag(kind) OVER (PARTITION BY actor ORDER BY seq) AS prev FROM jl)
, y AS (SELECT seq, actor, kind, (coalesce(prev, 'leave') = 'join') <> (kind = 'join') AS changed FROM x)
SELECT seq, actor, kind, changed,
       CAST(sum(CASE WHEN changed AND kind = 'join' THEN 1 WHEN changed THEN -1 ELSE 0 END)
            OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS n_members
FROM y
"""
