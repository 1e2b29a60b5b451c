"""Capped, ordered publishing of change-feed events, against a brute-force selection."""

from __future__ import annotations

import datetime

from tests.helpers import spark_rows
from tributary.plans.feed import jobs as feed


def test_publish_selects_earliest_qualifying_events(spark, scratch):
    kinds = ["message", "error", "keepalive", None, "Message"]
    # Made-up feed events: every kind, empty and NULL data, sequence numbers out of order.
    rows = []
    for i in range(60):
        seq = (i * 37) % 61
        data = None if i % 7 == 0 else ("" if i % 5 == 0 else f'{{"n": {i}}}')
        rows.append((seq, kinds[i % len(kinds)], data, str(i), datetime.datetime(2026, 3, 1)))
    df = spark.createDataFrame(rows, "seq bigint, event string, data string, event_id string, received_at timestamp")
    want = sorted((s, d) for s, e, d, _, _ in rows if e == "message" and d)[:4]
    feed.publish(feed.events_to_publish(df, cap=4), scratch)
    published = spark.read.schema("seq BIGINT, value STRING").json(scratch)
    assert spark_rows(published) == want
    assert spark_rows(feed.events_to_publish(df, cap=1000)) == sorted(
        (s, d) for s, e, d, _, _ in rows if e == "message" and d
    )
