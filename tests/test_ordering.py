"""The latest state before each event against a search of all states."""

from __future__ import annotations

import datetime
import random

from tests.helpers import spark_rows
from tributary.operators.ordering import with_latest_before

START = datetime.datetime(2026, 3, 1)


def test_latest_before_equals_a_search(spark):
    draw = random.Random(3)
    at = lambda: START + datetime.timedelta(minutes=draw.randrange(600))
    states = [(draw.choice(["a", "a", "a", "b", "c", None]), at(), i % 7, f"s{i}") for i in range(120)] + [("a", None, 1, "never")]
    events = [(i, draw.choice(["a", "a", "a", "b", "d", None]), at()) for i in range(150)] + [(990, "a", None), (991, "c", START - datetime.timedelta(days=9))]
    found = with_latest_before(
        spark.createDataFrame(events, "id int, k string, t timestamp"), spark.createDataFrame(states, "k string, since timestamp, n int, name string"),
        ["k"], "t", "since", ["n"], "state", span_seconds=1800,
    )
    want = []
    for i, k, t in events:
        fits = [(s, n, name) for key, s, n, name in states if k is not None and key == k and t and s and s <= t]
        want.append((i, k, t, *max(fits, default=(None, None, None))))
    assert spark_rows(found.select("id", "k", "t", "state.since", "state.n", "state.name")) == spark_rows(spark.createDataFrame(want, "id int, k string, t timestamp, since timestamp, n int, name string"))
