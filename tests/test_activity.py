"""Activity readings: late-reading audit against brute force, windows, watermark, stream restarts."""

from __future__ import annotations

import datetime
import json
import os

from pyspark.sql import functions as F

from tests.helpers import rows_of, spark_rows
from tributary.operators.ordering import prefix_max_and_position, with_table_order
from tributary.plans.activity import jobs as activity
from tributary.streaming.run import StreamRunner

H = 3_600_000


def _brute_late(rows, lateness):
    out, best = [], None
    for pos, (index, gt, t) in enumerate(rows, start=1):
        if t is not None and best is not None and best - t > lateness:
            out.append((pos, index, gt, t, best - t))
        if t is not None:
            best = t if best is None else max(best, t)
    return out


def test_late_readings_match_brute_force_across_blocks(spark, scratch):
    # Made-up arrival times with late, NULL and equal values, spread over many small blocks.
    times = [10 * H, 11 * H, 2 * H, None, 12 * H, 9 * H, 8 * H + 1, 12 * H, 1, None, 15 * H, 11 * H + 59]
    rows = [(i, "walk" if i % 2 else None, t) for i, t in enumerate(times * 5)]
    spark.createDataFrame(rows, "Index bigint, gt string, Arrival_Time bigint").coalesce(1).write.parquet(scratch)
    ordered = with_table_order(spark.read.parquet(scratch))
    with_prev = prefix_max_and_position(ordered, "Arrival_Time", prev_max_col="__prev_max", block_rows=7)
    lag = F.col("__prev_max") - F.col("Arrival_Time")
    got = with_prev.where(lag > 3 * H).select("position", "Index", "gt", "Arrival_Time", lag.alias("lag_ms"))
    assert spark_rows(got) == rows_of(_brute_late(rows, 3 * H))
    assert spark_rows(activity.late_readings(ordered)) == rows_of(_brute_late(rows, 3 * H))


def test_hourly_windows_and_user_counts(spark):
    rows = [(1, "sit", 0), (1, "sit", H - 1), (1, "sit", H), (2, None, 25 * H + 5), (2, None, None)]
    df = spark.createDataFrame(rows, "Index bigint, gt string, Arrival_Time bigint")
    hourly = activity.hourly_label_counts(activity.with_event_time(df), watermark=None)
    t0 = datetime.datetime(1970, 1, 1)
    assert spark_rows(hourly) == rows_of(
        [
            (t0, t0 + datetime.timedelta(hours=1), "sit", 2, 0),
            (t0 + datetime.timedelta(hours=1), t0 + datetime.timedelta(hours=2), "sit", 1, 1),
            (t0 + datetime.timedelta(hours=25), t0 + datetime.timedelta(hours=26), None, 1, 1),
        ]
    )
    users = spark_rows(activity.user_label_counts(df))
    assert users == rows_of(
        [
            (1, "sit", 3, t0, t0 + datetime.timedelta(hours=1)),
            (2, None, 2, t0 + datetime.timedelta(hours=25, milliseconds=5), t0 + datetime.timedelta(hours=25, milliseconds=5)),
        ]
    )


def _json_files(folder, batches):
    os.makedirs(folder)
    for i, times in enumerate(batches):
        path = os.path.join(folder, f"part-{i}.json")
        with open(path, "w") as fh:
            for t in times:
                fh.write(json.dumps({"Arrival_Time": t, "Index": 1, "gt": "walk"}) + "\n")
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def test_closed_windows_with_watermark(spark, scratch):
    folder = scratch.removeprefix("file:") + "/json"
    # Made-up arrivals in three files; 1 hour is late once 10 hours were seen.
    _json_files(folder, [[0, 10 * H], [11 * H, 8 * H + 5, 1 * H], [12 * H]])
    closed = activity.activity_hourly_closed(spark, folder)
    starts = sorted(r["window_start"].hour for r in closed.collect())
    assert 0 in starts and 8 in starts
    assert all(r["window_end"] <= datetime.datetime(1970, 1, 1, 9) for r in closed.collect())
    complete = activity.activity_hourly(spark, folder)
    assert complete.count() == 6


def test_store_restart_adds_only_new_files(spark, scratch):
    folder = scratch.removeprefix("file:") + "/json"
    _json_files(folder, [[1, 2], [3]])
    layout = activity.ActivityLayout(scratch + "/layout", "activity")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS activity LOCATION '{scratch}/activity.db'")
    with StreamRunner(spark) as runner:
        first = activity.store_readings(runner, folder, layout)
        assert first.columns == ["Arrival_Time", "User_ID", "gt", "event_time"]
        assert first.count() == 3
        assert activity.store_readings(runner, folder, layout).count() == 3
    with open(os.path.join(folder, "part-9.json"), "w") as fh:
        fh.write(json.dumps({"Arrival_Time": 4, "Index": 2, "gt": None}) + "\n")
    with StreamRunner(spark) as runner:
        assert activity.store_readings(runner, folder, layout, schema=first.drop("event_time").withColumnRenamed("User_ID", "Index").schema).count() == 4


def _brute_sessions(rows, gap):
    out = []
    for user in sorted({u for u, _, _ in rows}):
        times = sorted((t, g) for u, t, g in rows if u == user and t is not None)
        groups, last = [], None
        for t, g in times:
            if last is None or t - last > gap:
                groups.append([])
            groups[-1].append((t, g))
            last = t
        for i, grp in enumerate(groups, start=1):
            counts = {}
            for _, g in grp:
                if g is not None:
                    counts[g] = counts.get(g, 0) + 1
            label = sorted(counts, key=lambda g: (-counts[g], g))[0] if counts else None
            t0 = datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=grp[0][0])
            t1 = datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=grp[-1][0])
            out.append((user, i, t0, t1, len(grp), label))
    return out


def test_sessions_match_brute_force(spark):
    gap = 1000
    # Made-up readings: exact-gap and gap+1 steps, equal times, far jumps, NULL times and labels.
    rows = [
        (1, 0, "sit"), (1, 1000, "sit"), (1, 2001, "walk"), (1, 2001, "walk"), (1, 2999, None),
        (1, 7000, None), (1, 7999, "bike"), (1, 8000, "sit"), (1, None, "sit"),
        (2, 5, "walk"), (2, 1006, "sit"), (2, 3000, "sit"), (2, 3500, "walk"), (2, 3999, "walk"), (2, 3999, "sit"),
    ]
    df = spark.createDataFrame(rows, "Index bigint, Arrival_Time bigint, gt string")
    got = spark_rows(activity.reading_sessions(df, gap_ms=gap))
    assert got == rows_of(_brute_sessions(rows, gap))


def test_counts_resume_and_report_growth(spark, scratch):
    # Made-up readings in two deliveries; a label first seen later, and readings without a label.
    schema = "Arrival_Time bigint, Index bigint, gt string"
    deliver = lambda labels: spark.createDataFrame([(H, 1, x) for x in labels], schema).write.mode("append").json(scratch + "/in")
    layout = activity.new_layout(spark)
    run = lambda: spark_rows(activity.activity_count_growth(spark, scratch + "/in", layout, spark.createDataFrame([], schema).schema))
    deliver(["sit", "sit", None])
    assert run() == rows_of([("sit", 0, 2, 2), (None, 0, 1, 1)])
    deliver(["sit", "walk", None])
    assert run() == rows_of([("sit", 2, 1, 3), ("walk", 0, 1, 1), (None, 1, 1, 2)])
    assert run() == rows_of([("sit", 3, 0, 3), ("walk", 1, 0, 1), (None, 2, 0, 2)])


def test_counts_of_an_earlier_run_go_on(spark, scratch):
    # Made-up readings in two deliveries, an hour apart.
    deliver = lambda hour: spark.createDataFrame([(hour * H, 1, "sit")], "Arrival_Time bigint, Index bigint, gt string").write.mode("append").json(scratch)
    layouts = [activity.new_layout(spark) for _ in range(2)]
    deliver(1)
    assert spark_rows(activity.activity_counts(spark, scratch, layout=layouts[0])) == [("sit", 1)]
    assert activity.activity_hourly(spark, scratch, layout=layouts[1]).count() == 1
    deliver(2)
    assert spark_rows(activity.activity_counts(spark, scratch, layout=layouts[0])) == [("sit", 2)]
    assert activity.activity_hourly(spark, scratch, layout=layouts[1]).count() == 2
    batches = os.listdir(layouts[0].checkpoint("label_counts").removeprefix("file:") + "/commits")
    assert {"0", "1"} <= set(batches)
