"""Sessions, audiences, plans at use, active sets and fact versions on small made-up rows."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from metricseal.operators import active_sets as sets
from metricseal.operators import fact_versions as versions
from metricseal.operators import usage_history as hist
from metricseal.sources.storage import store

DAY = dt.date(2026, 1, 1)
FACT = "user_id long, date_day date, is_active int, storage_bytes_day long"


def at(minutes):
    return dt.datetime(2026, 1, 1, 23, 0) + dt.timedelta(minutes=minutes)


def test_sessions_run_across_slots_and_midnight(spark):
    times = {1: [0, 30, 60, 90.001, 119], 2: [5], 3: [0, 0, 29]}
    events = [(10 * user + i, user, at(m)) for user, all_ in times.items() for i, m in enumerate(all_)]
    rows = spark.createDataFrame([*events, events[0], (99, None, at(1))], "event_id long, user_id long, event_ts timestamp_ntz")
    got = sorted(map(tuple, hist.usage_sessions(rows).collect()))
    assert got == [(1, at(0), at(60), 3), (1, at(90.001), at(119), 2), (2, at(5), at(5), 1), (3, at(0), at(29), 3)]


def fact_rows(spark, seed=1):
    draw = random.Random(seed)
    rows = {(u, DAY + dt.timedelta(days=draw.randint(0, 120))): draw.choice([None, 0, 5, 10**12]) for u in range(1, 60) for _ in range(u % 7)}
    rows[None, DAY] = 3
    return [(u, d, 1, b) for (u, d), b in rows.items()]


def test_audience_bridge_equals_counting_every_window(spark):
    rows = fact_rows(spark)
    got = hist.active_user_movements(spark.createDataFrame(rows, FACT)).collect()
    days = sorted({d for _, d, *_ in rows})
    assert [r.date_day for r in got] == [days[0] + dt.timedelta(days=i) for i in range((days[-1] - days[0]).days + 1)]
    before = set()
    for r in got:
        now = {u for u, d, *_ in rows if u is not None and 0 <= (r.date_day - d).days < 28}
        new = {u for u in now if min(d for v, d, *_ in rows if v == u) == r.date_day}
        assert tuple(r)[1:] == (len(before), len(new), len(now - before - new), len(before - now), len(now))
        before = now


def test_plan_at_use_takes_the_last_charge(spark):
    usage = [(u, DAY + dt.timedelta(days=d), 1, 1) for u in (1, 2, None) for d in (0, 5, 6, 40)]
    charges = [
        (7, 1, "Pro ", DAY + dt.timedelta(days=5)), (9, 1, None, DAY + dt.timedelta(days=5)), (8, 1, "plus", DAY + dt.timedelta(days=5)),
        (10, 1, " TEAM", DAY + dt.timedelta(days=30)), (11, None, "pro", DAY), (7, 1, "Pro ", DAY + dt.timedelta(days=5)),
    ]
    charges = spark.createDataFrame(charges, "subscription_id long, user_id long, plan_id string, period_month date")
    got = {(r.user_id, (r.date_day - DAY).days): r.plan for r in hist.plan_at_use(spark.createDataFrame(usage, FACT), charges).collect()}
    want = {(u, d): "free" for u in (1, 2, None) for d in (0, 5, 6, 40)}
    assert got == want | {(1, 5): "unknown", (1, 6): "unknown", (1, 40): "team"}


def test_active_sets_take_new_users_and_answer_any_period(spark, tmp_path):
    rows = fact_rows(spark)
    cut = DAY + dt.timedelta(days=60)
    early, late = (spark.createDataFrame([r for r in rows if (r[1] < cut) == is_early], FACT) for is_early in (True, False))
    known = store(spark, sets.number_users(early), str(tmp_path / "known"))
    added = store(spark, sets.number_users(late, known), str(tmp_path / "added"))
    numbers = known.unionByName(added)
    assert numbers.count() == numbers.select("number").distinct().count() == len({r[0] for r in rows} - {None})
    # Days stored before the new users came are left as they are.
    path = str(tmp_path / "sets")
    store(spark, sets.daily_active_sets(early, known), path, ["date_day"])
    sets.daily_active_sets(late, numbers).write.mode("append").partitionBy("date_day").parquet(path)
    stored = spark.read.parquet(path)
    for start, end in ((0, 1), (3, 50), (40, 90), (0, 500), (300, 400)):
        first, last = DAY + dt.timedelta(days=start), DAY + dt.timedelta(days=end)
        want = len({u for u, d, *_ in rows if u is not None and first <= d < last})
        assert sets.active_users_between(stored, first, last).first().active_users == want


def test_one_changed_row_is_found_by_reading_its_branch(spark, tmp_path):
    rows = [(u, DAY + dt.timedelta(days=d), 1, u * d) for u in range(300) for d in range(5)] + [(None, DAY, 1, None)]
    changed = [r if r[:2] != (17, DAY + dt.timedelta(days=3)) else (*r[:3], None) for r in rows]
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    versions.write_version(spark.createDataFrame(rows, FACT), old)
    versions.write_version(spark.createDataFrame(changed, FACT), new)
    assert versions.compare_versions(spark, old, old).count() == 0
    found = versions.compare_versions(spark, old, new)
    assert [tuple(r) for r in found.collect()] == [(17, DAY + dt.timedelta(days=3), "changed", 51, None)]
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    scans = [line for line in plan if "FileScan" in line and "storage_bytes_day" in line]
    assert scans and all("= 2026-01-04)], PushedFilters: [IsNotNull(branch), EqualTo(branch," in line for line in scans)


def test_version_changes_swap_with_the_versions(spark, tmp_path):
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    versions.write_version(spark.createDataFrame(fact_rows(spark, 1), FACT), old)
    versions.write_version(spark.createDataFrame(fact_rows(spark, 2), FACT), new)
    there = {tuple(r) for r in versions.compare_versions(spark, old, new).collect()}
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert there and {(u, d, swap[c], b, a) for u, d, c, a, b in there} == {tuple(r) for r in versions.compare_versions(spark, new, old).collect()}
    # Applying the changes to the old version gives the new one.
    state = {r[:2]: r[3] for r in fact_rows(spark, 1)}
    for user, day, change, _, now in there:
        state.pop((user, day), None)
        if change != "removed":
            state[user, day] = now
    assert state == {r[:2]: r[3] for r in fact_rows(spark, 2)}
