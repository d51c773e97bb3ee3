"""Employment periods, headcounts, gaps between hires and hiring levels against plain Python; all people are made up."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from helpers import departments_df, hires_df

from hirebook.plans import careers

CHANGES = "change_id bigint, employee_id bigint, changed_at timestamp, kind string, department_id bigint, job_id bigint"


def made_up(seed=14):
    rng = random.Random(seed)
    day = lambda: dt.datetime(2020, 1, 1) + dt.timedelta(days=30 * rng.randint(0, 24))
    hires = [(rng.choice([None, *range(1, 40)]), rng.choice(["Ana", None]), rng.choice([None, day(), day(), day()]), rng.choice([None, 1, 2, 3]), rng.choice([None, 1, 2]))
             for _ in range(70)]
    changes = [(i, rng.randint(1, 45), day(), rng.choice(["transfer", "transfer", "leave", "other"]), rng.choice([None, 1, 2, 3]), rng.choice([None, 1, 2]))
               for i in rng.sample(range(500), 150)]
    return hires + hires[:10], changes


def plain_periods(hires, changes):
    """A list of periods for each employment."""
    out = []
    for employee, name, hired, department, job in {h for h in hires if h[0] is not None and h[2]}:
        periods, since, end = [], hired, None
        for _, _, at, kind, d, j in sorted((c for c in changes if c[1] == employee and c[2] >= hired), key=lambda c: (c[2], c[0])):
            if kind == "other":
                continue
            periods.append((since, at, department, job))
            since = at
            if kind == "leave":
                end = at
                break
            department, job = d if d is not None else department, j if j is not None else job
        if end is None:
            periods.append((since, None, department, job))
        periods = [p for p in periods if p[0] != p[1]]
        merged = []
        for (d, j), run in itertools.groupby(periods, key=lambda p: p[2:]):
            run = list(run)
            merged.append((employee, name, hired, d, j, run[0][0], run[-1][1]))
        out.append(merged)
    return out


def quarter(t):
    return t.year * 4 + (t.month - 1) // 3


def test_periods_and_headcounts(spark):
    hires, changes = made_up()
    tables = hires_df(spark, hires), spark.createDataFrame(changes, CHANGES)
    periods = plain_periods(hires, changes)
    assert Counter(map(tuple, careers.employment_periods(*tables).collect())) == Counter(p for e in periods for p in e)
    events = defaultdict(Counter)
    for e in filter(None, periods):
        events[e[0][3], quarter(e[0][5])]["hired"] += 1
        if e[-1][6]:
            events[e[-1][3], quarter(e[-1][6])]["departed"] += 1
        for a, b in zip(e, e[1:]):
            if a[3] != b[3]:
                events[a[3], quarter(b[5])]["moved_out"] += 1
                events[b[3], quarter(b[5])]["moved_in"] += 1
    want = []
    for d in {d for d, _ in events if d is not None}:
        quarters = [q for x, q in events if x == d]
        for q in range(min(quarters), max(quarters) + 1):
            end = dt.datetime((q + 1) // 4, (q + 1) % 4 * 3 + 1, 1)
            there = sum(p[3] == d and p[5] < end and (p[6] is None or p[6] >= end) for e in periods for p in e)
            want.append((d, q // 4, q % 4 + 1, *(events[d, q][k] for k in ("hired", "departed", "moved_in", "moved_out")), there))
    assert sorted(map(tuple, careers.headcount_by_quarter(*tables).collect())) == sorted(want)
    assert careers.headcount_by_quarter(hires_df(spark, []), tables[1]).count() == 0


def test_time_between_hires(spark):
    rng = random.Random(15)
    start = dt.datetime(2020, 1, 1)
    rows = [(i, "Ana", start + dt.timedelta(seconds=rng.choice([0, 5, rng.randint(0, 10**6)])), rng.choice([7, 7, 7, 8, 9]), 1) for i in range(900)]
    rows += rows[:50] + [(1, "Bo", start, 10, 1), (1, "Bo", None, 7, 1), (1, "Bo", start, None, 1), (1, None, start, 11, None), (2, None, start, 11, None)]
    got = {r.department_id: r for r in careers.time_between_hires(hires_df(spark, rows)).collect()}
    assert set(got) == {7, 8, 9, 11}
    for d, r in got.items():
        dates = sorted(x[2] for x in set(rows) if x[3] == d and x[2])
        gaps = [(b - a).total_seconds() for a, b in zip(dates, dates[1:])]
        assert r.gaps == len(gaps)
        for p, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(g < value for g in gaps) <= (p + 0.01) * len(gaps) and sum(g <= value for g in gaps) >= (p - 0.01) * len(gaps)


def plain_runs(hired, penalty=4.0):
    n, best = len(hired), None
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            starts, cost = [0, *cuts], 0
            for a, b in zip(starts, [*cuts, n]):
                s = sum(hired[a:b])
                cost += penalty * math.log(n) - (2 * s * math.log(s / (b - a)) if s else 0)
            if best is None or cost < best[0] - 1e-9 * abs(best[0]):
                best = cost, starts
    return best[1]


def test_level_runs_are_the_cheapest():
    rng = random.Random(16)
    for _ in range(150):
        hired = [rng.choice([0, 1, 2, 20, 25, 60]) for _ in range(rng.randint(1, 9))]
        assert careers.level_runs(hired) == plain_runs(hired), hired
    assert careers.level_runs([5] * 40) == [0] and careers.level_runs([0] * 7) == [0]


def test_level_shifts(spark):
    days = [dt.datetime(2020, 1, 1)] * 2 + [dt.datetime(2020, 4, 1)] * 2 + [dt.datetime(2020, 7, 1)] * 40 + [dt.datetime(2020, 10, 1)] * 44
    hires = hires_df(spark, [(i, None, t, d, 1) for i, t in enumerate(days) for d in (1, 2)] + [(1, None, days[0], 3, 1)])
    got = careers.hiring_level_shifts(hires, departments_df(spark, [(1, "A"), (2, None), (3, "C")])).collect()
    assert sorted(map(tuple, got)) == [(1, "A", 2020, 3, 2.0, pytest.approx(42)), (2, None, 2020, 3, 2.0, pytest.approx(42))]
