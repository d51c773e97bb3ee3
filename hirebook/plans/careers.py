"""Employees over time: departments and jobs after each change, headcounts, and the pace and level of hiring."""

from __future__ import annotations

import sys
from math import log

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirebook.plans.reports import hires_moving_average
from hirebook.session import shuffle_partitions, store

# Executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _periods(hires: DataFrame, changes: DataFrame) -> DataFrame:
    """Employment periods with ``employment``, a number that tells apart equal employee ids.

    Windows run over the events of one employment, which are few however many employees there are.
    """
    employments = store(hires.where("employee_id IS NOT NULL AND hire_date IS NOT NULL").distinct().withColumn(
        "employment", F.monotonically_increasing_id()), "employments")
    wanted = changes.where("kind IN ('transfer', 'leave')").select(
        "employee_id", "change_id", F.col("changed_at").alias("at"), (F.col("kind") == "leave").alias("leave"),
        F.col("department_id").alias("to_department"), F.col("job_id").alias("to_job"))
    applied = employments.select("employee_id", "employment", "hire_date").join(wanted, "employee_id").where("at >= hire_date").select(
        "employment", "at", F.lit(1).alias("step"), "change_id", "leave", "to_department", "to_job")
    started = employments.select("employment", F.col("hire_date").alias("at"), F.lit(0).alias("step"), F.lit(None).cast("bigint").alias("change_id"),
                                 F.lit(False).alias("leave"), F.col("department_id").alias("to_department"), F.col("job_id").alias("to_job"))
    order = Window.partitionBy("employment").orderBy("at", "step", "change_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = started.unionAll(applied).select(
        "*", F.coalesce(F.count_if("leave").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("left_before"),
        *[F.last(f"to_{c}", ignorenulls=True).over(so_far).alias(f"{c}_id") for c in ("department", "job")],
    ).where("left_before = 0").withColumn("until", F.lead("at").over(order))
    lasting = states.where("NOT leave AND (until IS NULL OR until > at)")
    same = F.lit(True)
    for c in ("department_id", "job_id"):
        same = same & F.lag(c).over(order).eqNullSafe(F.col(c))
    first = F.lag("at").over(order).isNull()
    runs = lasting.withColumn("new", (first | ~same).cast("int")).withColumn("run", F.sum("new").over(so_far))
    merged = runs.groupBy("employment", "run", "department_id", "job_id").agg(
        F.min("at").alias("valid_from"), F.when(F.count_if(F.col("until").isNull()) == 0, F.max("until")).alias("valid_to"))
    return merged.join(employments.select("employment", "employee_id", "name", "hire_date"), "employment")


def employment_periods(hires: DataFrame, changes: DataFrame) -> DataFrame:
    """One row for each employment and unbroken time in the same department and job.

    An employment is a distinct hire with an id and a date.  Transfers and the first leave from that date on apply to
    it, in order of time and entry; a transfer keeps what it doesn't name.  ``valid_to`` isn't included and is null
    while the period lasts.
    """
    return _periods(hires, changes).select("employee_id", "name", "hire_date", "department_id", "job_id", "valid_from", "valid_to")


def headcount_by_quarter(hires: DataFrame, changes: DataFrame) -> DataFrame:
    """Hires, departures, moves and headcount of every department and quarter, quarters without events included."""
    order = Window.partitionBy("employment").orderBy("run")
    steps = store(_periods(hires, changes), "periods").select(
        "department_id", "valid_from", "valid_to", F.lag("run").over(order).alias("earlier"), F.lead("run").over(order).alias("later"),
        F.lag("department_id").over(order).alias("came_from"), F.lead("department_id").over(order).alias("went_to"))
    first, last = F.col("earlier").isNull(), F.col("later").isNull()
    event = {
        "hired": (first, "valid_from"), "departed": (last & F.col("valid_to").isNotNull(), "valid_to"),
        "moved_in": (~first & ~F.col("came_from").eqNullSafe(F.col("department_id")), "valid_from"),
        "moved_out": (~last & ~F.col("went_to").eqNullSafe(F.col("department_id")), "valid_to")}
    found = steps.where("department_id IS NOT NULL").select("department_id", F.explode(F.array(*[
        F.when(c, F.struct(F.lit(k).alias("kind"), (F.year(at) * 4 + F.quarter(at) - 1).alias("q"))) for k, (c, at) in event.items()])).alias("e"))
    counts = found.where("e IS NOT NULL").groupBy("department_id", "e.q").agg(
        *[F.count_if(F.col("e.kind") == k).alias(k) for k in event])
    # One row per department and quarter from here on.
    spans = counts.groupBy("department_id").agg(F.min("q").alias("lo"), F.max("q").alias("hi"))
    full = spans.select("department_id", F.explode(F.sequence("lo", "hi")).alias("q")).join(counts, ["department_id", "q"], "left").fillna(0, list(event))
    net = F.col("hired") + F.col("moved_in") - F.col("departed") - F.col("moved_out")
    until_now = Window.partitionBy("department_id").orderBy("q").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return full.select("department_id", F.floor(F.col("q") / 4).cast("int").alias("year"), (F.col("q") % 4 + 1).cast("int").alias("quarter"),
                       *event, F.sum(net).over(until_now).alias("headcount"))


def time_between_hires(hires: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of the seconds between successive hires of a department.

    Repeated rows count once.  A department may hold a large part of all hires, so no task sorts a whole one: hires
    are range-partitioned by department and date, and only the first and last date of each part are compared across
    parts.  The percentiles come from mergeable sketches with a rank error of ``1 / accuracy``.
    """
    dated = hires.where("department_id IS NOT NULL AND hire_date IS NOT NULL").distinct()
    ranged = dated.select("department_id", F.unix_micros("hire_date").alias("at"), "employee_id").repartitionByRange(
        shuffle_partitions(hires.sparkSession), "department_id", "at", "employee_id")
    ranged = store(ranged.select("department_id", "at", F.spark_partition_id().alias("part")), "dated-hires")
    inside = Window.partitionBy("part", "department_id").orderBy("at")
    within = ranged.select("department_id", (F.col("at") - F.lag("at").over(inside)).alias("gap"))
    ends = ranged.groupBy("department_id", "part").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    between = ends.select("department_id", (F.col("first") - F.lag("last").over(Window.partitionBy("department_id").orderBy("part"))).alias("gap"))
    points = F.percentile_approx("gap", [0.5, 0.9, 0.99], accuracy)
    found = within.unionAll(between).where("gap IS NOT NULL").groupBy("department_id").agg(F.count("gap").alias("gaps"), points.alias("p"))
    return found.select("department_id", "gaps", *[(F.get("p", F.lit(i)) / 1e6).alias(c) for i, c in enumerate(("p50", "p90", "p99"))])


def level_runs(hired: list[int], penalty: float = 4.0) -> list[int]:
    """Where runs of a steady level start, so that the counts are most likely for the number of runs.

    A run costs ``penalty`` times the logarithm of the number of quarters, less what its own mean explains.  Of equally
    good splits the one with fewer runs wins, then the one whose first differing run starts earlier.
    """
    n, sums = len(hired), np.concatenate(([0], np.cumsum(hired)))
    cost, runs, after = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        s = sums[ends] - sums[i]
        total = penalty * log(n) - 2 * s * np.log(np.maximum(s, 1) / (ends - i)) + cost[ends]
        least = total.min()
        equal = ends[total <= least + 1e-9 * abs(least)]
        after[i] = equal[np.argmin(runs[equal])]
        cost[i], runs[i] = total[after[i] - i - 1], runs[after[i]] + 1
    starts = [0]
    while after[starts[-1]] < n:
        starts.append(int(after[starts[-1]]))
    return starts


def hiring_level_shifts(hires: DataFrame, departments: DataFrame, penalty: float = 4.0) -> DataFrame:
    """Quarters in which a department's hiring moved to another lasting level, with the mean hires before and after."""
    def shifts(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["year", "quarter"])
        hired = group["hired"].tolist()
        starts = [*level_runs(hired, penalty), len(hired)]
        means = [sum(hired[a:b]) / (b - a) for a, b in zip(starts, starts[1:])]
        rows = group.iloc[starts[1:-1]][["department_id", "department_name", "year", "quarter"]]
        return rows.assign(level_before=means[:-1], level_after=means[1:])

    # A group has one row per quarter, not per hire.
    return hires_moving_average(hires, departments).groupBy("department_id", "department_name").applyInPandas(
        shifts, "department_id bigint, department_name string, year int, quarter int, level_before double, level_after double")
