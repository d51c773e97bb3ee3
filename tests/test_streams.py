"""Streams: restart after a crash, a new checkpoint, live reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from helpers import departments_df, hires_df, jobs_df, requests_df
from hirebook.plans import reports
from hirebook.sources.warehouse import Warehouse
from hirebook.streaming import ingest_stream, report_stream


def _drop(spark, inbox, rows):
    requests_df(spark, rows).coalesce(1).write.mode("append").parquet(inbox)


def test_restart_after_crash_and_new_checkpoint(spark, tmp_dir):
    wh = Warehouse(spark, f"{tmp_dir}/wh")
    wh.append("departments", departments_df(spark, [(12, "Existing")]))
    dims = departments_df(spark, [(1, "D")]), jobs_df(spark, [(1, "J")])
    inbox = f"{tmp_dir}/inbox"
    for i in range(3):
        _drop(spark, inbox, [(i, "departments", [{"department_name": f"N{i}a"}, {"department_name": f"N{i}b"}], i)])

    def crash(batch_id, run):
        if batch_id == 1:
            raise RuntimeError("simulated crash after the write")

    with pytest.raises(StreamingQueryException):
        ingest_stream.run_validated_ingest(spark, wh, inbox, *dims, f"{tmp_dir}/ckpt", max_files_per_trigger=1,
                                           after_batch=crash)
    ingest_stream.run_validated_ingest(spark, wh, inbox, *dims, f"{tmp_dir}/ckpt", max_files_per_trigger=1)
    ids = sorted(r.department_id for r in wh.read("departments").collect())
    assert ids == [12, 13, 14, 15, 16, 17, 18]

    inbox2 = f"{tmp_dir}/inbox2"
    _drop(spark, inbox2, [(9, "departments", [{"department_name": "Late"}], 9)])
    ingest_stream.run_validated_ingest(spark, wh, inbox2, *dims, f"{tmp_dir}/ckpt2")
    rows = sorted((r.department_id, r.department_name) for r in wh.read("departments").collect())
    assert [i for i, _ in rows] == list(range(12, 20))
    assert rows[-1] == (19, "Late")
    log = sorted(r.new_id for r in ingest_stream.insert_log(spark, wh).collect())
    assert log == list(range(13, 20))


def test_reject_counts_stream(spark, tmp_dir):
    dims = departments_df(spark, [(1, "D")]), jobs_df(spark, [(1, "J")])
    inbox = f"{tmp_dir}/inbox"
    _drop(spark, inbox, [(1, "employees", [], 0), (2, "jobs", "[", 1)])
    _drop(spark, inbox, [(3, "employees", [], 2), (4, "jobs", [{"job_title": "ok"}], 3)])
    ingest_stream.run_reject_counts(spark, inbox, *dims, f"{tmp_dir}/ckpt", f"{tmp_dir}/counts",
                                    max_files_per_trigger=1)
    got = {(r.endpoint, r.rule): r.requests for r in ingest_stream.reject_counts(spark, f"{tmp_dir}/counts").collect()}
    assert got == {("employees", "batch_size"): 2, ("jobs", "payload"): 1}


def test_live_reports_equal_batch_reports(spark, tmp_dir):
    d = departments_df(spark, [(1, "Sales"), (2, "Legal"), (3, "Sales")])
    j = jobs_df(spark, [(1, "Analyst")])
    inbox = f"{tmp_dir}/hires"
    batches = [
        [(1, "A", dt.datetime(2021, 1, 5), 1, 1), (2, "B", dt.datetime(2021, 5, 5), 2, 1)],
        [(3, "C", dt.datetime(2021, 9, 5), 3, 1), (4, "D", dt.datetime(2020, 9, 5), 1, 1)],
        [(5, "E", dt.datetime(2021, 2, 5), 2, 1), (5, "E", dt.datetime(2021, 2, 5), 2, 1)],
    ]
    for b in batches:
        hires_df(spark, b).coalesce(1).write.mode("append").parquet(inbox)
    all_hires = hires_df(spark, [r for b in batches for r in b])
    report_stream.run_hires_by_quarter(spark, inbox, d, j, f"{tmp_dir}/c1", f"{tmp_dir}/r1", 2021,
                                       max_files_per_trigger=1)
    got = sorted(tuple(r) for r in report_stream.latest_result(spark, f"{tmp_dir}/c1", f"{tmp_dir}/r1").collect())
    assert got == sorted(tuple(r) for r in reports.hires_by_quarter(all_hires, d, j, 2021).collect())
    report_stream.run_departments_above_mean(spark, inbox, d, f"{tmp_dir}/c2", f"{tmp_dir}/r2", 2021,
                                             max_files_per_trigger=1)
    got = sorted(tuple(r) for r in report_stream.latest_result(spark, f"{tmp_dir}/c2", f"{tmp_dir}/r2").collect())
    assert got == sorted(tuple(r) for r in reports.departments_above_mean(all_hires, d, 2021).collect())
    assert got == [(2, "Legal", 3)]


def test_reports_restart_after_a_stop_behind_the_result(spark, tmp_dir):
    d, j = departments_df(spark, [(1, "Sales"), (2, "Legal")]), jobs_df(spark, [(1, "Analyst")])
    inbox, out = f"{tmp_dir}/hires", f"{tmp_dir}/out"
    for i, department in enumerate([1, 2, 2]):
        hires_df(spark, [(i, "A", dt.datetime(2021, 1, 5), department, 1)]).coalesce(1).write.mode("append").parquet(inbox)

    def stop(batch_id):
        if batch_id == 1:
            raise RuntimeError("simulated stop after the result is written")

    def quarters(ckpt, **more):
        report_stream.run_hires_by_quarter(spark, inbox, d, j, ckpt, f"{out}/quarter", max_files_per_trigger=1, **more)

    def top(ckpt, **more):
        report_stream.run_departments_above_mean(spark, inbox, d, ckpt, f"{out}/top", max_files_per_trigger=1, **more)

    for run, name, expected in ((quarters, "quarter", [("Legal", "Analyst", 2, 0, 0, 0), ("Sales", "Analyst", 1, 0, 0, 0)]),
                                (top, "top", [(2, "Legal", 2)])):
        first, second = f"{tmp_dir}/{name}-1", f"{tmp_dir}/{name}-2"
        with pytest.raises(StreamingQueryException):
            run(first, after_batch=stop)
        run(first)
        run(second)  # a new checkpoint counts anew, beside the results of the first
        for ckpt in (first, second):
            assert sorted(tuple(r) for r in report_stream.latest_result(spark, ckpt, f"{out}/{name}").collect()) == expected


def test_nothing_arrived_yet(spark, tmp_dir):
    inbox, counts = f"{tmp_dir}/inbox", f"{tmp_dir}/counts"
    wh = Warehouse(spark, f"{tmp_dir}/warehouse")
    wh.fs.mkdirs(inbox)
    dims = departments_df(spark, [(1, "A")]), jobs_df(spark, [(1, "B")])
    ingest_stream.run_validated_ingest(spark, wh, inbox, *dims, f"{tmp_dir}/ckpt")
    ingest_stream.run_reject_counts(spark, inbox, *dims, f"{tmp_dir}/ckpt2", counts)
    assert ingest_stream.insert_log(spark, wh).count() == 0 and ingest_stream.reject_counts(spark, counts).count() == 0
    requests_df(spark, [(1, "departments", [{"department_name": "New"}], 0), (2, "jobs", "{", 1)]).write.mode("append").parquet(inbox)
    before = ingest_stream.insert_log(spark, wh).schema
    ingest_stream.run_validated_ingest(spark, wh, inbox, *dims, f"{tmp_dir}/ckpt")
    assert ingest_stream.insert_log(spark, wh).schema == before
    assert [r.label for r in ingest_stream.insert_log(spark, wh).collect()] == ["New"]
