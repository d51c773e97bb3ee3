"""Requests sent several times are inserted once; all requests are made up for the test."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from helpers import departments_df, employee, jobs_df, requests_df
from hirebook.sources.warehouse import Warehouse
from hirebook.streaming.insert_once import request_receipts, run_insert_once

SALES = (1, "departments", [{"department_name": "Sales"}, {"department_name": "Legal"}], 0)
BLANK = (2, "departments", [{"department_name": " "}], 1)
EMPTY = (3, "jobs", [], 2)
STAFF = (4, "employees", [employee("Ana"), employee("Bo"), employee("Cy")], 3)
CLERK = (5, "jobs", [{"job_title": "Clerk"}], 4)


def _arrive(spark, tmp_dir, rows):
    requests_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/inbox")


def _receipts(spark, wh):
    return sorted(tuple(r) for r in request_receipts(spark, wh).collect())


def test_copies_are_answered_with_the_first_receipt(spark, tmp_dir):
    wh = Warehouse(spark, f"{tmp_dir}/wh")
    wh.append("departments", departments_df(spark, [(12, "Existing")]))
    dims = departments_df(spark, [(1, "D")]), jobs_df(spark, [(1, "J")])
    assert _receipts(spark, wh) == []

    def crash(batch_id):
        if batch_id == 1:
            raise RuntimeError("simulated crash after the write")

    _arrive(spark, tmp_dir, [SALES, SALES, BLANK, STAFF])
    run_insert_once(spark, wh, f"{tmp_dir}/inbox", *dims, f"{tmp_dir}/ckpt", after_batch=crash)
    _arrive(spark, tmp_dir, [STAFF, EMPTY, SALES, BLANK, CLERK, CLERK])
    with pytest.raises(StreamingQueryException):
        run_insert_once(spark, wh, f"{tmp_dir}/inbox", *dims, f"{tmp_dir}/ckpt", after_batch=crash)
    run_insert_once(spark, wh, f"{tmp_dir}/inbox", *dims, f"{tmp_dir}/ckpt")

    assert _receipts(spark, wh) == [
        (1, "departments", 3, "ok", 2, 13), (2, "departments", 2, "rejected", 0, None), (3, "jobs", 1, "ok", 0, None),
        (4, "employees", 2, "ok", 3, 1), (5, "jobs", 2, "ok", 1, 1)]
    assert sorted(tuple(r) for r in wh.read("departments").collect()) == [(12, "Existing"), (13, "Sales"), (14, "Legal")]
    assert sorted((r.employee_id, r.name) for r in wh.read("hired_employees").collect()) == [(1, "Ana"), (2, "Bo"), (3, "Cy")]
    assert [tuple(r) for r in wh.read("jobs").collect()] == [(1, "Clerk")]


def test_forgotten_requests_are_taken_again(spark, tmp_dir):
    wh = Warehouse(spark, f"{tmp_dir}/wh")
    dims = departments_df(spark, [(1, "D")]), jobs_df(spark, [(1, "J")])
    late = (6, "jobs", [{"job_title": "Guard"}], 90)
    for rows in ([CLERK], [CLERK, late], [CLERK, late]):
        _arrive(spark, tmp_dir, rows)
        run_insert_once(spark, wh, f"{tmp_dir}/inbox", *dims, f"{tmp_dir}/ckpt", forget_after=timedelta(hours=1))
    assert _receipts(spark, wh) == [(5, "jobs", 1, "ok", 1, 3), (5, "jobs", 2, "ok", 1, 1), (6, "jobs", 2, "ok", 1, 2)]
