"""Repaired ids, recovered requests, double loads and staged files."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from helpers import departments_df, employee, hires_df, jobs_df, requests_df
from hirebook.operators import validation as val
from hirebook.plans import history_load as hl
from hirebook.plans import ingest, repair
from hirebook.schemas import API_REQUESTS, LOAD_MANIFEST, SOURCE_LINES
from hirebook.sources.requests import decode_requests, parse_body
from hirebook.sources.warehouse import Warehouse

SENDERS = "request_id bigint, client_id string, employee_ids array<bigint>"


@pytest.fixture()
def dims(spark):
    return departments_df(spark, [(1, "Sales"), (2, "Legal")]), jobs_df(spark, [(1, "Analyst")])


def _decoded(spark, rows):
    return decode_requests(requests_df(spark, rows))


def test_repaired_ids_are_unique_and_stay(spark, tmp_dir):
    day = dt.datetime(2021, 5, 1)
    wh = Warehouse(spark, f"{tmp_dir}/wh")
    rows = [(7, f"Batch {i}", day, 1, 1) for i in range(5)] + [(7, "Batch 0", day, 1, 1), (2, "Own", None, None, 1)]
    rows += [(None, "No id", day, 1, 1)] * 2 + [(None, None, None, None, None)]
    wh.append("hired_employees", hires_df(spark, rows))
    out = repair.repair_employee_ids(spark, wh).collect()
    assert len(out) == 8
    assert sorted(r.employee_id for r in out) == [2, 7, *range(8, 14)]
    assert all(r.employee_id == r.old_employee_id or r.employee_id >= 8 for r in out)
    again = repair.repair_employee_ids(spark, wh).collect()
    assert all(r.employee_id == r.old_employee_id for r in again)
    assert {(r.employee_id, r.name) for r in again} == {(r.employee_id, r.name) for r in out}


def test_an_empty_table_needs_no_repair(spark, tmp_dir):
    assert repair.repair_employee_ids(spark, Warehouse(spark, f"{tmp_dir}/wh")).collect() == []


def test_recovered_requests_are_accepted(spark, tmp_dir, dims):
    rows = [
        (1, "employees", [employee(name=' "Ana"\n'), employee(department_id=9), employee(name="Bo"), employee(name="Cy"), 5], 1),
        (1, "employees", [employee(name=' "Ana"\n'), employee(department_id=9), employee(name="Bo"), employee(name="Cy"), 5], 1),
        (2, "employees", [employee()], 2),
        (3, "employees", "not json", 3),
        (4, "departments", [{"department_name": ""}, {"department_name": "X"}], 4),
    ]
    v = val.validate(_decoded(spark, rows), *dims)
    got = repair.recover_rejected_employees(spark, v, f"{tmp_dir}/out", max_records=2)
    assert sorted((r.request_id, r.pos, r.batch_no, r.name) for r in got.records.collect()) == [
        (1, 0, 1, ' "Ana"\n'), (1, 2, 1, "Bo"), (1, 3, 2, "Cy")]
    assert {(r.request_id, r.pos, r.rule) for r in got.quarantine.collect()} == {(1, 1, "department"), (1, 4, "type")}
    bodies = {r.batch_no: r.body for r in got.bodies.collect()}
    assert [e["name"] for e in json.loads(bodies[1])] == [' "Ana"\n', "Bo"]
    new = spark.createDataFrame([(10 + n, "employees", dt.datetime(2025, 1, 1), b) for n, b in bodies.items()], API_REQUESTS)
    run = ingest.apply_requests(spark, Warehouse(spark, f"{tmp_dir}/wh"), new, *dims, endpoints=["employees"])
    assert sorted(r.label for r in run.log.collect()) == [' "Ana"\n', "Bo", "Cy"]


def test_rejects_by_field(spark, dims):
    bad = [employee(name=""), employee(name=" "), employee(department_id=9)]
    rows = [(1, "employees", bad, 1), (1, "employees", bad, 1), (2, "employees", [], 2), (3, "jobs", "{", 3)]
    senders = spark.createDataFrame([(1, "north", None), (2, "North", [1])], SENDERS)
    got = {(r.client_id, r.endpoint, r.rule, r.field): (r.records, r.requests)
           for r in val.rejects_by_field(val.validate(_decoded(spark, rows), *dims), senders).collect()}
    assert got == {
        ("north", "employees", "blank", "name"): (4, 2),
        ("north", "employees", "department", "department_id"): (2, 2),
        ("North", "employees", "batch_size", None): (0, 1),
        (None, "jobs", "payload", None): (0, 1),
    }


def test_ids_in_history_and_requests(spark, dims):
    history = spark.createDataFrame(
        [("b.csv", 5), ("a.csv", 5), ("a.csv", 5), ("a.csv", 6), ("a.csv", 7), ("a.csv", None)],
        "file_name string, employee_id bigint")
    rows = [(1, "employees", [employee(employee_id="5.0"), employee(employee_id=5)], 1),
            (2, "employees", [employee(employee_id=6, job_id=99), employee(employee_id=7.5)], 2),
            (3, "jobs", [{"job_title": "X", "employee_id": 7}], 3)]
    senders = spark.createDataFrame([(2, "c", [5, None]), (3, "c", [7]), (9, "c", [7])], SENDERS)
    decoded = _decoded(spark, rows)
    got = repair.history_vs_inserted_overlap(history, decoded, senders, val.validate(decoded, *dims)).collect()
    assert sorted((r.employee_id, r.files, r.history_rows, r.request_ids, r.inserted) for r in got) == [
        (5, ["a.csv", "b.csv"], 3, [1, 2], True), (6, ["a.csv"], 1, [2], False)]


def test_staged_values_keep_their_line_breaks(spark, tmp_dir):
    manifest = spark.createDataFrame(
        [("e.csv", "hired_employees", ["employee_id", "name"]), ("j.csv", "jobs", ["job_id", "job_title"])],
        "file_name string, destination string, headers array<string>")
    names = ["plain", "line\nfeed", "carriage\rreturn", "both\r\nof them", 'quote"d, too']
    lines = [("e.csv", i, f'{i},"{n}"'.replace('e"d', 'e""d')) for i, n in enumerate(names, 1)] + [("j.csv", 1, "1,Clerk")]
    scan = hl.scan_history(manifest, spark.createDataFrame(lines, "file_name string, line_no bigint, text string")).stored()
    hl.write_staged(scan, f"{tmp_dir}/staged")
    back = hl.load_staged(spark, f"{tmp_dir}/staged", "hired_employees")
    assert sorted((r.employee_id, r.name) for r in back.collect()) == list(enumerate(names, 1))


@pytest.mark.parametrize("encoding", ["UTF-8", "ISO-8859-1"])
def test_staged_columns_are_found_by_name(spark, tmp_dir, encoding):
    headers = {"a.csv": ["name", "job_id", "employee_id", "hire_date", "department_id"],
               "b.csv": ["employee_id", "name", "hire_date", "department_id", "job_id"]}
    manifest = spark.createDataFrame([(f, "hired_employees", h) for f, h in headers.items()], LOAD_MANIFEST)
    lines = spark.createDataFrame([("a.csv", 1, "Añá,3.0,7,2021-07-27,2"), ("b.csv", 1, "8,Bo,bad,,3")], SOURCE_LINES)
    scan = hl.scan_history(manifest, lines).stored()
    hl.write_staged(scan, f"{tmp_dir}/staged", encoding)
    back = hl.load_staged(spark, f"{tmp_dir}/staged", "hired_employees", encoding)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, hl.load_employees(scan).drop("line_no").collect())) == [
        ("a.csv", 7, "Añá", dt.datetime(2021, 7, 27), 2, 3), ("b.csv", 8, "Bo", None, None, 3)]


def test_next_id_reads_each_commit_once(spark, tmp_dir, monkeypatch):
    wh = Warehouse(spark, f"{tmp_dir}/wh")
    wh.append("jobs", jobs_df(spark, [(4, "A")]), "one")
    wh.append("jobs", jobs_df(spark, [(9, "B")]), "two")
    assert (wh.next_id("jobs"), wh.next_id("jobs", exclude_commit="two")) == (10, 5)
    seen = []
    inner = wh._highest_ids
    monkeypatch.setattr(wh, "_highest_ids", lambda *a: seen.append(inner(*a)) or seen[-1])
    wh.append("jobs", jobs_df(spark, [(None, "C"), (11, "D")]), "three")
    assert wh.next_id("jobs") == 12
    assert seen == [{"commit=three": 11}]


def test_bodies_may_nest_deeply():
    assert parse_body("[" * 20_000 + "]" * 20_000)[0] == "array"
    assert parse_body('{"a":' * 20_000 + "1" + "}" * 20_000)[0] == "not_array"
    assert parse_body("[" * 20_000 + "]" * 19_999)[0] == "invalid_json"
