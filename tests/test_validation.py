"""Request rules on small submitted bodies, one rule at a time."""

from __future__ import annotations

import pandas as pd
import pytest

from helpers import departments_df, employee, jobs_df, requests_df
from hirebook.operators import validation as val
from hirebook.sources import requests as rq
from hirebook.sources.requests import decode_requests, malformed_requests, request_records


@pytest.fixture()
def dims(spark):
    return (departments_df(spark, [(1, "Sales"), (3, "Legal"), (None, "No id")]),
            jobs_df(spark, [(1, "Analyst"), (2, "Engineer")]))


def _validate(spark, dims, rows):
    decoded = decode_requests(requests_df(spark, rows))
    return val.validate(decoded, *dims)


def _receipts(spark, dims, rows):
    return {r.request_id: (r.status, r.rows, r.rule) for r in val.receipts(_validate(spark, dims, rows)).collect()}


def test_integer_fields(spark, dims):
    ok_values = [3, "3", 3.0, "3.0", " 3 ", "+3", True]
    bad_values = [3.5, "1e2", None, "3.5", "", "abc", [3], {"a": 3}]
    rows = [(i, "employees", [employee(department_id=v if v is not True else 1)], i) for i, v in enumerate(ok_values)]
    rows += [(100 + i, "employees", [employee(department_id=v)], 100 + i) for i, v in enumerate(bad_values)]
    rows.append((200, "employees", [{"name": "x", "hire_date": "2021-01-01", "job_id": 1}], 200))
    got = _receipts(spark, dims, rows)
    for i in range(len(ok_values)):
        assert got[i] == ("ok", 1, None), (i, ok_values[i])
    for i in range(len(bad_values)):
        assert got[100 + i] == ("rejected", 0, "type"), bad_values[i]
    assert got[200] == ("rejected", 0, "type")
    errors = {(r.request_id, r.field, r.problem) for r in val.record_type_errors(_validate(spark, dims, rows)).collect()}
    assert (102, "department_id", "null") in errors
    assert (200, "department_id", "missing") in errors
    assert (100, "department_id", "wrong_type") in errors


def test_text_fields_and_blanks(spark, dims):
    # Names made of white space only are made up for the test.
    rows = [
        (1, "employees", [employee(name=5)], 1),
        (2, "employees", [employee(name="")], 2),
        (3, "employees", [employee(name=" \t\n")], 3),
        (4, "employees", [employee(name=" ")], 4),
        (5, "employees", [employee(name=" a ")], 5),
        (6, "departments", [{"department_name": "  "}], 6),
        (7, "jobs", [{"job_title": None}], 7),
        (8, "jobs", [{"job_title": "Clerk", "job_id": 99}], 8),
    ]
    got = _receipts(spark, dims, rows)
    assert got[1] == ("rejected", 0, "type")
    assert got[2] == got[3] == got[4] == ("rejected", 0, "blank")
    assert got[5] == ("ok", 1, None)
    assert got[6] == ("rejected", 0, "blank")
    assert got[7] == ("rejected", 0, "type")
    assert got[8] == ("ok", 1, None)
    blanks = {(r.request_id, r.value) for r in val.blank_text_records(_validate(spark, dims, rows)).collect()}
    assert blanks == {(2, ""), (3, " \t\n"), (4, " "), (6, "  ")}


def test_batch_size(spark, dims):
    rows = [(n, "employees", [employee()] * n, n) for n in (0, 1, 1000, 1001)]
    rows.append((5, "departments", [], 5))
    rows.append((6, "jobs", [], 6))
    got = _receipts(spark, dims, rows)
    assert got[0] == ("rejected", 0, "batch_size")
    assert got[1] == ("ok", 1, None)
    assert got[1000] == ("ok", 1000, None)
    assert got[1001] == ("rejected", 0, "batch_size")
    assert got[5] == ("ok", 0, None) and got[6] == ("ok", 0, None)
    sizes = {(r.request_id, r.records, r.within_limit) for r in val.employee_batch_sizes(decode_requests(requests_df(spark, rows))).collect()}
    assert sizes == {(0, 0, False), (1, 1, True), (1000, 1000, True), (1001, 1001, False)}


def test_first_failure_order(spark, dims):
    rows = [
        # An unknown job at position 0 and a bad date at position 1: the job error is reported.
        (1, "employees", [employee(job_id=77), employee(hire_date="2021-02-30")], 1),
        # A bad date and an unknown department in one row: the date error.
        (2, "employees", [employee(hire_date="bad", department_id=50)], 2),
        # A type error later in the array beats a key error earlier.
        (3, "employees", [employee(job_id=77), employee(name=None)], 3),
        # Batch size is checked after types.
        (4, "employees", [employee(name=1)] * 1001, 4),
        # Type before blank within one record; lower field order first.
        (5, "employees", [employee(name=" ", hire_date=5)], 5),
        (6, "employees", [employee(department_id=3), 7], 6),
    ]
    got = {r.request_id: (r.pos, r.field, r.rule) for r in val.first_failures(_validate(spark, dims, rows)).collect()}
    assert got[1] == (0, "job_id", "job")
    assert got[2] == (0, "hire_date", "date")
    assert got[3] == (1, "name", "type")
    assert got[4] == (0, "name", "type")
    assert got[5] == (0, "name", "blank")
    assert got[6] == (1, None, "type")


def test_null_department_id_in_dimension_is_not_a_match(spark, dims):
    rows = [(1, "employees", [employee(department_id=1), employee(department_id=3)], 1)]
    assert _receipts(spark, dims, rows)[1] == ("ok", 2, None)


def test_malformed_bodies(spark, dims):
    # Broken bodies are made up for the test.
    rows = [(1, "employees", "", 1), (2, "employees", "   ", 2), (3, "employees", "[{", 3),
            (4, "employees", '{"name": "x"}', 4), (5, "jobs", "[1] x", 5), (6, "jobs", "[]", 6),
            (7, "jobs", "NaN", 7), (8, "departments", '"text"', 8)]
    decoded = decode_requests(requests_df(spark, rows))
    got = {r.request_id: r.reason for r in malformed_requests(decoded).collect()}
    assert got == {1: "empty", 2: "empty", 3: "invalid_json", 4: "not_array", 5: "invalid_json",
                   7: "invalid_json", 8: "not_array"}
    receipts = _receipts(spark, dims, rows)
    assert receipts[4] == ("rejected", 0, "payload")
    assert receipts[6] == ("ok", 0, None)


def test_records_keep_json_text(spark):
    body = ('[{"department_id": 3.0, "x": 1e2, "name": "\\u00e9", "b": true, "n": null, "o": {"a": 1}},'
            ' 5, "s", [1], {"k": 1, "k": 2}]')
    decoded = decode_requests(requests_df(spark, [(1, "employees", body, 0)]))
    got = {(r.pos, r.field, r.json_type, r.value) for r in request_records(decoded).collect()}
    assert got == {
        (0, "department_id", "number", "3.0"), (0, "x", "number", "1e2"), (0, "name", "string", "é"),
        (0, "b", "boolean", "true"), (0, "n", "null", None), (0, "o", "object", None),
        (1, None, "number", None), (2, None, "string", None), (3, None, "array", None),
        (4, "k", "number", "2"),
    }


def test_retried_rows_repeat(spark, dims):
    rows = [(1, "employees", [employee(job_id=77)], 1)] * 3 + [(2, "employees", [employee()], 2)] * 2
    v = _validate(spark, dims, rows)
    assert len(val.first_failures(v).collect()) == 3
    assert len(val.rule_failures(v).collect()) == 3
    assert len(val.receipts(v).collect()) == 5


def test_few_requests_and_records_are_held_at_a_time(spark, monkeypatch):
    body = "[" + ",".join(["{}"] * 9000) + "]"
    batch = pd.DataFrame([{"request_id": 1, "endpoint": "jobs", "received_at": None, "copy": 0, "body": body}])
    assert [len(x) for x in rq._decode(iter([batch]))] == [2000] * 4 + [1000]

    def sizes(batches):  # hands back how many requests came at once, in place of their records
        for batch in batches:
            yield rq._frame([(1, "jobs", batch["received_at"].iloc[0], 0, "array", len(batch), None, None, None, None, None)])

    monkeypatch.setattr(rq, "_decode", sizes)
    rows = requests_df(spark, [(i, "employees", "[]", 0) for i in range(3000)]).coalesce(1)
    given = [r.n_elements for r in decode_requests(rows).collect()]
    assert sum(given) == 3000 and max(given) <= 250
