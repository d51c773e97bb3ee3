"""The jobs over whole input tables against the plain-Python rules."""

from __future__ import annotations

from collections import Counter, defaultdict

import duckdb
import pytest

import brute_force as bf
from hirebook import jobs


def _rows(path: str, table: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    cur = con.execute(f"SELECT * FROM '{path}/{table}.parquet'")
    names = [d[0] for d in cur.description]
    out = []
    for r in cur.fetchall():
        row = dict(zip(names, r))
        for k, v in row.items():
            if hasattr(v, "tzinfo") and v.tzinfo is not None:
                row[k] = v.astimezone(bf.UTC).replace(tzinfo=None)
        out.append(row)
    return out


def _files(data_dir):
    manifest = _rows(data_dir, "load_manifest")
    lines = defaultdict(list)
    for r in _rows(data_dir, "source_lines"):
        lines[r["file_name"]].append((r["line_no"], r["text"]))
    return manifest, lines


def test_delimiters_and_scan(spark, data_dir):
    manifest, lines = _files(data_dir)
    expected_delims, expected_kept, expected_dropped = {}, Counter(), Counter()
    for m in manifest:
        d, kept, dropped = bf.scan(m["headers"], lines[m["file_name"]])
        expected_delims[m["file_name"]] = d
        expected_kept.update((m["file_name"], no, tuple(f)) for no, f in kept.items())
        expected_dropped.update((m["file_name"], no, n) for no, n in dropped.items())
    got = {r.file_name: r.delimiter for r in jobs.csv_detect_delimiter(spark, data_dir).collect()}
    assert got == expected_delims
    kept = Counter((r.file_name, r.line_no, tuple(r.fields)) for r in jobs.csv_scan_headerless(spark, data_dir).collect())
    assert kept == expected_kept
    dropped = Counter((r.file_name, r.line_no, r.field_count) for r in jobs.csv_dropped_lines(spark, data_dir).collect())
    assert dropped == expected_dropped


def test_history_employee_types(spark, data_dir):
    manifest, lines = _files(data_dir)
    expected, bad_ids, bad_dates = Counter(), Counter(), Counter()
    for m in manifest:
        if m["destination"] != "hired_employees":
            continue
        _, kept, _ = bf.scan(m["headers"], lines[m["file_name"]])
        for no, fields in kept.items():
            f = dict(zip(m["headers"], fields))
            expected[(m["file_name"], no, bf.whole_long(f["employee_id"]), f["name"], bf.history_ts(f["hire_date"]),
                      bf.whole_long(f["department_id"]), bf.whole_long(f["job_id"]))] += 1
            for c in ("employee_id", "department_id", "job_id"):
                if f[c] is not None and bf.whole_long(f[c]) is None:
                    bad_ids[(m["file_name"], no, c, f[c])] += 1
            if f["hire_date"] is not None and bf.history_ts(f["hire_date"]) is None:
                bad_dates[(m["file_name"], no, f["hire_date"])] += 1
    got = Counter(tuple(r) for r in jobs.load_history_employees(spark, data_dir).collect())
    assert got == expected
    assert Counter(tuple(r) for r in jobs.history_id_coercion_failures(spark, data_dir).collect()) == bad_ids
    assert Counter(tuple(r) for r in jobs.history_unparsed_dates(spark, data_dir).collect()) == bad_dates


def test_null_profile_and_staging(spark, data_dir):
    manifest, lines = _files(data_dir)
    nulls, staged, status = Counter(), Counter(), {}
    for m in manifest:
        name, headers = m["file_name"], m["headers"]
        d, kept, dropped = bf.scan(headers, lines[name])
        status[name] = (m["destination"], d, "staged" if d else "skipped", len(kept), len(dropped))
        if d is None:
            continue
        staged[(name, 0, ",".join(headers))] += 1
        for c in headers:
            nulls[(name, c)] += 0
        for row_no, no in enumerate(sorted(kept), 1):
            values = []
            for h, v in zip(headers, kept[no]):
                if m["destination"] == "hired_employees" and h in ("department_id", "job_id"):
                    v = bf.whole_long(v)
                    v = None if v is None else str(v)
                if v is None:
                    nulls[(name, h)] += 1
                    values.append("")
                elif any(ch in v for ch in ',"\r\n'):
                    values.append('"' + v.replace('"', '""') + '"')
                else:
                    values.append(v)
            staged[(name, row_no, ",".join(values))] += 1
    got = {(r.file_name, r.column_name): r.null_count for r in jobs.null_profile_history(spark, data_dir).collect()}
    assert got == dict(nulls)
    assert Counter(tuple(r) for r in jobs.stage_history_files(spark, data_dir).collect()) == staged
    got_status = {r.file_name: (r.destination, r.delimiter, r.status, r.rows_kept, r.lines_dropped)
                  for r in jobs.historical_load(spark, data_dir).collect()}
    assert got_status == status


def _requests(data_dir):
    reqs = _rows(data_dir, "api_requests")
    dept_ids = {r["department_id"] for r in _rows(data_dir, "departments") if r["department_id"] is not None}
    job_ids = {r["job_id"] for r in _rows(data_dir, "jobs") if r["job_id"] is not None}
    return reqs, dept_ids, job_ids


def test_request_records_and_malformed(spark, data_dir):
    reqs, _, _ = _requests(data_dir)
    records, malformed = Counter(), Counter()
    for r in reqs:
        kind, elems = bf.body_kind(r["body"])
        if kind != "array":
            malformed[(r["request_id"], r["endpoint"], r["received_at"], kind)] += 1
            continue
        for pos, e in enumerate(elems):
            if isinstance(e, dict):
                for k, v in e.items():
                    t = bf.json_type(v)
                    value = v if t in ("string", "number") else ("true" if v is True else "false") if t == "boolean" else None
                    records[(r["request_id"], r["endpoint"], pos, k, t, value)] += 1
            else:
                records[(r["request_id"], r["endpoint"], pos, None, bf.json_type(e), None)] += 1
    assert Counter(tuple(x) for x in jobs.request_records(spark, data_dir).collect()) == records
    assert Counter(tuple(x) for x in jobs.malformed_requests(spark, data_dir).collect()) == malformed


def test_rule_failures_first_failures_and_receipts(spark, data_dir):
    reqs, dept_ids, job_ids = _requests(data_dir)
    fails, firsts, receipts = Counter(), Counter(), Counter()
    for r in reqs:
        fs = bf.failures(r["endpoint"], r["body"], dept_ids, job_ids)
        for f in fs:
            fails[(r["request_id"], r["endpoint"], f[1], f[4], f[5])] += 1
        first = bf.first_failure(fs)
        if first:
            firsts[(r["request_id"], r["endpoint"], r["received_at"], first[1], first[4], first[5])] += 1
        kind, elems = bf.body_kind(r["body"])
        rows = len(elems) if (first is None and elems is not None) else 0
        receipts[(r["request_id"], r["endpoint"], r["received_at"], "rejected" if first else "ok", rows,
                  first[5] if first else None)] += 1
    assert Counter(tuple(x) for x in jobs.record_rule_failures(spark, data_dir).collect()) == fails
    assert Counter(tuple(x) for x in jobs.batch_first_failure(spark, data_dir).collect()) == firsts
    assert Counter(tuple(x) for x in jobs.insert_receipts(spark, data_dir).collect()) == receipts


def test_hire_dates_and_batch_sizes(spark, data_dir):
    reqs, _, _ = _requests(data_dir)
    dates, sizes = Counter(), Counter()
    for r in reqs:
        kind, elems = bf.body_kind(r["body"])
        if r["endpoint"] != "employees" or kind != "array":
            continue
        sizes[(r["request_id"], len(elems), 1 <= len(elems) <= 1000)] += 1
        for pos, e in enumerate(elems):
            if isinstance(e, dict) and bf.json_type(e.get("hire_date")) == "string":
                dates[(r["request_id"], pos, e["hire_date"], bf.request_ts(e["hire_date"]))] += 1
    assert Counter(tuple(x) for x in jobs.request_hire_dates(spark, data_dir).collect()) == dates
    assert Counter(tuple(x) for x in jobs.employee_batch_size_check(spark, data_dir).collect()) == sizes


def _next_ids(data_dir):
    out = {}
    for t, c in (("departments", "department_id"), ("jobs", "job_id"), ("hired_employees", "employee_id")):
        ids = [r[c] for r in _rows(data_dir, t) if r[c] is not None]
        out[t] = max(ids) + 1 if ids else 1
    return out


@pytest.mark.parametrize("endpoint,job", [("departments", "insert_departments"), ("jobs", "insert_jobs"),
                                          ("employees", "insert_employees")])
def test_inserts(spark, data_dir, endpoint, job):
    reqs, dept_ids, job_ids = _requests(data_dir)
    table = {"employees": "hired_employees"}.get(endpoint, endpoint)
    expected = [x for x in bf.inserts([r for r in reqs if r["endpoint"] == endpoint], dept_ids, job_ids,
                                      _next_ids(data_dir)) if x[0] == table]
    got = getattr(jobs, job)(spark, data_dir).collect()
    if endpoint == "employees":
        exp = Counter((x[1], x[2], x[3], x[4], x[5], x[6], x[7]) for x in expected)
    else:
        exp = Counter((x[1], x[2], x[3], x[4]) for x in expected)
    assert Counter(tuple(r) for r in got) == exp


def test_stream_ingest_matches_batch_rules(spark, data_dir):
    reqs, dept_ids, job_ids = _requests(data_dir)
    nxt = _next_ids(data_dir)
    expected = bf.inserts(reqs, dept_ids, job_ids, nxt)
    got = jobs.stream_validated_ingest(spark, data_dir).collect()
    for table in ("departments", "jobs", "hired_employees"):
        ids = sorted(r.new_id for r in got if r.table_name == table)
        assert ids == list(range(nxt[table], nxt[table] + len(ids)))
    strip = lambda x: (x[0], x[1], x[2], x[4], x[5], x[6], x[7])
    assert Counter(strip(tuple(r)) for r in got) == Counter(strip(x) for x in expected)


def test_approx_distinct_is_within_five_percent(spark, data_dir):
    exact = defaultdict(set)
    for r in _rows(data_dir, "hired_employees"):
        if r["department_id"] is not None:
            exact[r["department_id"]]
            if r["employee_id"] is not None:
                exact[r["department_id"]].add(r["employee_id"])
    got = {r.department_id: r.distinct_employees
           for r in jobs.approx_distinct_employees_per_department(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for dept, ids in exact.items():
        if not ids:
            assert got[dept] == 0
        else:
            assert abs(got[dept] - len(ids)) <= 0.05 * len(ids), dept


def test_staged_files_load_back_exactly(spark, data_dir):
    direct = Counter(tuple(r)[2:] for r in jobs.load_history_employees(spark, data_dir).collect())
    staged = Counter(tuple(r)[1:] for r in jobs.load_staged_history_employees(spark, data_dir).collect())
    assert staged == direct


def test_rebuild_from_history_and_requests(spark, data_dir):
    manifest, lines = _files(data_dir)
    loaded = {"departments": [], "jobs": [], "hired_employees": []}
    for m in manifest:
        _, kept, _ = bf.scan(m["headers"], lines[m["file_name"]])
        for fields in kept.values():
            f = dict(zip(m["headers"], fields))
            if m["destination"] == "hired_employees":
                loaded["hired_employees"].append((bf.whole_long(f.get("employee_id")), f.get("name"),
                                                  bf.history_ts(f.get("hire_date")),
                                                  bf.whole_long(f.get("department_id")), bf.whole_long(f.get("job_id"))))
            elif m["destination"] == "departments":
                loaded["departments"].append(bf.whole_long(f.get("department_id")))
            elif m["destination"] == "jobs":
                loaded["jobs"].append(bf.whole_long(f.get("job_id")))
    dept_ids = {i for i in loaded["departments"] if i is not None}
    job_ids = {i for i in loaded["jobs"] if i is not None}
    emp_ids = [r[0] for r in loaded["hired_employees"] if r[0] is not None]
    nxt = {"departments": max(dept_ids, default=0) + 1, "jobs": max(job_ids, default=0) + 1,
           "hired_employees": max(emp_ids, default=0) + 1}
    reqs = _rows(data_dir, "api_requests")
    inserted = [(x[3], x[4], x[5], x[6], x[7]) for x in bf.inserts(reqs, dept_ids, job_ids, nxt)
                if x[0] == "hired_employees"]
    expected = Counter(loaded["hired_employees"] + inserted)
    assert Counter(tuple(r) for r in jobs.rebuild_hired_employees(spark, data_dir).collect()) == expected


def test_append_departments_without_ids(spark, data_dir):
    expected = Counter((r["department_id"], r["department_name"]) for r in _rows(data_dir, "departments"))
    for r in _rows(data_dir, "api_requests"):
        kind, elems = bf.body_kind(r["body"])
        if r["endpoint"] != "departments" or kind != "array":
            continue
        for e in elems:
            if isinstance(e, dict) and bf.json_type(e.get("department_name")) == "string":
                expected[(None, e["department_name"])] += 1
    got = Counter(tuple(r) for r in jobs.append_departments_without_ids(spark, data_dir).collect())
    assert got == expected


@pytest.mark.parametrize("table, key, label", [("departments", "department_id", "department_name"), ("jobs", "job_id", "job_title")])
def test_history_dimension_values(spark, data_dir, table, key, label):
    manifest, lines = _files(data_dir)
    expected = Counter()
    for m in manifest:
        if m["destination"] == table:
            for no, fields in bf.scan(m["headers"], lines[m["file_name"]])[1].items():
                row = dict(zip(m["headers"], fields))
                expected[m["file_name"], no, bf.whole_long(row.get(key)), row.get(label)] += 1
    got = Counter(tuple(r) for r in getattr(jobs, f"load_history_{table}")(spark, data_dir).collect())
    assert got == expected and got
