"""Validated inserts, the table layout, snapshots and views."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import departments_df, employee, hires_df, jobs_df, requests_df
from hirebook.plans import ingest, reports
from hirebook.sources import snapshots
from hirebook.sources.warehouse import FileSystem, Warehouse


@pytest.fixture()
def dims(spark):
    return departments_df(spark, [(1, "Sales"), (2, "Legal")]), jobs_df(spark, [(1, "Analyst")])


def _ids(df, col):
    return sorted(r[col] for r in df.select(col).collect())


def test_department_ids_start_at_one_or_after_the_highest(spark, tmp_dir, dims):
    wh = Warehouse(spark, f"{tmp_dir}/wh")
    reqs = requests_df(spark, [(1, "departments", [{"department_name": n} for n in ("A", "B", "C")], 0)])
    run = ingest.apply_requests(spark, wh, reqs, *dims, endpoints=["departments"])
    assert _ids(run.log, "new_id") == [1, 2, 3]

    wh2 = Warehouse(spark, f"{tmp_dir}/wh2")
    wh2.append("departments", departments_df(spark, [(12, "X"), (None, "Y")]))
    run = ingest.apply_requests(spark, wh2, reqs, *dims, endpoints=["departments"])
    assert _ids(run.log, "new_id") == [13, 14, 15]
    assert _ids(wh2.read("departments").where("department_id IS NOT NULL"), "department_id") == [12, 13, 14, 15]


def test_rejected_request_writes_nothing_and_order_is_by_arrival(spark, tmp_dir, dims):
    wh = Warehouse(spark, f"{tmp_dir}/wh")
    wh.append("hired_employees", hires_df(spark, [(10, "Old", dt.datetime(2020, 1, 1), 1, 1)]))
    reqs = requests_df(spark, [
        (7, "employees", [employee(name="late")], 30),
        (5, "employees", [employee(name="first"), employee(name="second")], 10),
        (6, "employees", [employee(name="bad", department_id=99)], 20),
        (8, "employees", [employee(name="again")], 10),
    ])
    run = ingest.apply_requests(spark, wh, reqs, *dims, endpoints=["employees"])
    got = sorted((r.new_id, r.label) for r in run.log.collect())
    assert got == [(11, "first"), (12, "second"), (13, "again"), (14, "late")]
    receipts = {r.request_id: (r.status, r.rows) for r in run.receipts.collect()}
    assert receipts == {5: ("ok", 2), 6: ("rejected", 0), 7: ("ok", 1), 8: ("ok", 1)}
    assert wh.read("hired_employees").count() == 5


def test_retried_request_inserts_again_with_consecutive_ids(spark, tmp_dir, dims):
    wh = Warehouse(spark, f"{tmp_dir}/wh")
    reqs = requests_df(spark, [(1, "jobs", [{"job_title": "A"}, {"job_title": "B"}], 0)] * 2)
    run = ingest.apply_requests(spark, wh, reqs, *dims, endpoints=["jobs"])
    assert sorted((r.new_id, r.pos) for r in run.log.collect()) == [(1, 0), (2, 1), (3, 0), (4, 1)]


def test_history_batch_and_stream_rows_share_one_table(spark, tmp_dir, dims):
    wh = Warehouse(spark, f"{tmp_dir}/wh")
    wh.append("hired_employees", hires_df(spark, [(1, "History", None, 1, 1)]), "history")
    ingest.generate_employees(spark, wh, 5)
    reqs = requests_df(spark, [(1, "employees", [employee(name="Streamed")], 0)])
    ingest.apply_requests(spark, wh, reqs, *dims, endpoints=["employees"], token="stream-0")
    names = {r.name for r in wh.read("hired_employees").collect()}
    assert {"History", "Empleado_1", "Empleado_5", "Streamed"} <= names
    assert _ids(wh.read("hired_employees"), "employee_id") == list(range(1, 8))


def test_generated_rows(spark, tmp_dir):
    wh = Warehouse(spark, f"{tmp_dir}/wh")
    rows, receipt = ingest.generate_employees(spark, wh, 1000)
    assert receipt == {"status": "ok", "rows": 1000}
    r = rows.where("employee_id = 7").first()
    assert (r.name, r.hire_date, r.department_id, r.job_id) == ("Empleado_7", dt.datetime(2026, 6, 1, 9, 7), 8, 3)
    q2 = reports.hires_by_quarter(rows, departments_df(spark, [(i, f"D{i}") for i in range(1, 11)]),
                                  jobs_df(spark, [(i, f"J{i}") for i in range(1, 6)]), year=2026).collect()
    assert len(q2) == 10 and all(r.Q2 == 100 and r.Q1 == r.Q3 == r.Q4 == 0 for r in q2)


def test_backup_append_restore_round_trip(spark, tmp_dir):
    wh = Warehouse(spark, f"{tmp_dir}/wh")
    original = [(1, "Ana", dt.datetime(2021, 1, 1, 0, 0, 0, 123456), 1, None), (1, "Ana", dt.datetime(2021, 1, 1, 0, 0, 0, 123456), 1, None),
                (None, None, None, None, None)]
    wh.append("hired_employees", hires_df(spark, original))
    snaps = f"{tmp_dir}/snapshots"
    snapshots.backup_table(spark, wh, "hired_employees", snaps)
    backed = snapshots.read_snapshot(spark, snaps, "hired_employees")
    assert backed.schema == wh.read("hired_employees").schema
    assert sorted(map(str, backed.collect())) == sorted(map(str, wh.read("hired_employees").collect()))
    ingest.generate_employees(spark, wh, 10)
    assert wh.read("hired_employees").count() == 13
    restored = snapshots.restore_table(spark, wh, "hired_employees", snaps)
    assert sorted(map(str, restored.collect())) == sorted(map(str, hires_df(spark, original).collect()))
    # A later backup replaces the earlier one.
    ingest.generate_employees(spark, wh, 2)
    snapshots.backup_table(spark, wh, "hired_employees", snaps)
    assert snapshots.read_snapshot(spark, snaps, "hired_employees").count() == 5
    assert [d for d in wh.fs.list_dirs(snaps) if not d.startswith("_")] == ["hired_employees"]


def test_failed_restore_leaves_table_unchanged(spark, tmp_dir):
    wh = Warehouse(spark, f"{tmp_dir}/wh")
    wh.append("jobs", jobs_df(spark, [(1, "A")]))
    with pytest.raises(snapshots.SnapshotError):
        snapshots.restore_table(spark, wh, "jobs", f"{tmp_dir}/none")
    # A snapshot folder holding a file that is not Avro is made up for the test.
    bad = f"{tmp_dir}/bad/jobs"
    spark.createDataFrame([("not avro",)], "v string").write.text(bad)
    with pytest.raises(snapshots.SnapshotError):
        snapshots.restore_table(spark, wh, "jobs", f"{tmp_dir}/bad")
    assert [tuple(r) for r in wh.read("jobs").collect()] == [(1, "A")]
    with pytest.raises(LookupError):
        snapshots.backup_table(spark, wh, "no_such_table", f"{tmp_dir}/snaps")


def test_restore_creates_a_missing_table(spark, tmp_dir):
    wh = Warehouse(spark, f"{tmp_dir}/wh")
    wh.append("jobs", jobs_df(spark, [(1, "A"), (2, "B")]))
    snapshots.backup_table(spark, wh, "jobs", f"{tmp_dir}/snaps")
    other = Warehouse(spark, f"{tmp_dir}/other")
    assert not other.exists("jobs")
    assert sorted(tuple(r) for r in snapshots.restore_table(spark, other, "jobs", f"{tmp_dir}/snaps").collect()) == [
        (1, "A"), (2, "B")]


def test_views_see_later_appends(spark, tmp_dir):
    wh = Warehouse(spark, f"{tmp_dir}/wh")
    wh.append("departments", departments_df(spark, [(1, "Sales"), (2, "Legal")]))
    wh.append("jobs", jobs_df(spark, [(1, "Analyst")]))
    wh.append("hired_employees", hires_df(spark, [(1, "A", dt.datetime(2021, 2, 1), 1, 1)]))
    qv, tv = reports.create_report_views(spark, wh.sql_source("hired_employees"), wh.sql_source("departments"),
                                         wh.sql_source("jobs"), 2021, "test_quarter_view", "test_top_view")
    assert [tuple(r) for r in spark.table(qv).collect()] == [("Sales", "Analyst", 1, 0, 0, 0)]
    wh.append("hired_employees", hires_df(spark, [(2, "B", dt.datetime(2021, 8, 1), 2, 1),
                                                  (3, "C", dt.datetime(2021, 9, 1), 2, 1)]))
    assert sorted(tuple(r) for r in spark.table(qv).collect()) == [("Legal", "Analyst", 0, 0, 2, 0),
                                                                  ("Sales", "Analyst", 1, 0, 0, 0)]
    assert [tuple(r) for r in spark.table(tv).collect()] == [(2, "Legal", 2)]


def test_views_follow_restores_and_live_in_the_catalog(spark, tmp_dir):
    base = f"{tmp_dir}/departments"
    departments_df(spark, [(1, "Sales")]).write.parquet(base)
    wh = Warehouse(spark, f"{tmp_dir}/wh", {"departments": base})
    wh.append("jobs", jobs_df(spark, [(1, "Analyst")]))
    wh.append("hired_employees", hires_df(spark, [(1, "A", dt.datetime(2021, 2, 1), 1, 1)]))
    sources = [wh.sql_source(t) for t in ("hired_employees", "departments", "jobs")]
    temp, _ = reports.create_report_views(spark, *sources, 2021, "restored_quarter", "restored_top")
    kept, _ = reports.create_report_views(spark, *sources, 2021, "kept_quarter", "kept_top", in_catalog=True)
    snapshots.backup_table(spark, wh, "hired_employees", f"{tmp_dir}/snaps")
    wh.append("hired_employees", hires_df(spark, [(2, "B", dt.datetime(2021, 5, 1), 1, 1)]))
    snapshots.restore_table(spark, wh, "hired_employees", f"{tmp_dir}/snaps")
    wh.append("hired_employees", hires_df(spark, [(3, "C", dt.datetime(2021, 8, 1), 1, 1)]))
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "UTC")
    for view in (spark.table(temp), other.table(kept)):
        assert [tuple(r) for r in view.collect()] == [("Sales", "Analyst", 1, 0, 1, 0)]
    # A restore to no rows empties the report, and a replaced base is no longer read.
    wh.replace("hired_employees", hires_df(spark, []))
    assert spark.table(temp).count() == 0
    wh.append("hired_employees", hires_df(spark, [(4, "D", dt.datetime(2021, 2, 1), 1, 1)]))
    wh.replace("departments", departments_df(spark, [(1, "Legal")]))
    assert [r.department_name for r in other.table(kept).collect()] == ["Legal"]
    for view in ("kept_quarter", "kept_top"):
        spark.sql(f"DROP VIEW {view}")


def test_a_stopped_commit_leaves_no_rows_behind(spark, tmp_dir, monkeypatch):
    wh = Warehouse(spark, f"{tmp_dir}/wh")
    rows = jobs_df(spark, [(1, "A"), (2, "B"), (3, "C")])
    wh.create("jobs")

    def stopped(self, src, dst):
        raise OSError("stopped before publishing")

    with monkeypatch.context() as patch:
        patch.setattr(FileSystem, "rename", stopped)
        with pytest.raises(OSError):
            wh.append("jobs", rows, "batch-1")
    assert wh.read("jobs").count() == 0
    wh.append("jobs", rows, "batch-1")
    wh.append("jobs", rows, "batch-1")
    assert _ids(wh.read("jobs"), "job_id") == [1, 2, 3]


def test_names_only_departments(spark):
    decoded_rows = requests_df(spark, [(1, "departments", [{"department_name": "A"}, {"department_name": 5}, {}], 0),
                                       (2, "jobs", [{"department_name": "B"}], 0)])
    from hirebook.sources.requests import decode_requests
    rows = ingest.department_names_without_ids(decode_requests(decoded_rows)).collect()
    assert [tuple(r) for r in rows] == [(None, "A")]
