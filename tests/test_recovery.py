"""Tables that outlive a job: inserts that go on, backups that a later job restores."""

from collections import Counter

import pytest

from helpers import departments_df, employee, hires_df, jobs_df, requests_df
from hirebook import jobs
from hirebook.plans import ingest, recovery
from hirebook.sources.snapshots import SnapshotError
from hirebook.sources.warehouse import Warehouse


def test_recovered_table_equals_the_lost_one(spark, tmp_dir):
    dims = departments_df(spark, [(1, "A")]), jobs_df(spark, [(1, "B")])
    hires_df(spark, [(7, "Ana", None, 1, 1), (7, "Ana", None, 1, 1)]).write.parquet(f"{tmp_dir}/base")
    wh = Warehouse(spark, f"{tmp_dir}/wh", {"hired_employees": f"{tmp_dir}/base"})

    def insert(request, *names):
        ingest.apply_requests(spark, wh, requests_df(spark, [(request, "employees", [employee(name=n) for n in names], request)]), *dims)

    insert(1, "Bo", "Cy")
    with pytest.raises(SnapshotError):
        recovery.restore_and_replay(spark, wh, "hired_employees", f"{tmp_dir}/none")
    recovery.backup_with_log(spark, wh, "hired_employees", f"{tmp_dir}/snapshots")
    insert(2, "Di")
    insert(3, "Ed", "Flo")
    want = Counter(map(tuple, wh.read("hired_employees").collect()))
    assert sum(want.values()) == 7
    for _ in range(2):
        wh.replace("hired_employees", hires_df(spark, []))
        assert Counter(map(tuple, recovery.restore_and_replay(spark, wh, "hired_employees", f"{tmp_dir}/snapshots").collect())) == want
    recovery.backup_with_log(spark, wh, "hired_employees", f"{tmp_dir}/snapshots")
    assert Counter(map(tuple, recovery.restore_and_replay(spark, wh, "hired_employees", f"{tmp_dir}/snapshots").collect())) == want


def test_jobs_share_a_lasting_warehouse(spark, data_dir, tmp_dir):
    first = jobs.insert_jobs(spark, data_dir, f"{tmp_dir}/wh")
    last = max(r.job_id for r in first.collect())
    saved = Counter(map(tuple, jobs.backup_table(spark, data_dir, "jobs", f"{tmp_dir}/wh").collect()))
    assert min(r.job_id for r in jobs.insert_jobs(spark, data_dir, f"{tmp_dir}/wh").collect()) == last + 1
    assert Counter(map(tuple, jobs.restore_table(spark, data_dir, "jobs", f"{tmp_dir}/wh").collect())) == saved
