"""The stored hiring report after inserts, a restart and a restore."""

import datetime as dt

from helpers import departments_df, hires_df, jobs_df

from hirebook.plans.report_refresh import REFRESHED_VIEW, StoredReport
from hirebook.sources.warehouse import Warehouse


def hire(day, department=1, job=1):
    return (5, "Ana", dt.datetime.fromisoformat(day) if day else None, department, job)


def test_only_new_hires_change_the_report(spark, tmp_dir):
    d = departments_df(spark, [(1, "Sales"), (2, None), (2, "Sales"), (None, "Nobody")])
    j = jobs_df(spark, [(1, "Clerk"), (1, "Clerk")])
    hires_df(spark, [hire("2020-01-05"), hire("2020-02-05", 2), hire(None), hire("2020-01-01", 9)]).write.parquet(f"{tmp_dir}/base")
    wh = Warehouse(spark, f"{tmp_dir}/warehouse", {"hired_employees": f"{tmp_dir}/base"})
    rows = sorted(map(tuple, StoredReport(wh, d, j).refresh().collect()), key=str)
    assert rows == [(2020, "Sales", "Clerk", 1, 0, 4), (2020, None, "Clerk", 1, 0, 2)]
    assert StoredReport(wh, d, j).refresh().count() == 0

    wh.append("hired_employees", hires_df(spark, [hire("2020-03-31", 2), hire("2021-04-01"), hire(None), hire("2021-04-01", 1, 7)]))
    report = StoredReport(wh, d, j)  # as after a restart
    assert sorted(map(tuple, report.refresh().collect()), key=str) == [
        (2020, "Sales", "Clerk", 1, 4, 6), (2020, None, "Clerk", 1, 2, 4), (2021, "Sales", "Clerk", 2, 0, 2)]
    assert sorted(r.hired for r in spark.table(REFRESHED_VIEW).collect()) == [2, 4, 6]
    assert report.refresh().count() == 0

    wh.replace("hired_employees", hires_df(spark, [hire("2022-12-31")]))
    report.refresh()
    assert [tuple(r) for r in report.report().collect()] == [(2022, "Sales", "Clerk", 4, 2)]
