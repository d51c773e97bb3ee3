"""Plan shapes the jobs rely on for speed at scale."""

from __future__ import annotations

from hirebook import jobs
from hirebook.operators.validation import first_failures, receipts, validate
from hirebook.schemas import API_REQUESTS
from hirebook.sources.requests import decode_requests, request_records


def _plan(df, mode: str) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)


def test_request_verdicts_are_hash_aggregates(spark, data_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(jobs.insert_receipts(spark, str(data_root / "sf0.001")), "formatted")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "HashAggregate" in plan
    assert "SortAggregate" not in plan


def test_line_split_is_not_inlined_into_filters(spark, data_root):
    for job in (jobs.csv_scan_headerless, jobs.history_unparsed_dates, jobs.load_history_employees):
        optimized = _plan(job(spark, str(data_root / "sf0.001")), "extended").split(
            "== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
        # One split per candidate delimiter in the line scan; the per-file
        # detection works on a checkpointed table and adds none.
        assert optimized.count("regexp_extract_all") <= 4, job.__name__


def test_reports_read_only_needed_columns(spark, data_root):
    plan = _plan(jobs.hires_per_department(spark, str(data_root / "sf0.001")), "formatted")
    hire_scans = [p.split(">")[0] for p in plan.split("ReadSchema: struct<")[1:] if "hire_date" in p.split(">")[0]]
    assert hire_scans == ["employee_id:bigint,hire_date:timestamp,department_id:bigint"]


def test_request_bodies_are_not_shuffled(spark):
    requests = spark.createDataFrame([], API_REQUESTS)
    decoded = decode_requests(requests)
    for result in (request_records(decoded), receipts(validate(decoded)), first_failures(validate(decoded))):
        plan = result._jdf.queryExecution().executedPlan().toString()
        decoding = plan.index("MapInPandas")
        assert "Exchange" not in plan[decoding:].split("== Initial Plan ==")[0]
