"""One entry point per job: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds the input tables as ``<name>.parquet``.  Inputs are read,
never written: jobs that append, back up, restore or stream work on a fresh
warehouse under the session's shared scratch folder
(``spark.checkpoint.dir``), whose tables start from the given tables as a
read-only base.  Every job pins the session time zone to UTC first.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirebook.operators import names, people, quality
from hirebook.operators import validation as val
from hirebook.plans import history_load as hl
from hirebook.plans import careers, ingest, recovery, repair, report_refresh, reports, unlabelled_files
from hirebook.schemas import DEPARTMENTS, HIRED_EMPLOYEES, JOBS, TABLES, read_table
from hirebook.session import new_workspace, store, use_utc
from hirebook.sources import requests as rq
from hirebook.sources import snapshots
from hirebook.sources.text_files import read_text_files
from hirebook.sources.warehouse import Warehouse, write_once
from hirebook.streaming import ingest_stream, insert_once, reject_bursts, report_stream

DEFAULT_YEAR = 2021


def _tables(spark: SparkSession, data_dir: str):
    use_utc(spark)
    return (read_table(spark, data_dir, "hired_employees"), read_table(spark, data_dir, "departments"),
            read_table(spark, data_dir, "jobs"))


def _warehouse(spark: SparkSession, data_dir: str, name: str, with_base: bool = True, path: str | None = None) -> Warehouse:
    """The warehouse at ``path``, which keeps what earlier jobs wrote there; by default a new one."""
    use_utc(spark)
    bases = {t: f"{data_dir.rstrip('/')}/{t}.parquet" for t in TABLES} if with_base else {}
    return Warehouse(spark, path or f"{new_workspace(spark, name)}/warehouse", bases)


# -- reports -----------------------------------------------------------------

def hires_by_quarter(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    h, d, j = _tables(spark, data_dir)
    return reports.hires_by_quarter(h, d, j, year)


def departments_above_mean(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    h, d, _ = _tables(spark, data_dir)
    return reports.departments_above_mean(h, d, year)


def hires_per_department(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    h, d, _ = _tables(spark, data_dir)
    return reports.hires_per_department(h, d, year)


def mean_hires_per_department(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    h, d, _ = _tables(spark, data_dir)
    return reports.mean_hires_per_department(h, d, year)


def hires_by_year_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    h, d, j = _tables(spark, data_dir)
    return reports.hires_by_year_quarter(h, d, j)


def hires_by_quarter_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    h, d, j = _tables(spark, data_dir)
    return reports.hires_by_quarter_cumulative(h, d, j)


def departments_above_mean_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    h, d, _ = _tables(spark, data_dir)
    return reports.departments_above_mean_all_years(h, d)


def hires_moving_average(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    h, d, _ = _tables(spark, data_dir)
    return reports.hires_moving_average(h, d, k)


def employment_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    h, _, _ = _tables(spark, data_dir)
    return careers.employment_periods(h, read_table(spark, data_dir, "employee_changes"))


def headcount_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    h, _, _ = _tables(spark, data_dir)
    return careers.headcount_by_quarter(h, read_table(spark, data_dir, "employee_changes"))


def time_between_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    h, _, _ = _tables(spark, data_dir)
    return careers.time_between_hires(h)


def hiring_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    h, d, _ = _tables(spark, data_dir)
    return careers.hiring_level_shifts(h, d)


def hires_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    h, d, j = _tables(spark, data_dir)
    return reports.hires_enriched(h, d, j)


def refresh_hiring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the employee requests, then bring the stored report up to date; returns the figures that changed."""
    wh = _warehouse(spark, data_dir, "refresh")
    _, d, j = _tables(spark, data_dir)
    report = report_refresh.StoredReport(wh, d, j)
    report.refresh()
    ingest.apply_requests(spark, wh, read_table(spark, data_dir, "api_requests"), d, j, endpoints=["employees"])
    return report.refresh()


def _views(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    wh = _warehouse(spark, data_dir, "views")
    return reports.create_report_views(
        spark, wh.sql_source(HIRED_EMPLOYEES.name), wh.sql_source(DEPARTMENTS.name), wh.sql_source(JOBS.name),
        DEFAULT_YEAR)


def view_hiring_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    quarter_view, _ = _views(spark, data_dir)
    return spark.table(f"`{quarter_view}`")


def view_departments_top(spark: SparkSession, data_dir: str) -> DataFrame:
    _, top_view = _views(spark, data_dir)
    return spark.table(f"`{top_view}`")


# -- data quality ------------------------------------------------------------

def orphan_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    h, d, j = _tables(spark, data_dir)
    return quality.orphan_hires(h, d, j)


def duplicate_employee_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    h, _, _ = _tables(spark, data_dir)
    return quality.duplicate_employee_ids(h)


def repeated_hire_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    h, _, _ = _tables(spark, data_dir)
    return quality.repeated_hire_rows(h)


def duplicate_dimension_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    _, d, j = _tables(spark, data_dir)
    return quality.duplicate_dimension_ids(d, j)


def department_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    _, d, _ = _tables(spark, data_dir)
    return quality.department_name_collisions(d)


def suggest_intended_names(spark: SparkSession, data_dir: str, farthest: int = 2) -> DataFrame:
    _, d, j = _tables(spark, data_dir)
    return names.suggest_intended_names(read_table(spark, data_dir, "staff_export"), d, j, farthest)


def people_with_several_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return people.people_with_several_ids(read_table(spark, data_dir, "staff_export"))


def approx_distinct_employees_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    h, _, _ = _tables(spark, data_dir)
    return quality.approx_distinct_employees_per_department(h)


def next_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    h, d, j = _tables(spark, data_dir)
    parts = [
        df.agg((F.coalesce(F.max(spec.id_column), F.lit(0)) + 1).cast("bigint").alias("next_id")).select(
            F.lit(spec.name).alias("table_name"), "next_id")
        for df, spec in ((d, DEPARTMENTS), (j, JOBS), (h, HIRED_EMPLOYEES))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# -- history files -----------------------------------------------------------

def _scan(spark: SparkSession, data_dir: str) -> hl.HistoryScan:
    use_utc(spark)
    return hl.scan_history(read_table(spark, data_dir, "load_manifest"), read_table(spark, data_dir, "source_lines"))


def csv_detect_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scan(spark, data_dir).delimiters.select("file_name", "delimiter")


def csv_scan_headerless(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scan(spark, data_dir).kept.select("file_name", "line_no", "fields")


def csv_dropped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scan(spark, data_dir).dropped


def _load_history(spark: SparkSession, data_dir: str, table: str, loader) -> DataFrame:
    """Parse once into a positioned copy, append it, and return it."""
    wh = _warehouse(spark, data_dir, f"history-{table}")
    positioned = f"{wh.root}/_history_rows/{table}"
    write_once(loader(_scan(spark, data_dir)), positioned)
    rows = spark.read.parquet(positioned)
    wh.append(table, rows.drop("file_name", "line_no"))
    return rows


def load_history_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_history(spark, data_dir, HIRED_EMPLOYEES.name, hl.load_employees)


def load_history_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_history(spark, data_dir, DEPARTMENTS.name, hl.load_departments)


def load_history_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_history(spark, data_dir, JOBS.name, hl.load_jobs)


def null_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return hl.null_profile(_scan(spark, data_dir))


def history_id_coercion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return hl.id_coercion_failures(_scan(spark, data_dir))


def history_unparsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return hl.unparsed_dates(_scan(spark, data_dir))


def stage_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    scan = _scan(spark, data_dir).stored()
    hl.write_staged(scan, f"{new_workspace(spark, 'staged')}/files")
    return hl.staged_text(scan)


def load_staged_history_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the employee history files as headed CSV, then load the staged
    files back into typed hire rows (the route an external loader takes)."""
    out = f"{new_workspace(spark, 'staged')}/files"
    hl.write_staged(_scan(spark, data_dir).stored(), out)
    return hl.load_staged(spark, out, HIRED_EMPLOYEES.name)


def historical_load(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    load = hl.historical_load(read_table(spark, data_dir, "load_manifest"), read_table(spark, data_dir, "source_lines"),
                              f"{new_workspace(spark, 'staged')}/files")
    return load.status


def map_file_columns(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Which column of each employee file in ``folder`` holds which field."""
    _, d, j = _tables(spark, data_dir)
    return unlabelled_files.map_columns(unlabelled_files.scan_unlabelled(read_text_files(spark, folder)), d, j)


def load_unlabelled_files(spark: SparkSession, data_dir: str, folder: str) -> unlabelled_files.UnlabelledLoad:
    """Load employee files of unknown encoding, delimiter and column order, and append their rows to the hires."""
    _, d, j = _tables(spark, data_dir)
    load = unlabelled_files.load_unlabelled(read_text_files(spark, folder), d, j)
    load.rows = store(load.rows, "unlabelled-rows")
    _warehouse(spark, data_dir, "unlabelled").append(HIRED_EMPLOYEES.name, load.rows.drop("file_name", "line_no"))
    return load


# -- insert requests ---------------------------------------------------------

def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return rq.decode_requests(read_table(spark, data_dir, "api_requests"))


def _validation(spark: SparkSession, data_dir: str) -> val.Validation:
    _, d, j = _tables(spark, data_dir)
    return val.validate(_decoded(spark, data_dir), d, j)


def request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.request_records(_decoded(spark, data_dir))


def malformed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.malformed_requests(_decoded(spark, data_dir))


def record_type_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.record_type_errors(val.validate(_decoded(spark, data_dir)))


def blank_text_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.blank_text_records(val.validate(_decoded(spark, data_dir)))


def employee_batch_size_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.employee_batch_sizes(_decoded(spark, data_dir))


def request_hire_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.request_hire_dates(val.validate(_decoded(spark, data_dir)))


def record_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.rule_failures(_validation(spark, data_dir))


def batch_first_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.first_failures(_validation(spark, data_dir))


def insert_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.receipts(_validation(spark, data_dir))


def insert_rejects_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.rejects_by_field(_validation(spark, data_dir), _senders(spark, data_dir))


def _senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who sent each request: ``request_id, client_id, employee_ids``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/request_senders.parquet")


def history_vs_inserted_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    _, d, j = _tables(spark, data_dir)
    decoded = store(_decoded(spark, data_dir), "requests")
    return repair.history_vs_inserted_overlap(
        hl.load_employees(_scan(spark, data_dir)), decoded, _senders(spark, data_dir), val.validate(decoded, d, j))


def recover_rejected_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = store(_validation(spark, data_dir).checked.select(*ingest.CHECKED_COLUMNS), "checked")
    return repair.recover_rejected_employees(spark, val.Validation(checked), new_workspace(spark, "recovery")).records


def repair_employee_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair.repair_employee_ids(spark, _warehouse(spark, data_dir, "repair"))


def _insert(spark: SparkSession, data_dir: str, endpoint: str, warehouse: str | None) -> ingest.InsertRun:
    wh = _warehouse(spark, data_dir, f"insert-{endpoint}", path=warehouse)
    _, d, j = _tables(spark, data_dir)
    return ingest.apply_requests(spark, wh, read_table(spark, data_dir, "api_requests"), d, j, endpoints=[endpoint])


def insert_departments(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    log = _insert(spark, data_dir, "departments", warehouse).log
    return log.select("request_id", "pos", F.col("new_id").alias("department_id"),
                      F.col("label").alias("department_name"))


def insert_jobs(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    log = _insert(spark, data_dir, "jobs", warehouse).log
    return log.select("request_id", "pos", F.col("new_id").alias("job_id"), F.col("label").alias("job_title"))


def insert_employees(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    log = _insert(spark, data_dir, "employees", warehouse).log
    return log.select("request_id", "pos", F.col("new_id").alias("employee_id"), F.col("label").alias("name"),
                      "hire_date", "department_id", "job_id")


def generate_employees(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    wh = _warehouse(spark, data_dir, "generate")
    rows, _ = ingest.generate_employees(spark, wh, n)
    return rows


def append_departments_without_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir, "direct-departments")
    wh.append(DEPARTMENTS.name, ingest.department_names_without_ids(_decoded(spark, data_dir)))
    return wh.read(DEPARTMENTS.name)


def rebuild_hired_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir, "rebuild", with_base=False)
    for table, rows in hl.history_tables(_scan(spark, data_dir).stored()).items():
        wh.append(table, rows, "history")
    ingest.apply_requests(spark, wh, read_table(spark, data_dir, "api_requests"), wh.read(DEPARTMENTS.name),
                          wh.read(JOBS.name))
    return wh.read(HIRED_EMPLOYEES.name)


def backup_table(spark: SparkSession, data_dir: str, table: str = HIRED_EMPLOYEES.name, warehouse: str | None = None) -> DataFrame:
    """Back a table up beside its warehouse, where a later job finds the snapshot; returns the snapshot's rows."""
    wh = _warehouse(spark, data_dir, "backup", path=warehouse)
    snapshots.backup_table(spark, wh, table, f"{wh.root}/_snapshots")
    return snapshots.read_snapshot(spark, f"{wh.root}/_snapshots", table)


def restore_table(spark: SparkSession, data_dir: str, table: str = HIRED_EMPLOYEES.name, warehouse: str | None = None) -> DataFrame:
    """Restore a table of ``warehouse`` from its last backup.  Without a warehouse, back the given table up, change it, then restore it."""
    wh = _warehouse(spark, data_dir, "restore", path=warehouse)
    if warehouse is None:
        snapshots.backup_table(spark, wh, table, f"{wh.root}/_snapshots")
        if table == HIRED_EMPLOYEES.name:
            ingest.generate_employees(spark, wh)
    return snapshots.restore_table(spark, wh, table, f"{wh.root}/_snapshots")


def restore_and_replay(spark: SparkSession, data_dir: str, backup_at: str = "2025-07-01 00:00:00") -> DataFrame:
    """Insert the employee requests, with a backup at ``backup_at`` (UTC) between them; lose the table, then recover it."""
    wh = _warehouse(spark, data_dir, "recovery")
    _, d, j = _tables(spark, data_dir)
    requests, later = read_table(spark, data_dir, "api_requests"), F.col("received_at") >= F.lit(backup_at).cast("timestamp")
    ingest.apply_requests(spark, wh, requests.where(~later), d, j, endpoints=["employees"])
    recovery.backup_with_log(spark, wh, HIRED_EMPLOYEES.name, f"{wh.root}/_snapshots")
    ingest.apply_requests(spark, wh, requests.where(later), d, j, endpoints=["employees"])
    wh.replace(HIRED_EMPLOYEES.name, spark.createDataFrame([], HIRED_EMPLOYEES.schema))
    return recovery.restore_and_replay(spark, wh, HIRED_EMPLOYEES.name, f"{wh.root}/_snapshots")


# -- streams -----------------------------------------------------------------

def _stream_source(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str | None]:
    """Where a file stream finds a table: its own folder of part files, or the
    data folder filtered to the table's single file."""
    from hirebook.sources.warehouse import FileSystem

    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    if FileSystem(spark).is_dir(path):
        return path, None
    return data_dir, f"{table}.parquet"


def stream_validated_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = new_workspace(spark, "ingest-stream")
    wh = _warehouse(spark, data_dir, "ingest-stream")
    _, d, j = _tables(spark, data_dir)
    source, glob = _stream_source(spark, data_dir, "api_requests")
    ingest_stream.run_validated_ingest(spark, wh, source, d, j, f"{ws}/checkpoint", file_glob=glob)
    return ingest_stream.insert_log(spark, wh)


def insert_each_request_once(spark: SparkSession, data_dir: str, forget_after: timedelta | None = None,
                             warehouse: str | None = None) -> DataFrame:
    """A receipt per request, with the number of copies it answers; copies insert nothing."""
    ws = new_workspace(spark, "insert-once")
    wh = _warehouse(spark, data_dir, "insert-once", path=warehouse)
    _, d, j = _tables(spark, data_dir)
    source, glob = _stream_source(spark, data_dir, "api_requests")
    checkpoint = f"{warehouse.rstrip('/')}/_insert_once_checkpoint" if warehouse else f"{ws}/checkpoint"
    insert_once.run_insert_once(spark, wh, source, d, j, checkpoint, forget_after, file_glob=glob)
    return insert_once.request_receipts(spark, wh)


def stream_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = new_workspace(spark, "reject-stream")
    _, d, j = _tables(spark, data_dir)
    source, glob = _stream_source(spark, data_dir, "api_requests")
    ingest_stream.run_reject_counts(spark, source, d, j, f"{ws}/checkpoint", f"{ws}/counts", file_glob=glob)
    return ingest_stream.reject_counts(spark, f"{ws}/counts")


def client_reject_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When a client sent one bad request after another, less than six hours apart."""
    ws = new_workspace(spark, "reject-bursts")
    _, d, j = _tables(spark, data_dir)
    source, glob = _stream_source(spark, data_dir, "api_requests")
    reject_bursts.run_rejected_requests(spark, source, _senders(spark, data_dir), d, j, f"{ws}/checkpoint", f"{ws}/result", file_glob=glob)
    return reject_bursts.bursts(reject_bursts.rejected_requests(spark, f"{ws}/result"))


def live_hiring_dashboard(spark: SparkSession, data_dir: str, available_now: bool = True) -> DataFrame:
    """Insert employee requests as they arrive, under catalog views of the
    hiring reports, and count the rejected requests meanwhile."""
    ws = new_workspace(spark, "dashboard")
    wh = _warehouse(spark, data_dir, "dashboard")
    _, d, j = _tables(spark, data_dir)
    tables = [wh.sql_source(t) for t in (HIRED_EMPLOYEES.name, DEPARTMENTS.name, JOBS.name)]
    reports.create_report_views(spark, *tables, DEFAULT_YEAR, in_catalog=True)
    view = reports.create_all_years_view(spark, *tables)
    source, glob = _stream_source(spark, data_dir, "api_requests")
    ingest_stream.run_validated_ingest(spark, wh, source, d, j, f"{ws}/inserts", available_now, file_glob=glob,
                                       endpoints=["employees"])
    ingest_stream.run_reject_counts(spark, source, d, j, f"{ws}/rejects", f"{ws}/counts", file_glob=glob,
                                    available_now=available_now)
    return spark.table(f"`{view}`")


def stream_hires_by_quarter(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    ws = new_workspace(spark, "quarter-stream")
    _, d, j = _tables(spark, data_dir)
    source, glob = _stream_source(spark, data_dir, "hired_employees")
    report_stream.run_hires_by_quarter(spark, source, d, j, f"{ws}/checkpoint", f"{ws}/result", year,
                                       file_glob=glob)
    return report_stream.latest_result(spark, f"{ws}/checkpoint", f"{ws}/result")


def stream_departments_above_mean(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    ws = new_workspace(spark, "top-stream")
    _, d, _ = _tables(spark, data_dir)
    source, glob = _stream_source(spark, data_dir, "hired_employees")
    report_stream.run_departments_above_mean(spark, source, d, f"{ws}/checkpoint", f"{ws}/result", year,
                                             file_glob=glob)
    return report_stream.latest_result(spark, f"{ws}/checkpoint", f"{ws}/result")
