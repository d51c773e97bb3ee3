"""The historical load: headerless history files into typed tables.

For every manifest file the load detects the delimiter, splits and names the
fields, coerces the employee file's foreign keys, profiles nulls and stages
the file as headed comma-separated text.  A file without a fitting delimiter
is skipped and the others go on.  Every step is one distributed plan over
all files at once: nothing loops over files on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirebook.functions.csv import csv_quote
from hirebook.functions.dates import history_timestamp
from hirebook.functions.numbers import whole_long
from hirebook.operators.numbering import number_rows
from hirebook.schemas import DEPARTMENTS, HIRED_EMPLOYEES, JOBS, TABLES
from hirebook.session import shuffle_partitions, store
from hirebook.sources.history import ScannedLines, detect_delimiters, header_field, max_width, scan_lines

ID_COLUMNS = ["employee_id", "department_id", "job_id"]
FOREIGN_KEYS = ["department_id", "job_id"]


@dataclass
class HistoryScan:
    manifest: DataFrame
    delimiters: DataFrame
    scanned: ScannedLines
    widest: int

    @property
    def kept(self) -> DataFrame:
        return self.scanned.kept

    @property
    def dropped(self) -> DataFrame:
        return self.scanned.dropped

    def stored(self) -> HistoryScan:
        """The same scan over a written copy of its parsed lines, for jobs
        that read them more than once."""
        return replace(self, scanned=ScannedLines(store(self.scanned.lines, "history-lines")))


def scan_history(manifest: DataFrame, lines: DataFrame) -> HistoryScan:
    """Detect every file's delimiter once and prepare the line scan.

    The per-file result (one row per manifest file) is written once, so the
    jobs that read it several times (the scan, the null profile's headers,
    the staged header rows, the status) do not detect again.
    """
    delimiters = store(detect_delimiters(manifest, lines), "delimiters")
    widest = max_width(manifest)
    return HistoryScan(manifest, delimiters, scan_lines(delimiters, lines, widest), widest)


def load_employees(scan: HistoryScan) -> DataFrame:
    """Typed hire rows of the hired_employees files."""
    rows = scan.kept.where(F.col("destination") == HIRED_EMPLOYEES.name)
    return rows.select(
        "file_name",
        "line_no",
        whole_long(header_field("employee_id")).alias("employee_id"),
        header_field("name").alias("name"),
        history_timestamp(header_field("hire_date")).alias("hire_date"),
        whole_long(header_field("department_id")).alias("department_id"),
        whole_long(header_field("job_id")).alias("job_id"),
    )


def load_departments(scan: HistoryScan) -> DataFrame:
    rows = scan.kept.where(F.col("destination") == DEPARTMENTS.name)
    return rows.select(
        "file_name",
        "line_no",
        whole_long(header_field("department_id")).alias("department_id"),
        header_field("department_name").alias("department_name"),
    )


def load_jobs(scan: HistoryScan) -> DataFrame:
    rows = scan.kept.where(F.col("destination") == JOBS.name)
    return rows.select(
        "file_name",
        "line_no",
        whole_long(header_field("job_id")).alias("job_id"),
        header_field("job_title").alias("job_title"),
    )


def _coerced_fields(kept: DataFrame, widest: int) -> DataFrame:
    """Kept lines with the employee files' foreign keys coerced to integer text.

    Built from ``widest`` plain array slots cut to each file's width rather
    than a higher-order ``transform``, so the projection stays in generated
    code.
    """
    is_emp = F.col("destination") == HIRED_EMPLOYEES.name

    def slot(i: int) -> Column:
        value, header = F.get(F.col("fields"), F.lit(i)), F.get(F.col("headers"), F.lit(i))
        return F.when(is_emp & header.isin(FOREIGN_KEYS), whole_long(value).cast("string")).otherwise(value)

    slots = F.array(*[slot(i) for i in range(max(widest, 1))])
    staged = F.slice(slots, 1, F.greatest(F.size("fields"), F.lit(1)))
    return kept.withColumn("staged", F.when(F.size("fields") > 0, staged).otherwise(F.col("fields")))


def null_profile(scan: HistoryScan) -> DataFrame:
    """Null count per staged file and header, after foreign-key coercion.

    One aggregate over (file, column position); files with no kept lines
    still get a zero per header through a join to the manifest headers.
    """
    cells = _coerced_fields(scan.kept, scan.widest).select(
        "file_name", F.posexplode("staged").alias("idx", "value")
    )
    counts = cells.groupBy("file_name", "idx").agg(F.count_if(F.col("value").isNull()).alias("null_count"))
    headers = scan.delimiters.where(F.col("delimiter").isNotNull()).select(
        "file_name", F.posexplode("headers").alias("idx", "column_name")
    )
    return headers.join(counts, ["file_name", "idx"], "left").select(
        "file_name", "column_name", F.coalesce(F.col("null_count"), F.lit(0)).cast("bigint").alias("null_count")
    )


def id_coercion_failures(scan: HistoryScan) -> DataFrame:
    """Present id values of employee files that are not whole 64-bit integers."""
    rows = scan.kept.where(F.col("destination") == HIRED_EMPLOYEES.name)
    cells = rows.select(
        "file_name",
        "line_no",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), header_field(c).alias("raw_value"))
                            for c in ID_COLUMNS])).alias("cell"),
    ).select("file_name", "line_no", "cell.*")
    return cells.where(F.col("raw_value").isNotNull() & whole_long(F.col("raw_value")).isNull())


def unparsed_dates(scan: HistoryScan) -> DataFrame:
    """Present hire dates of employee files that are no accepted date form."""
    rows = scan.kept.where(F.col("destination") == HIRED_EMPLOYEES.name)
    raw = header_field("hire_date")
    return rows.where(raw.isNotNull() & history_timestamp(raw).isNull()).select(
        "file_name", "line_no", raw.alias("raw_value")
    )


def staged_text(scan: HistoryScan) -> DataFrame:
    """The staged CSV lines of each detected file: a header row (row 0), then
    the kept lines in line order, numbered from 1."""
    quoted = F.array(*[csv_quote(F.get(F.col("staged"), F.lit(i))) for i in range(max(scan.widest, 1))])
    body = _coerced_fields(scan.kept, scan.widest).select(
        "file_name",
        "line_no",
        F.array_join(F.slice(quoted, 1, F.greatest(F.size("staged"), F.lit(1))), ",").alias("text"),
    )
    numbered = number_rows(body, ["line_no"], groups=["file_name"], out="row_no",
                           broadcast_offsets=False).select("file_name", "row_no", "text")
    header = scan.delimiters.where(F.col("delimiter").isNotNull()).select(
        "file_name", F.lit(0).cast("bigint").alias("row_no"), F.array_join("headers", ",").alias("text")
    )
    return header.unionByName(numbered)


# CSV options for staged files, written and read: a header in every part
# file, quotes doubled inside quoted values, values that may hold line
# breaks, and no trimming of values.
STAGED_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def write_staged(scan: HistoryScan, out_dir: str, encoding: str = "UTF-8") -> str:
    """Write each detected file as headed comma CSV; returns the folder written.

    Columns are found by header name and written in the order of the destination's table, under
    ``<destination>/file_name=<file>``, so files whose headers come in another order are staged alike.  One write
    runs per destination.  The set goes into a staging folder and is published as the next ``version=<n>`` of
    ``out_dir`` with a rename: readers then take the newest version, and nothing already written is removed.  Rows
    are range-partitioned on (file, line) and sorted, so a large file is spread over many tasks and its part files,
    read in name order, hold its lines in order; every part file starts with the header.
    """
    import uuid

    from hirebook.sources.warehouse import FileSystem, latest_version

    rows = _coerced_fields(scan.kept, scan.widest)
    n = shuffle_partitions(rows.sparkSession)
    staging = f"{out_dir.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    for spec in TABLES.values():
        (
            rows.where(F.col("destination") == spec.name)
            .repartitionByRange(n, "file_name", "line_no")
            .sortWithinPartitions("file_name", "line_no")
            .select("file_name", *[header_field(c, "staged").alias(c) for c in spec.columns])
            .write.options(**STAGED_CSV_OPTIONS, encoding=encoding)
            .partitionBy("file_name")
            .csv(f"{staging}/{spec.name}")
        )
    fs = FileSystem(rows.sparkSession)
    current = latest_version(fs, out_dir, "version")
    target = f"{out_dir.rstrip('/')}/version={0 if current is None else current + 1}"
    fs.rename(staging, target)
    return target


def latest_staged(spark, out_dir: str) -> str:
    """The newest published version of a staging folder."""
    from hirebook.sources.warehouse import FileSystem, latest_version

    current = latest_version(FileSystem(spark), out_dir, "version")
    if current is None:
        raise LookupError(f"nothing staged under {out_dir}")
    return f"{out_dir.rstrip('/')}/version={current}"


def load_staged(spark, out_dir: str, destination: str, encoding: str = "UTF-8") -> DataFrame:
    """Typed rows of the newest staged files of one destination, with their ``file_name``.

    Every id column goes through the whole-integer coercion, so ids staged as ``12`` or ``12.0`` load alike, and
    hire dates through the history date rule; text stays as staged.
    """
    spec = TABLES[destination]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*spec.columns, "file_name"]])
    raw = spark.read.schema(schema).options(**STAGED_CSV_OPTIONS, encoding=encoding).csv(f"{latest_staged(spark, out_dir)}/{destination}")
    typed = {c: whole_long(F.col(c)) if c.endswith("_id") else history_timestamp(F.col(c)) if c == "hire_date" else F.col(c)
             for c in spec.columns}
    return raw.select("file_name", *[value.alias(c) for c, value in typed.items()])


def load_status(scan: HistoryScan) -> DataFrame:
    """One row per manifest file: delimiter, status, kept and dropped lines."""
    per_file = scan.scanned.lines.groupBy("file_name").agg(
        F.count_if(F.col("field_count") <= F.col("width")).alias("rows_kept"),
        F.count_if(F.col("field_count") > F.col("width")).alias("lines_dropped"),
    )
    return scan.delimiters.join(per_file, "file_name", "left").select(
        "file_name",
        "destination",
        "delimiter",
        F.when(F.col("delimiter").isNotNull(), "staged").otherwise("skipped").alias("status"),
        F.coalesce(F.col("rows_kept"), F.lit(0)).cast("bigint").alias("rows_kept"),
        F.coalesce(F.col("lines_dropped"), F.lit(0)).cast("bigint").alias("lines_dropped"),
    )


class HistoricalLoad:
    """What a historical load produced; each member is built when first used."""

    def __init__(self, scan: HistoryScan):
        self.scan = scan

    @property
    def status(self) -> DataFrame:
        return load_status(self.scan)

    @property
    def dropped(self) -> DataFrame:
        return self.scan.dropped

    @property
    def null_profile(self) -> DataFrame:
        return null_profile(self.scan)

    @property
    def staged(self) -> DataFrame:
        return staged_text(self.scan)


def historical_load(manifest: DataFrame, lines: DataFrame, stage_dir: str | None = None) -> HistoricalLoad:
    """Run the whole load; when ``stage_dir`` is given, write the staged files."""
    scan = scan_history(manifest, lines).stored()
    if stage_dir is not None:
        write_staged(scan, stage_dir)
    return HistoricalLoad(scan)


def history_tables(scan: HistoryScan) -> dict[str, DataFrame]:
    """The three typed tables the history files load, without file positions."""
    return {
        DEPARTMENTS.name: load_departments(scan).drop("file_name", "line_no"),
        JOBS.name: load_jobs(scan).drop("file_name", "line_no"),
        HIRED_EMPLOYEES.name: load_employees(scan).drop("file_name", "line_no"),
    }
