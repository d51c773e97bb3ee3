"""Table specifications of the hiring data set.

A table spec names a table, its key column, its label column and its Spark
schema.  Every column is nullable and no key is assumed unique: history
loads keep nulls and repeated ids, and old inserts handed one id to a whole
batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    id_column: str
    label_column: str
    schema: T.StructType

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


DEPARTMENTS = TableSpec(
    "departments",
    "department_id",
    "department_name",
    T.StructType(
        [
            T.StructField("department_id", T.LongType()),
            T.StructField("department_name", T.StringType()),
        ]
    ),
)

JOBS = TableSpec(
    "jobs",
    "job_id",
    "job_title",
    T.StructType(
        [
            T.StructField("job_id", T.LongType()),
            T.StructField("job_title", T.StringType()),
        ]
    ),
)

HIRED_EMPLOYEES = TableSpec(
    "hired_employees",
    "employee_id",
    "name",
    T.StructType(
        [
            T.StructField("employee_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("hire_date", T.TimestampType()),
            T.StructField("department_id", T.LongType()),
            T.StructField("job_id", T.LongType()),
        ]
    ),
)

TABLES = {spec.name: spec for spec in (DEPARTMENTS, JOBS, HIRED_EMPLOYEES)}

# Which insert endpoint feeds which table.
ENDPOINT_TABLES = {
    "departments": DEPARTMENTS,
    "jobs": JOBS,
    "employees": HIRED_EMPLOYEES,
}

LOAD_MANIFEST = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("headers", T.ArrayType(T.StringType())),
    ]
)

SOURCE_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

API_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select a table's columns by name, in order, cast to its types.

    Columns the frame lacks become nulls, as an append by column name does.
    """
    from pyspark.sql import functions as F

    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in spec.schema.fields
        ]
    )
