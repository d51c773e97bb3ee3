"""Validation of insert requests, as one plan over decoded element rows.

Rules, in the order the insert service applies them:

1. ``payload``: the body must be a JSON array;
2. ``type`` and ``blank`` over all records: every required field present,
   not null and of its type; names and titles not blank;
3. ``batch_size``: an employee request holds 1 to 1,000 records;
4. per record ``date``, ``department`` and ``job``: the hire date has an
   accepted form, and both ids exist in the dimension tables.

One failing record rejects its whole request.  Each failure is a struct
``(stage, pos, field_ord, rule_ord, field, rule, problem, detail)`` whose
natural ordering is the order in which the service reports failures, so the
reported failure of a request is the minimum of its failures.  Each row
carries an array with one slot per rule, null where the rule passed.

The id checks are joins against the distinct non-null ids of each dimension
(a left join with a found flag), never a lookup per record.  The dimension
side is small and Catalyst broadcasts it from its statistics; a large
dimension falls back to a shuffle join without any change here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirebook.functions.dates import request_timestamp
from hirebook.functions.numbers import is_whole_number_text, whole_long
from hirebook.functions.text import is_blank

# Required fields per endpoint, in the service's field order, with their kind.
REQUIRED_FIELDS = {
    "employees": [("name", "text"), ("hire_date", "text"), ("department_id", "integer"), ("job_id", "integer")],
    "departments": [("department_name", "text")],
    "jobs": [("job_title", "text")],
}

# Text fields that must not be blank, per endpoint.
LABEL_FIELDS = {"employees": "name", "departments": "department_name", "jobs": "job_title"}

# A JSON string that reads as an integer: optional white space and sign,
# digits, optionally a point with one or more zeros.  White space is the
# Unicode class used by the blank rule, U+001C to U+001F included.
_WS = r"[\s\x{1c}-\x{1f}]"
INTEGER_STRING = rf"(?U)^{_WS}*[+-]?[0-9]+(\.0+)?{_WS}*\z"

DEFAULT_MIN_RECORDS = 1
DEFAULT_MAX_RECORDS = 1000

_ALL_FIELDS = sorted({f for fields in REQUIRED_FIELDS.values() for f, _ in fields})


def _lookup(field: str) -> tuple[Column, Column, Column]:
    idx = F.array_position(F.col("keys"), F.lit(field)).cast("int")
    present = F.coalesce(idx > 0, F.lit(False))
    return present, F.get(F.col("types"), idx - 1), F.get(F.col("values"), idx - 1)


def integer_type_ok(json_type: Column, value: Column) -> Column:
    """A JSON integer, a boolean, a number with zero fraction, or a string of
    digits optionally followed by a point and zeros."""
    return (
        (json_type == "boolean")
        | ((json_type == "number") & is_whole_number_text(value))
        | ((json_type == "string") & value.rlike(INTEGER_STRING))
    )


def integer_value(json_type: Column, value: Column) -> Column:
    """The integer a typed-ok field holds (``true`` is 1, ``false`` 0)."""
    trimmed = F.regexp_replace(value, rf"(?U)^{_WS}+|{_WS}+\z", "")
    return F.when(json_type == "boolean", F.when(value == "true", F.lit(1).cast("bigint")).otherwise(F.lit(0).cast("bigint"))).otherwise(
        whole_long(trimmed)
    )


def _rank(stage: int, pos: Column, field_ord: int, rule_ord: int) -> Column:
    """A failure's place in the report order as one 64-bit number.

    Bits 56 and up hold the stage, bits 16 to 47 the position plus one (0 for
    a request-level failure), bits 8 to 15 the field order plus one and bits
    0 to 7 the rule order, so the smallest rank is the reported failure and
    a plain ``min`` finds it in a hash aggregate.
    """
    p = F.coalesce(pos.cast("long") + 1, F.lit(0).cast("long"))
    return (F.lit(stage << 56).cast("long") + F.shiftleft(p, 16) + F.lit(((field_ord + 1) << 8) + rule_ord).cast("long"))


def _failure(stage: int, pos: Column, field_ord: int, rule_ord: int, field: str | None, rule: str,
             problem: Column | None = None, detail: Column | None = None) -> Column:
    return F.struct(
        _rank(stage, pos, field_ord, rule_ord).alias("rank"),
        F.lit(stage).alias("stage"),
        pos.cast("int").alias("pos"),
        F.lit(field_ord).alias("field_ord"),
        F.lit(rule_ord).alias("rule_ord"),
        F.lit(field).cast("string").alias("field"),
        F.lit(rule).alias("rule"),
        (problem if problem is not None else F.lit(None)).cast("string").alias("problem"),
        (detail if detail is not None else F.lit(None)).cast("string").alias("detail"),
    )


@dataclass
class Validation:
    """The validated form of a set of decoded requests.

    ``checked`` holds every decoded row with its typed values and its
    ``failures`` array; the other members are views of it.
    """

    checked: DataFrame

    @property
    def failures(self) -> DataFrame:
        """One row per failure."""
        exploded = self.checked.select(
            "request_id", "endpoint", "received_at", "copy", F.explode_outer("failures").alias("f")
        )
        return exploded.where(F.col("f").isNotNull()).select(
            "request_id", "endpoint", "received_at", "copy", "f", "f.*")

    @property
    def per_request(self) -> DataFrame:
        """One row per request row: body kind, element count and the
        reported failure (``first``, null when accepted), in one aggregate."""
        folded = self.checked.groupBy("request_id", "endpoint", "received_at", "copy", "body_kind").agg(
            F.max("n_elements").alias("n_elements"),
            F.min(F.array_min("ranks")).alias("first_rank"),
        )
        return folded.withColumn("first", decode_rank(F.col("first_rank"), F.col("endpoint"))).drop("first_rank")

    @property
    def first_failures(self) -> DataFrame:
        """The reported failure of each rejected request."""
        return self.per_request.where(F.col("first").isNotNull()).select(
            "request_id", "endpoint", "received_at", "copy", "first.*")

    @property
    def requests(self) -> DataFrame:
        """One row per request row with its element count."""
        return self.per_request.select("request_id", "endpoint", "received_at", "copy", "body_kind", "n_elements")

    @property
    def verdicts(self) -> DataFrame:
        """Every request row with ``status``, ``rows`` and reported ``rule``."""
        ok = F.col("first").isNull()
        return self.per_request.select(
            "request_id",
            "endpoint",
            "received_at",
            "copy",
            F.when(ok, "ok").otherwise("rejected").alias("status"),
            F.when(ok, F.coalesce(F.col("n_elements"), F.lit(0))).otherwise(F.lit(0)).cast("int").alias("rows"),
            F.col("first.rule").alias("rule"),
        )

    @property
    def accepted_records(self) -> DataFrame:
        """Element rows of accepted requests, with typed values."""
        accepted = self.per_request.where(F.col("first").isNull()).select("request_id", "copy")
        return self.checked.where(F.col("pos").isNotNull()).join(accepted, ["request_id", "copy"], "left_semi")


def validate(
    decoded: DataFrame,
    departments: DataFrame | None = None,
    jobs: DataFrame | None = None,
    min_records: int = DEFAULT_MIN_RECORDS,
    max_records: int = DEFAULT_MAX_RECORDS,
) -> Validation:
    """Attach the rules to the decoded rows of :func:`decode_requests`.

    Without ``departments`` or ``jobs``, the rule that looks ids up there is
    left out and its table isn't read.
    """
    ep = F.col("endpoint")
    pos = F.col("pos")
    is_element = pos.isNotNull()
    is_object = F.col("elem_type") == "object"

    df = decoded
    for field in _ALL_FIELDS:
        present, jtype, value = _lookup(field)
        df = df.withColumn(f"{field}__present", present).withColumn(f"{field}__type", jtype).withColumn(
            f"{field}__value", value
        )

    kinds = {f: k for fields in REQUIRED_FIELDS.values() for f, k in fields}
    for field in _ALL_FIELDS:
        jtype, value = F.col(f"{field}__type"), F.col(f"{field}__value")
        ok = (jtype == "string") if kinds[field] == "text" else integer_type_ok(jtype, value)
        df = df.withColumn(f"{field}__ok", F.coalesce(ok, F.lit(False)))

    def type_ok(field: str, kind: str) -> Column:
        return F.col(f"{field}__ok")

    def problem(field: str, kind: str) -> Column:
        return (
            F.when(~F.col(f"{field}__present"), "missing")
            .when(F.col(f"{field}__type") == "null", "null")
            .when(~type_ok(field, kind), "wrong_type")
        )

    # Typed values, used by the rules below and by the inserts.
    emp = ep == "employees"
    df = (
        df.withColumn("label", F.coalesce(
            F.when(emp, F.col("name__value")),
            F.when(ep == "departments", F.col("department_name__value")),
            F.when(ep == "jobs", F.col("job_title__value")),
        ))
        .withColumn("hire_ts", F.when(emp & type_ok("hire_date", "text"), request_timestamp(F.col("hire_date__value"))))
        .withColumn("department_value", F.when(emp & type_ok("department_id", "integer"),
                                               integer_value(F.col("department_id__type"), F.col("department_id__value"))))
        .withColumn("job_value", F.when(emp & type_ok("job_id", "integer"),
                                        integer_value(F.col("job_id__type"), F.col("job_id__value"))))
    )

    if departments is not None:
        dept_ids = departments.where(F.col("department_id").isNotNull()).select(
            F.col("department_id").alias("_dept_id")).distinct().withColumn("_dept_found", F.lit(True))
        df = df.join(dept_ids, F.col("department_value") == F.col("_dept_id"), "left").drop("_dept_id")
    if jobs is not None:
        job_ids = jobs.where(F.col("job_id").isNotNull()).select(
            F.col("job_id").alias("_job_id")).distinct().withColumn("_job_found", F.lit(True))
        df = df.join(job_ids, F.col("job_value") == F.col("_job_id"), "left").drop("_job_id")

    rules: list[Column] = [
        F.when(F.col("body_kind") != "array", _failure(1, F.lit(None), 0, 0, None, "payload")),
        F.when(is_element & ~is_object, _failure(2, pos, -1, 0, None, "type", F.lit("not_object"))),
        F.when(
            emp & (F.col("body_kind") == "array") & (pos.isNull() | (pos == 0))
            & ~F.coalesce(F.col("n_elements"), F.lit(0)).between(min_records, max_records),
            _failure(3, F.lit(None), 0, 0, None, "batch_size"),
        ),
    ]
    for endpoint, fields in REQUIRED_FIELDS.items():
        here = (ep == endpoint) & is_element & is_object
        for order, (field, kind) in enumerate(fields):
            p = problem(field, kind)
            rules.append(F.when(here & p.isNotNull(), _failure(2, pos, order, 0, field, "type", p)))
            if field == LABEL_FIELDS[endpoint]:
                value = F.col(f"{field}__value")
                rules.append(
                    F.when(here & type_ok(field, kind) & is_blank(value),
                           _failure(2, pos, order, 1, field, "blank", detail=value))
                )
    here = emp & is_element & is_object
    rules.append(F.when(here & type_ok("hire_date", "text") & F.col("hire_ts").isNull(),
                        _failure(4, pos, 0, 0, "hire_date", "date")))
    if departments is not None:
        rules.append(F.when(here & type_ok("department_id", "integer") & F.col("_dept_found").isNull(),
                            _failure(4, pos, 1, 0, "department_id", "department")))
    if jobs is not None:
        rules.append(F.when(here & type_ok("job_id", "integer") & F.col("_job_found").isNull(),
                            _failure(4, pos, 2, 0, "job_id", "job")))
    # Rules that do not apply leave nulls in the array; ``array_min`` and the
    # null filter after exploding skip them.  (A higher-order ``filter`` here
    # would take the whole projection out of whole-stage code generation.)
    df = df.withColumn("failures", F.array(*rules)).withColumn(
        "ranks", F.array(*[F.when(r.isNotNull(), r.getField("rank")) for r in rules]))
    return Validation(df)


def decode_rank(rank: Column, endpoint: Column) -> Column:
    """The reported failure ``(stage, pos, field, rule)`` a rank stands for."""
    stage = F.shiftright(rank, 56)
    pos = (F.shiftright(rank, 16).bitwiseAND(F.lit(0xFFFFFFFF)) - 1).cast("int")
    field_ord = (F.shiftright(rank, 8).bitwiseAND(F.lit(0xFF)) - 1).cast("int")
    rule_ord = rank.bitwiseAND(F.lit(0xFF))
    names = F.coalesce(*[F.when(endpoint == ep, F.array(*[F.lit(f) for f, _ in fields]))
                         for ep, fields in REQUIRED_FIELDS.items()])
    stage4 = F.array(F.lit("hire_date"), F.lit("department_id"), F.lit("job_id"))
    field = (F.when(stage == 2, F.when(field_ord >= 0, F.get(names, field_ord)))
             .when(stage == 4, F.get(stage4, field_ord)))
    rule = (F.when(stage == 1, "payload").when(stage == 3, "batch_size")
            .when(stage == 2, F.when(rule_ord == 0, "type").otherwise("blank"))
            .when(stage == 4, F.get(F.array(F.lit("date"), F.lit("department"), F.lit("job")), field_ord)))
    return F.when(rank.isNotNull(), F.struct(
        stage.cast("int").alias("stage"),
        F.when(pos >= 0, pos).alias("pos"),
        field.alias("field"),
        rule.alias("rule"),
    ))


def record_type_errors(v: Validation) -> DataFrame:
    """Missing, null or wrongly typed required fields, per copy."""
    f = v.failures.where(F.col("rule") == "type")
    return f.select("request_id", "endpoint", "pos", "field", "problem")


def blank_text_records(v: Validation) -> DataFrame:
    """Required names or titles that hold only white space, per copy."""
    f = v.failures.where(F.col("rule") == "blank")
    return f.select("request_id", "endpoint", "pos", "field", F.col("detail").alias("value"))


def employee_batch_sizes(decoded: DataFrame, min_records: int = DEFAULT_MIN_RECORDS,
                         max_records: int = DEFAULT_MAX_RECORDS) -> DataFrame:
    """Record counts of employee requests with an array body, per copy.

    Every decoded row carries its request's count, so one row of each
    request answers this without grouping.
    """
    r = decoded.where((F.col("endpoint") == "employees") & (F.col("body_kind") == "array")
                      & (F.coalesce(F.col("pos"), F.lit(0)) == 0))
    return r.select(
        "request_id",
        F.col("n_elements").cast("int").alias("records"),
        F.col("n_elements").between(min_records, max_records).alias("within_limit"),
    )


def request_hire_dates(v: Validation) -> DataFrame:
    """Submitted hire date texts of employee records and their parse, per copy."""
    r = v.checked.where(
        (F.col("endpoint") == "employees") & F.col("pos").isNotNull() & (F.col("hire_date__type") == "string")
    )
    return r.select(
        "request_id", "pos", F.col("hire_date__value").alias("raw"), F.col("hire_ts").alias("hire_date")
    )


def rule_failures(v: Validation) -> DataFrame:
    """Every failure as a rejects table, per copy."""
    return v.failures.select("request_id", "endpoint", "pos", "field", "rule")


def rejects_by_field(v: Validation, senders: DataFrame) -> DataFrame:
    """Failing records and requests per client, day, endpoint, rule and field.

    Failures are counted per request first, so a client that sends most of
    the requests costs a partial aggregate.
    """
    per_request = v.failures.groupBy("request_id", "endpoint", "received_at", "copy", "rule", "field").agg(
        F.count("pos").alias("elements"))
    return per_request.join(senders.select("request_id", "client_id"), "request_id", "left").groupBy(
        "client_id", F.to_date("received_at").alias("day"), "endpoint", "rule", "field"
    ).agg(F.sum("elements").alias("records"), F.count(F.lit(1)).alias("requests"))


def first_failures(v: Validation) -> DataFrame:
    """The reported failure of each rejected request, per copy."""
    return v.first_failures.select("request_id", "endpoint", "received_at", "pos", "field", "rule")


def receipts(v: Validation) -> DataFrame:
    """A receipt for every request, per copy."""
    return v.verdicts.select("request_id", "endpoint", "received_at", "status", "rows", "rule")
