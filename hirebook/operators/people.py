"""People who stand in a staff list under several employee ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirebook.operators.names import plain
from hirebook.operators.reachability import components
from hirebook.session import new_workspace, store


def _to_smallest(rows: DataFrame, key: list[str]) -> DataFrame:
    """Edges from each row to the smallest id that shares its key: one per row, however large the group."""
    least = rows.groupBy(*key).agg(F.min("id").alias("v"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return rows.join(least, key).select(F.col("id").alias("u"), "v")


def people_with_several_ids(staff: DataFrame) -> DataFrame:
    """``employee_id, person_id, ids`` of everyone found under two ids or more.

    Rows are one person if they share an email address, or a birth date and a name up to one inserted, deleted or
    replaced character, also through others.  Case and white space don't count; missing values match nothing.
    ``person_id`` is the person's smallest employee id.  Rows without an employee id are left out.

    Pairs are never compared.  Names that differ by a replacement are equal once that character is masked; a name
    with one more character equals the shorter one once it is deleted.  So each name meets its like under a few keys.
    """
    def value(column: str):
        text = plain(F.col(column))
        return F.when(text != "", text)

    people = store(staff.where("employee_id IS NOT NULL").select(
        F.col("employee_id").cast("bigint").alias("id"), value("full_name").alias("name"), value("email").alias("email"), "birth_date"), "people")
    by_email = _to_smallest(people.where("email IS NOT NULL").select("id", "email"), ["email"])

    named = people.where("name IS NOT NULL AND birth_date IS NOT NULL")
    same = _to_smallest(named.select("id", "birth_date", "name"), ["birth_date", "name"])
    # One row for each name of a birth date from here on.
    distinct = store(named.groupBy("birth_date", "name").agg(F.min("id").alias("id")), "names-of-a-day")
    at = F.explode(F.sequence(F.lit(1), F.char_length("name"))).alias("at")
    cut = store(distinct.select("*", at).select(
        "birth_date", "id", "at", F.expr("concat(left(name, at - 1), substr(name, at + 1))").alias("rest")), "shortened")
    replaced = _to_smallest(cut, ["birth_date", "at", "rest"])
    inserted = cut.join(distinct.select("birth_date", F.col("name").alias("rest"), F.col("id").alias("v")), ["birth_date", "rest"]).select(
        F.col("id").alias("u"), "v")
    edges = by_email.unionAll(same).unionAll(replaced).unionAll(inserted)
    found = store(components(edges, new_workspace(staff.sparkSession, "people")).select(
        F.col("vertex").alias("employee_id"), F.col("root").alias("person_id")).distinct(), "persons")
    return found.join(found.groupBy("person_id").agg(F.count(F.lit(1)).alias("ids")), "person_id").select("employee_id", "person_id", "ids")
