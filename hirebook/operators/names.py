"""Which known name is meant by a text that is slightly off.

Two texts at most k edits apart become equal when at most k characters are
deleted from each.  So both sides are listed with all their deletions and met
by an equi-join; only texts that meet are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirebook.session import store


def plain(text: Column) -> Column:
    """Lower case, without white space at the ends, inner runs of it as one space."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def deletions(text: Column, most: int) -> Column:
    """The distinct texts left after deleting up to ``most`` characters."""
    found = F.array(text)
    for _ in range(most):
        one_less = F.flatten(F.transform(found, lambda t: F.transform(
            F.sequence(F.lit(1), F.greatest(F.char_length(t), F.lit(1))),
            lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.char_length(t))))))
        found = F.array_distinct(F.concat(found, one_less))
    return found


def nearest_names(entered: DataFrame, names: DataFrame, farthest: int = 2) -> DataFrame:
    """For each row of ``entered`` the names at the smallest edit distance, ``farthest`` at most.

    ``entered`` has ``kind, entered`` and other columns, which are kept; ``names`` has ``kind, name``.  Adds
    ``distance``, null if no name is near enough, and ``suggestions`` in code-point order.
    """
    names = store(names.where("name IS NOT NULL").distinct().withColumn("plain_name", plain(F.col("name"))), "names")
    texts = entered.select("kind", "entered").distinct().withColumn("plain_text", plain(F.col("entered")))
    # A text much longer than every name is near none, and its deletions would be many.
    longest = names.groupBy("kind").agg(F.max(F.char_length("plain_name")).alias("longest"))
    short = texts.join(longest, "kind").where(F.char_length("plain_text") <= F.col("longest") + farthest)
    met = short.withColumn("left_over", F.explode(deletions(F.col("plain_text"), farthest))).join(
        names.withColumn("left_over", F.explode(deletions(F.col("plain_name"), farthest))), ["kind", "left_over"])
    distance = F.levenshtein("plain_text", "plain_name")
    near = met.select("kind", "entered", "name", distance.alias("distance")).where(F.col("distance") <= farthest).distinct()
    best = near.groupBy("kind", "entered").agg(F.min("distance").alias("distance"))
    found = near.join(best, ["kind", "entered", "distance"]).groupBy("kind", "entered", "distance").agg(
        F.array_sort(F.collect_set("name")).alias("suggestions"))
    return entered.join(found, ["kind", "entered"], "left").withColumn(
        "suggestions", F.coalesce("suggestions", F.array().cast("array<string>")))


def suggest_intended_names(staff: DataFrame, departments: DataFrame, jobs: DataFrame, farthest: int = 2) -> DataFrame:
    """Departments and jobs of the staff export that don't exist, with those that may be meant.

    ``kind, entered, rows, distance, suggestions``; ``rows`` counts the export rows with the text.
    """
    names = departments.select(F.lit("department").alias("kind"), F.col("department_name").alias("name")).unionAll(
        jobs.select(F.lit("job").alias("kind"), F.col("job_title").alias("name")))
    texts = staff.select(F.inline(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("entered")) for k in ("department", "job")])))
    counted = texts.where(F.col("entered").rlike(r"(?U)\S")).groupBy("kind", "entered").agg(F.count(F.lit(1)).alias("rows"))
    unknown = counted.join(names.withColumnRenamed("name", "entered"), ["kind", "entered"], "left_anti")
    return nearest_names(store(unknown, "unknown-names"), names, farthest).select("kind", "entered", "rows", "distance", "suggestions")
