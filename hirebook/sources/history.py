"""Headerless delimited history files, held as one row per line.

``lines`` has ``file_name, line_no, text``; ``manifest`` has ``file_name,
destination, headers`` and names each file's columns by position.  Files
declare no delimiter, so the first non-blank line of each file decides it.

All work is a plan over the lines: the first line of each file is found with
a partial aggregate, so one file holding most lines still costs no more than
a map-side combine, and the per-file result, one row per file, joins back to
the lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirebook.functions.csv import CANDIDATE_DELIMITERS, clean_field, field_count, split_by
from hirebook.session import store


def detect_delimiters(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per manifest file: the first candidate delimiter that splits the
    file's first non-blank line into as many fields as the manifest has
    headers, else null (also for a file with no lines).

    Columns: ``file_name, destination, headers, width, delimiter``.
    """
    # The lowest non-blank line number per file is a hash aggregate on a
    # long with a map-side combine.  The numbers, one row per file, are
    # written first: their real size then lets Spark broadcast them to the
    # lines instead of shuffling every line's text.  (``min_by`` over a
    # string would run as a sort aggregate over every line.)
    non_blank = lines.where(F.col("text") != "")
    first_no = store(non_blank.groupBy("file_name").agg(F.min("line_no").alias("line_no")), "first-lines")
    first = non_blank.join(first_no, ["file_name", "line_no"]).groupBy("file_name").agg(
        F.first("text").alias("first_line"))
    width = F.size("headers")
    choice: Column | None = None
    for d in CANDIDATE_DELIMITERS:
        hit = field_count(F.col("first_line"), d) == width
        choice = F.when(hit, F.lit(d)) if choice is None else choice.when(hit, F.lit(d))
    return manifest.join(first, "file_name", "left").select(
        "file_name",
        "destination",
        "headers",
        width.alias("width"),
        choice.alias("delimiter"),
    )


@dataclass
class ScannedLines:
    """Every non-blank line of the files whose delimiter was found."""

    lines: DataFrame

    @property
    def kept(self) -> DataFrame:
        """Lines with at most as many fields as headers, padded with nulls.

        Columns: ``file_name, destination, headers, line_no, fields``.
        """
        return self.lines.where(F.col("field_count") <= F.col("width")).select(
            "file_name", "destination", "headers", "line_no", "fields"
        )

    @property
    def dropped(self) -> DataFrame:
        """Lines with more fields than headers: ``file_name, line_no, text,
        field_count``."""
        return self.lines.where(F.col("field_count") > F.col("width")).select(
            "file_name", "line_no", "text", F.col("field_count").cast("int").alias("field_count")
        )


def max_width(manifest: DataFrame) -> int:
    """The largest number of headers of any manifest file (one scalar)."""
    row = manifest.agg(F.max(F.size("headers")).alias("w")).first()
    return int(row["w"] or 0)


def scan_lines(delimiters: DataFrame, lines: DataFrame, widest: int | None = None) -> ScannedLines:
    """Split every non-blank line of each detected file into fields.

    ``delimiters`` is the output of :func:`detect_delimiters`.  Each line is
    split once; ``fields`` holds exactly ``width`` cleaned values (quotes
    removed, null tokens and empty text as null, missing trailing fields
    null).  ``widest`` is the largest header count (read from the manifest
    when not given): the fields are built as that many plain array slots cut
    to each file's width, which keeps the projection in generated code where
    a higher-order ``transform`` would not be.
    """
    if widest is None:
        widest = max_width(delimiters)
    detected = delimiters.where(F.col("delimiter").isNotNull())
    split = lines.where(F.col("text") != "").join(detected, "file_name")
    # Each expensive value is produced once, as the output of a one-element
    # generator: filters above it then refer to a plain column instead of
    # inlining (and re-running) the splitting expression.
    split = split.select("*", F.explode_outer(F.array(split_by(F.col("text"), F.col("delimiter")))).alias("raw"))
    slots = F.array(*[clean_field(F.get(F.col("raw"), F.lit(i))) for i in range(max(widest, 1))])
    fields = F.when(F.col("width") > 0, F.slice(slots, 1, F.col("width"))).otherwise(
        F.array().cast("array<string>"))
    split = split.select("*", F.explode_outer(F.array(fields)).alias("fields"))
    return ScannedLines(
        split.select(
            "file_name",
            "destination",
            "headers",
            "width",
            "line_no",
            "text",
            F.size("raw").alias("field_count"),
            "fields",
        )
    )


def header_field(name: str, fields: str = "fields") -> Column:
    """The field a manifest header names, by its position; null if absent."""
    return F.get(F.col(fields), F.array_position(F.col("headers"), F.lit(name)).cast("int") - 1)
