"""An append-only Parquet table layout.

A table lives in ``<root>/<table>/`` as generations of commits::

    <root>/<table>/gen=<g>/commit=<token>/part-*.parquet
    <root>/<table>/gen=<g>/_number/value=<g>/part-*.parquet

The second folder holds the generation's number in one row, so that a view
can find the newest generation, even an empty one, each time it is queried.
Reads take the highest generation and every commit in it; appends add a new
commit to it, so a writer never rewrites rows it did not produce.  A commit
token is chosen by the writer: a stream uses ``<query id>-<batch id>``, so a
replayed micro-batch finds its own commit finished and adds no row twice.

A table may sit on a read-only *base*, a Parquet path whose rows form the
table's first generation (a data set delivered by another system, for
example).  The base is read, never written.

Replacing a table (a restore) writes the new rows to a staging folder,
checks them, then renames the folder to the next generation.  Readers switch
at the rename, and a failed replace leaves the table as it was.  A folder
rename is atomic on HDFS and local disks but not on object stores; there the
swap is a copy and readers may briefly see a partial generation.

Older generations are kept, not deleted: removing them is a retention
decision for the table's owner.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirebook.schemas import TABLES, TableSpec, conform

_GEN = re.compile(r"^gen=(\d+)$")


class FileSystem:
    """The few Hadoop file system calls the layout needs, run on the driver."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def is_dir(self, path: str) -> bool:
        return self.exists(path) and bool(self._fs(path).getFileStatus(self._path(path)).isDirectory())

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs(path).listStatus(self._path(path)) if s.isDirectory()]

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def rename(self, src: str, dst: str) -> None:
        if not self._fs(src).rename(self._path(src), self._path(dst)):
            raise OSError(f"could not rename {src} to {dst}")


def write_once(df: DataFrame, path: str) -> bool:
    """Write ``df`` as Parquet to ``path`` unless an earlier attempt published it.

    Each attempt writes to a folder of its own, which readers skip, and is
    published by renaming that folder.  ``path`` therefore holds all rows of
    one attempt or doesn't exist: a stopped attempt leaves nothing in it, and
    a replay neither removes nor doubles rows.  Returns True when written.
    """
    fs = FileSystem(df.sparkSession)
    if fs.exists(path):
        return False
    attempt = f"{path.rsplit('/', 1)[0]}/_attempt-{uuid.uuid4().hex}"
    df.write.parquet(attempt)
    fs.rename(attempt, path)
    return True


def latest_version(fs: FileSystem, path: str, prefix: str) -> int | None:
    pattern = re.compile(rf"^{re.escape(prefix)}=(\d+)$")
    found = [int(m.group(1)) for name in fs.list_dirs(path) if (m := pattern.match(name))]
    return max(found) if found else None


class Warehouse:
    """Tables of the hiring data set under one root folder."""

    def __init__(self, spark: SparkSession, root: str, bases: dict[str, str] | None = None,
                 specs: dict[str, TableSpec] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bases = dict(bases or {})
        self.specs = dict(TABLES if specs is None else specs)
        self.fs = FileSystem(spark)

    # -- layout ---------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def generation(self, name: str) -> int | None:
        return latest_version(self.fs, self.table_dir(name), "gen")

    def generation_dir(self, name: str, gen: int | None = None) -> str:
        g = self.generation(name) if gen is None else gen
        return f"{self.table_dir(name)}/gen={0 if g is None else g}"

    def exists(self, name: str) -> bool:
        return self.generation(name) is not None or name in self.bases

    def create(self, name: str, schema: T.StructType | None = None) -> None:
        """Create an empty first generation (idempotent)."""
        if self.generation(name) is None:
            schema = schema or self.specs[name].schema
            staging = f"{self.table_dir(name)}/_staging-{uuid.uuid4().hex}"
            self._write(self.spark.createDataFrame([], schema), f"{staging}/commit=init")
            self._publish(name, staging, 0)

    # -- reads ----------------------------------------------------------
    def read(self, name: str, exclude_commit: str | None = None) -> DataFrame:
        """The table's current rows, optionally without one commit.

        A known table with no files yet reads as empty with its declared
        schema; an unknown table that does not exist raises LookupError.
        """
        spec = self.specs.get(name)
        if not self.exists(name):
            if spec is None:
                raise LookupError(f"table {name!r} does not exist under {self.root}")
            return self.spark.createDataFrame([], spec.schema)
        gen = self.generation(name)
        parts: list[DataFrame] = []
        if gen is not None:
            reader = self.spark.read
            if spec is not None:
                reader = reader.schema(T.StructType([*spec.schema.fields, T.StructField("commit", T.StringType())]))
            df = reader.option("basePath", self.generation_dir(name, gen)).parquet(self.generation_dir(name, gen))
            if exclude_commit is not None:
                df = df.where(F.col("commit") != exclude_commit)
            parts.append(df.drop("commit"))
        if (gen is None or gen == 0) and name in self.bases:
            base = self.spark.read.parquet(self.bases[name])
            parts.append(conform(base, spec) if spec is not None else base)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return conform(out, spec) if spec is not None else out

    def sql_source(self, name: str) -> str:
        """SQL text that reads the table's current rows.

        A view defined over this text lists the files and picks the newest
        generation at each query, so it sees later appends and restores.
        """
        spec = self.specs[name]
        cols = ", ".join(f"`{c}`" for c in spec.columns)
        if self.generation(name) is None:
            self.create(name)
        newest = f"(SELECT max(generation) FROM parquet.`{self.table_dir(name)}/gen=*/_number/value=*`)"
        parts = [f"SELECT {cols} FROM parquet.`{self.table_dir(name)}` WHERE gen = {newest}"]
        if self.generation(name) == 0 and name in self.bases:
            parts.append(f"SELECT {cols} FROM parquet.`{self.bases[name]}` WHERE {newest} = 0")
        return " UNION ALL ".join(parts)

    # -- writes ---------------------------------------------------------
    def _write(self, df: DataFrame, path: str) -> None:
        write_once(df, path)

    def _publish(self, name: str, staging: str, gen: int) -> None:
        """Make a staged folder the table's generation ``gen``."""
        number = self.spark.range(1).select(F.lit(gen).alias("generation")).coalesce(1)
        self._write(number, f"{staging}/_number/value={gen}")
        self.fs.rename(staging, self.generation_dir(name, gen))

    def append(self, name: str, df: DataFrame, token: str | None = None) -> str:
        """Append rows by column name; returns the commit token.

        Writing the same token again leaves a finished commit as it is, which
        makes a replayed append idempotent (the replay computes the same rows).
        """
        token = token or uuid.uuid4().hex
        spec = self.specs.get(name)
        rows = conform(df, spec) if spec is not None else df
        if self.generation(name) is None:
            self.create(name, rows.schema)
        self._write(rows, f"{self.generation_dir(name)}/commit={token}")
        return token

    def replace(self, name: str, df: DataFrame, verify=None) -> int:
        """Replace the table's rows with ``df`` as a new generation.

        ``verify(staged)`` may raise to abandon the replace; the table is then
        unchanged.  Returns the new generation number.
        """
        gen = self.generation(name)
        new_gen = 1 if gen is None else gen + 1
        staging = f"{self.table_dir(name)}/_staging-{uuid.uuid4().hex}"
        self._write(df, f"{staging}/commit=restore")
        staged = self.spark.read.option("basePath", staging).parquet(staging).drop("commit")
        if verify is not None:
            verify(staged)
        self._publish(name, staging, new_gen)
        return new_gen

    def next_id(self, name: str, exclude_commit: str | None = None) -> int:
        """One more than the table's highest id, or 1, optionally without one commit.

        The highest id of every commit is kept in one row beside the table, so
        that only commits added since the last call are read.
        """
        if not self.exists(name):
            return 1
        if self.generation(name) is None:
            self.create(name)
        folder = self.generation_dir(name)
        ledger = f"{folder}/_highest_ids"
        version = latest_version(self.fs, ledger, "version")
        rows = [] if version is None else self.spark.read.parquet(f"{ledger}/version={version}").collect()
        highest = {r["source"]: r["highest"] for r in rows}
        added = self._highest_ids(name, folder, highest)
        if added:
            highest |= added
            kept = self.spark.createDataFrame(list(highest.items()), "source string, highest bigint").coalesce(1)
            self._write(kept, f"{ledger}/version={0 if version is None else version + 1}")
        ids = [h for source, h in highest.items() if h is not None and source != f"commit={exclude_commit}"]
        return max(ids, default=0) + 1

    def _highest_ids(self, name: str, folder: str, known: dict[str, int | None]) -> dict[str, int | None]:
        """The highest id of the base and of each commit that ``known`` lacks."""
        id_column = self.specs[name].id_column
        new = [d for d in self.fs.list_dirs(folder) if d.startswith("commit=") and d not in known]
        out: dict[str, int | None] = dict.fromkeys(new)
        if new:
            schema = T.StructType([T.StructField(id_column, T.LongType()), T.StructField("commit", T.StringType())])
            rows = self.spark.read.schema(schema).option("basePath", folder).parquet(*[f"{folder}/{d}" for d in new])
            found = rows.groupBy("commit").agg(F.max(id_column).alias("highest")).collect()
            out |= {f"commit={r['commit']}": r["highest"] for r in found}
        if name in self.bases and self.generation(name) == 0 and "base" not in known:
            base = conform(self.spark.read.parquet(self.bases[name]), self.specs[name])
            out["base"] = base.agg(F.max(id_column)).first()[0]
        return out
