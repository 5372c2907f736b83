"""Reading and writing the pipeline's tables.

Two kinds of table folders exist:

* ``TableFolder``: a read-only folder with one parquet file (or plain parquet
  directory) per table, named ``<name>.parquet``, such as an exported snapshot.
* ``Warehouse``: a writable folder where each table has a folder per UTC day
  of its time column, and in it one per write (a job run or a streaming
  micro-batch). A retried write replaces its own rows, so a job or micro-batch
  that runs again after a failure does not duplicate them. A warehouse can sit
  on top of a read-only base folder: reads see the base rows and every row
  appended since.

Every read binds columns by name to the fixed schema in ``perpflow.schemas``;
nothing is inferred.
"""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perpflow import schemas
from perpflow.functions.columns import HOUR_MS, day_of

LOOKBACK_MS = 7_200_000
DAY_MS = 24 * HOUR_MS


@dataclass(frozen=True)
class Bounds:
    """Inclusive epoch-millisecond bounds on a table's time column.

    ``None`` leaves that side open; ``Bounds()`` selects every row.
    """

    lo: int | None = None
    hi: int | None = None

    @staticmethod
    def lookback(run_ms: int, span_ms: int = LOOKBACK_MS) -> Bounds:
        """The default job range: from ``span_ms`` before the start of the
        run's hour up to that hour's start, both inclusive (three hourly
        buckets for the default two hours, the open one included)."""
        hi = run_ms - run_ms % HOUR_MS
        return Bounds(hi - span_ms, hi)

    def on(self, c: Column | str) -> Column:
        """Predicate ``lo <= c <= hi``; true for an open side."""
        c = F.col(c) if isinstance(c, str) else c
        cond = F.lit(True)
        if self.lo is not None:
            cond = cond & (c >= F.lit(self.lo))
        if self.hi is not None:
            cond = cond & (c <= F.lit(self.hi))
        return cond

    def days(self) -> list[str] | None:
        """The UTC days that the bounds touch; None if a side is open."""
        if self.lo is None or self.hi is None:
            return None
        return [_day(d * DAY_MS) for d in range(self.lo // DAY_MS, max(self.lo, self.hi) // DAY_MS + 1)]


def _day(ms: int) -> str:
    return (datetime(1970, 1, 1) + timedelta(milliseconds=ms)).strftime("%Y-%m-%d")


def table_schema(name: str) -> T.StructType:
    return schemas.TABLES[name][0]


def time_column(name: str) -> str | None:
    return schemas.TABLES[name][1]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast to their declared types;
    columns the frame lacks become NULL."""
    have = set(df.columns)
    return df.select(
        [
            (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def _only_if_never_written(error: AnalysisException) -> None:
    """A warehouse table without a folder is empty; any other failure to read
    one is raised, since missing rows would look like absent ones."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


class TableFolder:
    """A read-only folder holding ``<name>.parquet`` per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.scan(name, Bounds())

    def scan(self, name: str, bounds: Bounds, column: str | None = None) -> DataFrame:
        """Rows whose time column lies in ``bounds``; the filter is pushed to
        the parquet reader as row-group statistics predicates."""
        schema = table_schema(name)
        df = self.spark.read.schema(schema).parquet(self.path(name))
        column = column or time_column(name)
        if column is not None and (bounds.lo is not None or bounds.hi is not None):
            df = df.where(bounds.on(column))
        return df


class Warehouse:
    """A writable folder of parquet tables with one folder per UTC day,
    optionally layered over a read-only ``TableFolder``.

    Appended rows lie in ``dt=<day>/write_id=<id>``, rows of a replaced day in
    ``dt=<day>/version=<id>``. Which versions count, and which appended rows
    they stand for, is said by the newest file in ``_versions``, so a new
    version of many days comes into force at once. Reads name the day folders
    that they need, so a read of two hours lists one or two folders however long
    the history is.
    """

    def __init__(self, spark: SparkSession, root: str, base: TableFolder | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @contextmanager
    def aside(self) -> Iterator[str]:
        """A new folder for rows on their way into this warehouse, gone
        afterwards."""
        root = f"{self.root}/_aside/{uuid.uuid4().hex}"
        try:
            yield root
        finally:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(root)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

    def _files(self, name: str, folders: str = "") -> DataFrame:
        """Rows of all files below ``folders``, a glob under the table's folder."""
        schema = table_schema(name)
        try:
            reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
            rows, versions = reader.parquet(self.path(name) + folders), self._versions(name)
            if versions is None:
                return rows
            folder = F.regexp_extract("_metadata.file_path", FOLDER_OF_FILE, 1)
            return rows.where(folder.isin(versions["valid"]) | ~folder.contains("/version=") & ~folder.isin(versions["replaced"]))
        except AnalysisException as e:
            _only_if_never_written(e)
            return _empty(self.spark, schema)

    def _version_folder(self, name: str) -> tuple[JavaObject, JavaObject]:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/_versions")
        return folder.getFileSystem(self.spark._jsc.hadoopConfiguration()), folder

    def _versions(self, name: str) -> dict | None:
        """What the newest version file says: its ``number``, the ``valid``
        version folders, and the folders of appended rows ``replaced`` by them.
        None if no day was ever replaced."""
        files, folder = self._version_folder(name)
        if not files.exists(folder):
            return None
        newest = max((status.getPath().getName() for status in files.listStatus(folder) if status.getPath().getName().endswith(".json")), default=None)
        if newest is None:
            return None
        stream = files.open(self.spark._jvm.org.apache.hadoop.fs.Path(folder, newest))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _commit_versions(self, name: str, versions: dict) -> None:
        """Put a new version file in force by renaming it, which is one step."""
        files, folder = self._version_folder(name)
        draft = self.spark._jvm.org.apache.hadoop.fs.Path(folder, f"_{uuid.uuid4().hex}")
        stream = files.create(draft, False)
        stream.write(bytearray(json.dumps(versions).encode()))
        stream.close()
        final = self.spark._jvm.org.apache.hadoop.fs.Path(folder, f"{versions['number']:012d}.json")
        if files.exists(final) or not files.rename(draft, final):
            raise RuntimeError(f"table {name} was changed by another job in the meantime")

    def scan_own(self, name: str, bounds: Bounds = Bounds(), column: str | None = None) -> DataFrame:
        """Rows written to this warehouse whose time column lies in ``bounds``."""
        column = column or time_column(name)
        if bounds == Bounds():
            return self._files(name)
        if column is None:
            raise ValueError(f"table {name} has no time column to bound")
        days = bounds.days() if column == time_column(name) else None
        return self._files(name, _day_folders(days)).where(bounds.on(column))

    def written(self, name: str, *write_ids: str, days: Bounds = Bounds()) -> DataFrame:
        """The rows that the writes ``write_ids`` appended to table ``name``;
        ``days`` narrows the folders looked into."""
        return self._files(name, f"{_day_folders(days.days()) or '/dt=*'}/write_id={{{','.join(write_ids)}}}")

    def scan(self, name: str, bounds: Bounds = Bounds(), column: str | None = None) -> DataFrame:
        own = self.scan_own(name, bounds, column)
        if self.base is None:
            return own
        return own.unionByName(self.base.scan(name, bounds, column))

    def read(self, name: str) -> DataFrame:
        return self.scan(name, Bounds())

    def scan_on_days(self, name: str, days: list[str]) -> DataFrame:
        """Every row of the listed UTC days ('yyyy-MM-dd')."""
        own = self._files(name, _day_folders(days))
        if self.base is None:
            return own
        start, end = ((date.fromisoformat(d) - date(1970, 1, 1)).days * DAY_MS for d in (min(days), max(days)))
        span = Bounds(start, end + DAY_MS - 1)
        return own.unionByName(self.base.scan(name, span).where(day_of(time_column(name)).isin(days)))

    def appended_days(self, name: str) -> list[str]:
        """Days that hold rows appended since they were last replaced."""
        replaced = (self._versions(name) or {"replaced": []})["replaced"]
        folders = {_folder_in_path(f) for f in self._files(name, "/dt=*/write_id=*").inputFiles()}
        return sorted({folder.split("/")[0].removeprefix("dt=") for folder in folders - set(replaced)})

    def _by_day(self, name: str, df: DataFrame, stamp_ms: int | None) -> DataFrame:
        column = time_column(name)
        if column is not None:
            dt = day_of(column)
        elif stamp_ms is not None:
            dt = F.lit(_day(stamp_ms))
        else:
            dt = day_of(F.unix_millis(F.current_timestamp()))
        rows = conform(df, table_schema(name)).withColumn("dt", F.coalesce(dt, F.lit("unknown")))
        # Cluster rows by day before writing, so each day folder gets a few
        # well-sized files instead of one small file per task. Adaptive
        # execution coalesces small days and splits a day that is too big.
        return rows.hint("rebalance", "dt")

    def append(self, name: str, df: DataFrame, write_id: str | None = None, stamp_ms: int | None = None) -> str:
        """Append ``df`` to table ``name`` in one Spark job and return its
        write id.

        With a ``write_id`` that was used before, the rows of that earlier
        write are replaced on every day that ``df`` has rows for, so a retry
        with the same rows adds nothing. Where a repeat may have other rows,
        use ``rewrite``. Without an id a fresh one is drawn, so appending the
        same rows twice stores them twice.
        """
        wid = write_id or f"w{uuid.uuid4().hex}"
        if not re.fullmatch(r"[\w.-]+", wid, re.ASCII):
            raise ValueError(f"write id {wid!r} has characters other than letters, digits, '_', '.' and '-'")
        writer = self._by_day(name, df, stamp_ms).withColumn("write_id", F.lit(wid)).write.partitionBy("dt", "write_id")
        if write_id is None:
            writer.mode("append").parquet(self.path(name))
        else:
            writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path(name))
        return wid

    def rewrite(self, name: str, df: DataFrame, write_id: str, days: Bounds = Bounds(),
                stamp_ms: int | None = None) -> str:
        """``append`` for a job that may be repeated with changed input: also
        empties the days on which the earlier write had rows and ``df`` has
        none. ``days`` names the days that the job can write."""
        earlier = set(self.written(name, write_id, days=days).inputFiles())
        self.append(name, df, write_id, stamp_ms)
        if earlier:
            left = earlier & set(self.written(name, write_id, days=days).inputFiles())
            for day in sorted({_day_in_path(f) for f in left}):
                nothing = _empty(self.spark, table_schema(name))
                nothing.write.mode("overwrite").parquet(f"{self.path(name)}/dt={day}/write_id={write_id}")
        return write_id

    def replace_days(self, name: str, df: DataFrame) -> None:
        """Make ``df`` the whole content of every day that it has rows for,
        rows appended to those days included; other days stay as they are.

        ``df`` may be computed from this very table; rows appended after it was
        read stay. All new files are complete before one small file puts them in
        force, so a run stopped anywhere leaves the old or the new table whole.
        """
        if self.base is not None:
            raise ValueError("days of a table layered over a base folder can't be replaced")
        before = self._versions(name)
        if before is None:  # from now on, version folders count only if they are listed
            before = {"number": 0, "valid": [], "replaced": []}
            self._commit_versions(name, before)
        read = {_folder_in_path(f) for f in df.inputFiles() if f"/{name}/dt=" in f}
        version = f"v{uuid.uuid4().hex}"
        rows = self._by_day(name, df, None).withColumn("version", F.lit(version))
        rows.write.partitionBy("dt", "version").mode("append").parquet(self.path(name))
        written = self.spark.read.option("recursiveFileLookup", True).schema(table_schema(name))
        new = {_folder_in_path(f) for f in written.parquet(f"{self.path(name)}/dt=*/version={version}").inputFiles()}
        days = {folder.split("/")[0] for folder in new}
        of_other_days = [folder for folder in before["valid"] if folder.split("/")[0] not in days]
        gone = {folder for folder in read if folder.split("/")[0] in days and "/write_id=" in folder}
        self._commit_versions(name, {"number": before["number"] + 1, "valid": sorted({*of_other_days, *new}),
                                     "replaced": sorted({*before["replaced"], *gone})})


# The day folder and the folder in it that a file of a table lies in.
FOLDER_OF_FILE = r"/(dt=[^/]+/[^/]+)/[^/]+$"


def _folder_in_path(file: str) -> str:
    return re.search(FOLDER_OF_FILE, file)[1]


def _day_folders(days: list[str] | None) -> str:
    """Glob of the folders of ``days`` under a table; all of it for None."""
    return "" if days is None else f"/dt={{{','.join(days)}}}"


def _day_in_path(file: str) -> str:
    return re.search(r"/dt=([^/]+)/", file)[1]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster sets it to storage every executor can reach. Only a local
    session without one gets a fresh local folder; a cluster session without
    one is refused, since a machine-local folder would be lost with its node.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on storage shared by every executor")
    root = configured or tempfile.mkdtemp(prefix="perpflow-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def shared_root(spark: SparkSession) -> str:
    """Root for job output and streaming state: the configured
    ``spark.checkpoint.dir`` when set, else a folder made for this session."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one job run under the shared root."""
    return f"{shared_root(spark)}/perpflow-runs/{job}-{uuid.uuid4().hex[:12]}"
