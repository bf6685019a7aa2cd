"""Where the jobs keep their state: landed lines, history batches, reports.

A :class:`Workspace` is one folder on shared storage. Its state tables are
``lines``, ``skipped_files``, ``dropped_lines`` and ``members`` (what was
ingested), ``history`` (BOM lines by ``batch_id``) and those that single jobs
add. None of them is ever changed in place:

* :func:`publish` writes its rows to new folders, ``<table>/batch_id=<b>/
  version=<v>``, and only then adds to the commit log, which names the version.
  All tables of one call become valid at once, with that entry;
* readers first read the log and then exactly the versions it names. A version
  whose job died before the log entry is never read; publishing under the same
  key again replaces the version before, which stays on disk for readers that
  still use it.

So a job that dies at any step is simply run again, and there is no moment at
which a table is missing, half written or doubled. One job at a time may write
to a workspace; any number may read.

Reports go to one folder each, ``reports/<name>``, replaced on every run.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bomlens.operators.ingest import HISTORICAL
from bomlens.staging import shared_root

LINES_SCHEMA = T.StructType(
    [
        T.StructField("member_id", T.LongType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("delivery_no", T.IntegerType()),
        T.StructField("member_seq", T.LongType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("component", T.StringType()),
        T.StructField("material", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)
MEMBERS_SCHEMA = T.StructType([T.StructField("member_id", T.LongType())])
PART_FIELDS = [T.StructField("batch_id", T.IntegerType()), T.StructField("version", T.StringType())]
COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("commit_no", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("version", T.StringType()),
        T.StructField("based_on", T.LongType()),
    ]
)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


@dataclass(frozen=True)
class Workspace:
    """The folders of one deployment of the BOM jobs."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> "Workspace":
        """A new, empty workspace under the session's shared folder."""
        return cls(f"{shared_root(spark)}/bomlens/{label}-{uuid.uuid4().hex}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def report_path(self, name: str) -> str:
        return f"{self.root}/reports/{name}"


@dataclass(frozen=True)
class Commit:
    """A row of the commit log; ``based_on`` is the commit whose state the
    published rows were made from, where that matters."""

    commit_no: int
    key: str
    batch_id: int
    version: str
    based_on: int | None = None


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def commits(spark: SparkSession, ws: Workspace) -> dict[str, Commit]:
    """The valid commit of every key. The log has one row per published batch
    (a few per delivery), so it is read on the driver."""
    rows = read_table(spark, ws.path("commits"), COMMITS_SCHEMA).collect()
    latest = sorted((Commit(**r.asDict()) for r in rows), key=lambda c: c.commit_no)
    return {c.key: c for c in latest}


def publish(
    spark: SparkSession, ws: Workspace, key: str, batch_id: int, tables: dict[str, DataFrame]
) -> None:
    """Write the rows of ``tables`` (table name -> rows) as a new version of
    batch ``batch_id`` and make them valid together, in place of what ``key``
    had published before."""
    batch = F.lit(batch_id).alias("batch_id")
    draft = Draft(spark, ws)
    for name, df in tables.items():
        draft.write(name, df.drop("batch_id").select("*", batch))
    draft.publish({key: batch_id})


class Draft:
    """A version in the making, for one batch or several at once."""

    def __init__(self, spark: SparkSession, ws: Workspace) -> None:
        self._spark, self._ws = spark, ws
        self._version = f"v{uuid.uuid4().hex}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write rows with their ``batch_id`` and return them as written."""
        rows = df.withColumn("version", F.lit(self._version))
        rows.write.mode("append").partitionBy("batch_id", "version").parquet(self._ws.path(name))
        schema = T.StructType([f for f in df.schema if f.name != "batch_id"] + PART_FIELDS)
        written = read_table(self._spark, self._ws.path(name), schema)
        return written.where(F.col("version") == self._version).drop("version")

    def publish(self, keys: dict[str, int], based_on: dict[str, int] | None = None) -> None:
        """Make everything written valid, under ``keys`` (key -> batch id)."""
        last = max((c.commit_no for c in commits(self._spark, self._ws).values()), default=0)
        rows = [
            (last + i, key, batch_id, self._version, (based_on or {}).get(key))
            for i, (key, batch_id) in enumerate(keys.items(), 1)
        ]
        # A single file, which appears in the log whole or not at all.
        log = self._spark.createDataFrame(rows, COMMITS_SCHEMA).coalesce(1)
        log.write.mode("append").parquet(self._ws.path("commits"))


def read_state(
    spark: SparkSession, ws: Workspace, name: str, schema: T.StructType, below: int | None = None
) -> DataFrame:
    """The valid rows of state table ``name`` with their ``batch_id``; with
    ``below``, of lower batches only. Other folders are pruned at the scan."""
    valid: dict[str, set[int]] = {}
    for c in commits(spark, ws).values():
        if below is None or c.batch_id < below:
            valid.setdefault(c.version, set()).add(c.batch_id)
    named = [(F.col("version") == v) & F.col("batch_id").isin(b) for v, b in valid.items()]
    rows = read_table(spark, ws.path(name), T.StructType([*schema.fields, *PART_FIELDS]))
    return rows.where(reduce(Column.__or__, named, F.lit(False))).drop("version")


def read_history(spark: SparkSession, ws: Workspace, below: int | None = None) -> DataFrame:
    """The valid history lines with their ``batch_id``."""
    return read_state(spark, ws, "history", LINES_SCHEMA, below)


def known_lines(spark: SparkSession, ws: Workspace, below: int | None = None) -> DataFrame:
    """The history as seen by a delivery: its lines count as Historical."""
    return (
        read_history(spark, ws, below)
        .withColumn("source_type", F.lit(HISTORICAL))
        .select(*LINES_SCHEMA.fieldNames())
    )


def write_reports(reports: dict[str, DataFrame], ws: Workspace) -> None:
    """Write each report to its own folder, replacing the previous run's."""
    for name, df in reports.items():
        write_table(df, ws.report_path(name))


def report_counts(spark: SparkSession, names: list[str], ws: Workspace) -> DataFrame:
    """(report, n_rows) of written reports, counted from what was written."""
    rows = [(name, read_report(spark, ws, name).count()) for name in names]
    return spark.createDataFrame(rows, "report string, n_rows bigint")


def read_report(spark: SparkSession, ws: Workspace, name: str) -> DataFrame:
    return spark.read.parquet(ws.report_path(name))
