"""Append-only table store with commit records.

Every write goes to a new ``run_id`` partition of its table and becomes
visible only when its commit record is written, after the data.  Readers take
the newest committed run for each scope value (for example each ``as_of``),
so:

* re-running a date replaces that date's rows and never duplicates them;
* a run that stops half way is never read;
* no file is ever deleted or overwritten, so a retried task or a lost
  executor cannot remove data another run depends on.

The store lives on the shared folder named by ``spark.factorscreen.store.dir``
or, when unset, under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

STORE_CONF = "spark.factorscreen.store.dir"
# Folder layout version: data under run_id=<run>/<partition folders>.
STORE_LAYOUT = "v2"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, read from the session."""
    root = spark.conf.get(STORE_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(
            f"set {STORE_CONF} or {CHECKPOINT_CONF} to a folder every executor can reach"
        )
    return root.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, also registered with the context."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or shared_dir(spark)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_id() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because its folder was never written."""
    return error.getCondition() == "PATH_NOT_FOUND"


class TableStore:
    """Tables under ``root``; see the module documentation."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, data_dir: str) -> "TableStore":
        """The store of the jobs reading ``data_dir``: a folder of the shared
        directory named after the source, so sources never mix."""
        place = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
        tag = hashlib.sha1(place.encode()).hexdigest()[:12]
        return cls(spark, f"{shared_dir(spark)}/factorscreen/{STORE_LAYOUT}/{tag}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _commit_path(self, table: str) -> str:
        return f"{self.root}/_commits/{table}"

    def write(
        self,
        df: DataFrame,
        table: str,
        scope: tuple[str, ...] = (),
        partition_by: tuple[str, ...] = (),
        run_id: str | None = None,
        fmt: str = "parquet",
    ) -> str:
        """Append ``df`` as a new run of ``table``; returns the run id.  The
        run is invisible until ``commit``."""
        run_id = run_id or new_run_id()
        # The run is the top folder, so a run adds one folder per partition
        # value rather than one more level under each of them.
        cols = ["run_id", *self._value_columns(scope, partition_by)]
        if len(cols) > 1:
            # Rows of a partition value meet in one writer task, so a date gets
            # few files; adaptive execution splits values that are too large.
            # The dates of a month stay together: a stock's rows, which differ
            # little from day to day, then lie side by side and compress well.
            dates = {f.name for f in df.schema.fields if f.dataType == DateType()}
            months = {f"_month_of_{c}": F.trunc(c, "month") for c in cols[1:] if c in dates}
            others = [c for c in cols[1:] if c not in dates]
            df = df.withColumns(months).hint("rebalance", *others, *months).drop(*months)
        writer = df.withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy(*cols).format(fmt)
        if fmt == "parquet":
            writer = writer.option("compression", "zstd")
        if fmt == "json":
            writer = writer.option("ignoreNullFields", "false").option("encoding", "UTF-8")
        if fmt == "csv":
            writer = writer.option("header", "true").option("encoding", "UTF-8")
        writer.save(self.path(table))
        return run_id

    @staticmethod
    def _value_columns(scope: tuple[str, ...], partition_by: tuple[str, ...]) -> list[str]:
        """Partition columns below the run folder: ``partition_by`` first (in
        the caller's order), then the scope columns not listed there."""
        return [*partition_by, *[c for c in scope if c not in partition_by]]

    def commit(
        self, table: str, run_id: str, scope_values: DataFrame | None = None, schema: str | None = None
    ) -> None:
        """Make ``run_id`` the current run of ``table`` for every scope value
        in ``scope_values`` (the whole table when ``None``).  ``schema`` (JSON)
        lets readers see an empty run as an empty table."""
        base = scope_values.distinct() if scope_values is not None else self.spark.range(1).select()
        (
            base.withColumn("run_id", F.lit(run_id))
            .withColumn("committed_at", F.lit(new_run_id()))
            .withColumn("table_schema", F.lit(schema))
            .coalesce(1)
            .write.mode("append")
            .json(self._commit_path(table))
        )

    def save(
        self,
        df: DataFrame,
        table: str,
        scope_values: DataFrame | None = None,
        partition_by: tuple[str, ...] = (),
        fmt: str = "parquet",
    ) -> str:
        """Write and commit in one step."""
        scope = tuple(scope_values.columns) if scope_values is not None else ()
        run_id = self.write(df, table, scope, partition_by, fmt=fmt)
        cols = self._value_columns(scope, partition_by)
        self.commit(table, run_id, scope_values, self._schema_json(df, cols))
        return run_id

    @staticmethod
    def _schema_json(df: DataFrame, cols: list[str]) -> str:
        """Schema of the table as read back: data columns, then the
        partition columns in folder order."""
        fields = {f.name: f for f in df.schema.fields}
        data = [fields[c] for c in df.columns if c not in cols]
        run = StructType().add("run_id", "string")
        return StructType([*data, run.fields[0], *[fields[c] for c in cols]]).json()

    def committed_runs(self, table: str, scope_schema: str = "") -> DataFrame:
        schema = ", ".join(s for s in (scope_schema, "run_id string, committed_at string, table_schema string") if s)
        return self.spark.read.schema(schema).json(self._commit_path(table))

    def read(self, table: str, scope_schema: str = "", fmt: str = "parquet") -> DataFrame:
        """Current rows of ``table``: per scope value, the newest committed run.

        ``scope_schema`` is the DDL of the scope columns, e.g. ``"as_of date"``.
        """
        scope = [s.strip().split()[0] for s in scope_schema.split(",") if s.strip()]
        commits = self.committed_runs(table, scope_schema)
        latest = commits.groupBy(*scope).agg(
            F.max(F.struct("committed_at", "run_id"))["run_id"].alias("run_id")
        )
        newest = commits.orderBy(F.desc("committed_at")).select("table_schema").first()
        # Only the folders of runs that are current for some scope value are
        # listed, so superseded runs cost nothing however many pile up.  The
        # list has one entry per write, not per row.
        current = sorted(r[0] for r in latest.select("run_id").distinct().collect())
        reader = self.spark.read.format(fmt).option("basePath", self.path(table))
        if newest is not None and newest[0]:
            reader = reader.schema(StructType.fromJson(json.loads(newest[0])))
        if fmt == "csv":
            reader = reader.option("header", "true")
        data = None
        if current:
            try:
                data = reader.load(f"{self.path(table)}/run_id={{{','.join(current)}}}")
            except AnalysisException as error:
                # Committed runs that wrote no rows leave no folder.
                if not _is_missing(error):
                    raise
        if data is None:
            if newest is None or not newest[0]:
                raise FileNotFoundError(f"table {table} has no readable committed run")
            data = self.spark.createDataFrame([], StructType.fromJson(json.loads(newest[0])))
        return data.join(F.broadcast(latest), [*scope, "run_id"], "left_semi").drop("run_id")

    def exists(self, table: str) -> bool:
        try:
            self.committed_runs(table).limit(1).count()
            return True
        except AnalysisException as error:
            if not _is_missing(error):
                raise
            return False
