"""Intermediate results in the folder that all executors share."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``.

    Where that is unset a local session gets a new temporary folder; a cluster
    has none that every machine sees, so it gets an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared folder and read from there, without their lineage."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """As :func:`stored`, but as a compressed table, for rows that hold whole texts."""
    path = f"{shared_folder(rows.sparkSession)}/rows-{uuid4().hex}.parquet"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
