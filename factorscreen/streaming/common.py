"""Helpers shared by the streams."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorscreen.sources.store import TableStore


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files at ``path`` with their schema.

    ``path`` is a landing folder of Parquet files, whatever its name; a single
    file is streamed as the only matching file of its folder.
    """
    landed = spark.read.parquet(path)
    reader = spark.readStream.schema(landed.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, _, name = path.rstrip("/").rpartition("/")
    files = landed.inputFiles()
    if len(files) == 1 and unquote(files[0]).endswith(f"/{name}"):
        return reader.option("pathGlobFilter", name).parquet(folder or ".")
    return reader.parquet(path)


def run_available(stream: DataFrame, apply, checkpoint: str) -> None:
    """Process everything available now through ``apply(batch, batch_id)``
    and stop."""
    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def batch_scope(spark: SparkSession, batch_id: int) -> DataFrame:
    return spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"))


def stream_checkpoint(store: TableStore, name: str) -> str:
    return f"{store.root}/_streams/{name}"
