"""Idempotent micro-batch sinks for keyed, updated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_landed_stream(spark: SparkSession, base_dir: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """A landed table as a file stream; a table stored as one file streams from its folder."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        # A glob on the file itself, rooted at its folder.
        return reader.option("basePath", base_dir).parquet(f"{base_dir.rstrip('/')}/{name}.parque[t]")
    return reader.parquet(path)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder; a replay overwrites the same folder."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def latest_per_key(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """The newest emitted row of every key across all micro-batch folders."""
    df = spark.read.parquet(root)
    values = [c for c in df.columns if c not in keys and c != "batch_id"]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")).select(
        *keys, *[F.col(f"_v.{c}").alias(c) for c in values]
    )
