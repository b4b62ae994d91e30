"""Creating absent tables and exporting tables for BI tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas

DECLARED = {
    "all_products": schemas.ALL_PRODUCTS,
    "price_history": schemas.PRICE_HISTORY,
    "sale_periods": schemas.SALE_PERIODS,
}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def ensure_tables(spark: SparkSession, locations: dict[str, str]) -> DataFrame:
    """Create each absent table empty with its declared schema; existing ones are untouched.

    locations maps table name to its folder. Returns table_name, existed, columns.
    """
    rows = []
    for name, schema in DECLARED.items():
        path = locations[name]
        existed = _exists(spark, path)
        if not existed:
            spark.createDataFrame([], schema).write.mode("error").parquet(path)
        columns = len(spark.read.parquet(path).columns)
        rows.append((name, existed, columns))
    return spark.createDataFrame(rows, "table_name string, existed boolean, columns int")


# Quotes are doubled, as spreadsheets and BI tools expect, and outer blanks stay.
CSV = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Reads an exported CSV folder back: an empty field is NULL, a quoted empty field is empty text."""
    # Quoted or not, an empty field equal to the null value would be NULL, so name one that never occurs.
    reader = spark.read.options(header=True, multiLine=True, nullValue="\u0001", emptyValue="", **CSV)
    return (reader.schema(schema) if schema else reader).csv(path)


def _csv_ready(df: DataFrame) -> DataFrame:
    """Arrays as JSON text; dates and timestamps as ISO text."""
    cols = []
    for f in df.schema.fields:
        t = f.dataType.simpleString()
        if t.startswith("array") or t.startswith("struct") or t.startswith("map"):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        elif t.startswith("timestamp"):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def export_table(df: DataFrame, out_dir: str, name: str, partition_by: str | None = None) -> list[tuple[str, str, int]]:
    """Write one table as Parquet and as CSV (header, UTF-8, empty fields for NULL)."""
    spark = df.sparkSession
    results = []
    pq = df.write.mode("error")
    if partition_by:
        pq = pq.partitionBy(partition_by)
    pq.parquet(f"{out_dir}/parquet/{name}")
    csv = _csv_ready(df).write.mode("error").option("header", True).option("encoding", "UTF-8").options(nullValue="", emptyValue='""', **CSV).option("dateFormat", "yyyy-MM-dd")
    if partition_by:
        csv = csv.partitionBy(partition_by)
    csv.csv(f"{out_dir}/csv/{name}")
    results.append((name, "parquet", spark.read.parquet(f"{out_dir}/parquet/{name}").count()))
    results.append((name, "csv", read_csv(spark, f"{out_dir}/csv/{name}").count()))
    return results


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Export all_products, price_history (partitioned by crawl_date) and sale_periods."""
    rows = []
    for name, df in tables.items():
        rows += export_table(df, out_dir, name, "crawl_date" if name == "price_history" else None)
    return spark.createDataFrame(rows, "table_name string, format string, rows bigint")
