"""Table sinks: typed partitioned Parquet tables with idempotent partition replacement.

A table is a folder of Parquet files partitioned by a date column. Writers replace
exactly the partitions present in the written DataFrame (dynamic partition overwrite),
so a retried or rerun job leaves one copy of its days and never touches other days.
Spark's commit protocol stages task output and publishes it at job commit, so a job
that loses executors half-way is simply retried.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by :func:`overwrite_partitions` with its declared schema."""
    return spark.read.schema(schema).parquet(path)


def table_exists(spark: SparkSession, path: str, schema: StructType) -> bool:
    try:
        read_table(spark, path, schema)
        return True
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return False
        raise


def ensure_table(spark: SparkSession, path: str, schema: StructType,
                 partition_by: list[str]) -> bool:
    """Create an empty table with ``schema`` at ``path`` unless one exists.

    Returns True when the table was created by this call.
    """
    if table_exists(spark, path, schema):
        return False
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*partition_by).parquet(path)
    return True


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], **options) -> None:
    """Write ``df`` replacing only the partitions whose keys it contains; ``options`` go to the Parquet writer."""
    (df.write.mode("overwrite").options(**options)
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def export_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Publish ``df`` as CSV with one header line.

    Values are quoted only when they hold a comma, a quote or a line break; quotes
    inside are doubled. Dates are written as yyyy-MM-dd. ``single_file`` gathers the
    rows into one file and is meant for small published results such as one day's
    summary.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
        .csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file written by :func:`export_csv` back with its schema."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("dateFormat", "yyyy-MM-dd")
            .csv(path))
