"""Tables that each run replaces as a whole, such as one row per user merged with what is new.

Two copies lie side by side and are written in turn. The current one is the complete copy with
the higher version, so a run that stops half-way leaves the copy it has read from as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COPIES = ("copy_a", "copy_b")


def _version(spark: SparkSession, folder: str) -> int:
    """Version of a complete copy; 0 for one that is missing, unfinished or empty."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []
    versions = [int(name.removeprefix("version=")) for name in names if name.startswith("version=")]
    return max(versions, default=0) if "_SUCCESS" in names else 0


def read_version(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The current rows of the table at ``path``; none before the first write."""
    version, copy = max((_version(spark, f"{path}/{c}"), c) for c in COPIES)
    if not version:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{copy}/version={version}")


def replace_version(df: DataFrame, path: str) -> None:
    """Make ``df``, which may be computed from the current rows, the table's rows."""
    spark = df.sparkSession
    versions = {copy: _version(spark, f"{path}/{copy}") for copy in COPIES}
    older = min(COPIES, key=versions.get)
    (df.withColumn("version", F.lit(max(versions.values()) + 1)).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("version").parquet(f"{path}/{older}"))
