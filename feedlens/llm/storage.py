"""Working files of multi-step jobs, kept in the folder that all executors share."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import new_folder

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as a Parquet table and read back.

    Later steps then start from files instead of recomputing ``df``, also after an
    executor is lost, and they read only the columns they use.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def whole_rows(df: DataFrame, *names: str) -> DataFrame:
    """The columns ``names`` and, in ``_row``, each row as it is, safe from columns that a job adds."""
    return df.select(*names, F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("_row"))


def in_written_order(table: DataFrame, name: str) -> DataFrame:
    """``table`` with the column ``name``: a number that grows in the order in which its rows were written.

    A Parquet folder keeps that order in its files' numbers and the rows' places in them, while
    a scan reads files in any order. A ``table`` that is no scan of files is saved first.
    """
    try:
        place = table.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    except AnalysisException:
        return in_written_order(saved(table, "ordered"), name)
    file_number = F.coalesce(F.try_to_number(F.regexp_extract("_file", r"^part-(\d+)", 1), F.lit("9" * 18)), F.lit(0))
    return place.withColumn(name, F.shiftleft(file_number.cast("long"), 40) + F.col("_index")).drop("_file", "_index")


def delete_saved(*tables: DataFrame) -> None:
    """Delete the files of tables that :func:`saved` returned, once nothing reads them any more."""
    for table in tables:
        path = _folders.pop(table)
        context = table.sparkSession.sparkContext
        address = context._jvm.org.apache.hadoop.fs.Path(path)
        address.getFileSystem(context._jsc.hadoopConfiguration()).delete(address, True)
