"""Mart storage: full refresh with a key check, and sorted CSV exports.

The folder of a mart or an export holds two slots. A refresh fills the one that
readers don't use and then records it as the current one, so a refresh that fails
midway leaves the last complete version in place. The record is the name of an
empty file: it is made in one step, and a copied or restored folder reads the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class MartKeyError(ValueError):
    """A mart refresh was rejected because its key is NULL or repeated."""


def check_key(df: DataFrame, key: Sequence[str], name: str = "mart", allow_null: bool = False) -> None:
    """Raise ``MartKeyError`` if any key column is NULL or a key value repeats.

    With ``allow_null`` a NULL key is accepted as one group of its own (it
    must still not repeat).

    One aggregation; the per-key counts are reduced on the executors and only
    two numbers reach the driver.
    """
    key = list(key)
    any_null = F.lit(False)
    for c in key:
        any_null = any_null | F.col(c).isNull()
    counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.max(any_null).alias("_null"))
    row = counted.agg(
        F.coalesce(F.max("_n"), F.lit(0)).alias("max_n"),
        F.coalesce(F.bool_or("_null"), F.lit(False)).alias("has_null"),
    ).first()
    if row["has_null"] and not allow_null:
        raise MartKeyError(f"{name}: NULL in key {key}")
    if row["max_n"] > 1:
        raise MartKeyError(f"{name}: repeated key {key}")


def _records(spark: SparkSession, dest: str):
    """The file system and folder of the records of ``dest``, and their names, oldest first."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{dest}/_versions")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
    return files, folder, sorted(n for n in names if n[-2:] in ("-a", "-b"))


def current_version(spark: SparkSession, dest: str) -> str | None:
    """The folder of the last published version of ``dest``; None before the first."""
    names = _records(spark, dest)[2]
    return f"{dest}/{names[-1][-1]}" if names else None


def spare_version(spark: SparkSession, dest: str) -> str:
    """The folder that the next version of ``dest`` goes to; no reader uses it."""
    return f"{dest}/b" if current_version(spark, dest) == f"{dest}/a" else f"{dest}/a"


def publish_version(spark: SparkSession, dest: str, path: str) -> None:
    """Make the finished folder ``path``, got from ``spare_version``, the current version."""
    files, folder, names = _records(spark, dest)
    number = int(names[-1].split("-")[0]) + 1 if names else 1
    record = spark._jvm.org.apache.hadoop.fs.Path(folder, f"{number:012d}-{path[-1]}")
    if not files.createNewFile(record):
        raise FileExistsError(f"{dest} was refreshed by another run at the same time")


def read_mart(spark: SparkSession, dest: str) -> DataFrame | None:
    """The rows of the last complete refresh of the mart at ``dest``; None before the first."""
    path = current_version(spark, dest)
    return spark.read.parquet(path) if path else None


def refresh_mart(
    df: DataFrame,
    dest: str,
    key: Sequence[str] | None = None,
    name: str = "mart",
    allow_null_key: bool = False,
) -> DataFrame:
    """Replace the mart at ``dest`` with ``df`` and return a reader of the stored rows.

    The key is checked before anything is written, so a bad refresh leaves the
    previous contents in place, as does a write that fails. With a key,
    ``df`` is persisted so that the check and the write compute it once. Read the
    mart with ``read_mart``.
    """
    spark = df.sparkSession
    stored = df.persist(StorageLevel.MEMORY_AND_DISK) if key else df
    try:
        if key:
            check_key(stored, key, name, allow_null_key)
        path = spare_version(spark, dest)
        stored.write.mode("overwrite").parquet(path)
        publish_version(spark, dest, path)
    finally:
        if key:
            stored.unpersist()
    return spark.read.parquet(path)


def write_sorted_csv(df: DataFrame, dest: str, order: Sequence) -> int:
    """Write ``df`` sorted by ``order`` as headed UTF-8 CSV part files; returns rows written.

    The global sort range-partitions the rows, so part files read back in
    file-name order give the rows in sorted order. NULL is an empty field and
    an empty string is written quoted, so the two stay apart.
    """
    ordered = df.orderBy(*order)
    (
        ordered.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(dest)
    )
    spark = df.sparkSession
    return spark.read.schema(df.schema).option("header", True).option("multiLine", True).csv(dest).count()
