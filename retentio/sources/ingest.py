"""Folder ingest: load allow-listed raw CSV files into raw tables named after each file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from retentio.sources.csv import normalise_name, read_csv
from retentio.sources.inference import apply_types, column_types

# The raw CSV files the loader accepts (matched ignoring case).
DATASETS = (
    "features_orders.csv",
    "order_items_clean.csv",
    "products_clean.csv",
    "order_reviews_dedup.csv",
    "payments_order_agg.csv",
)


class IngestError(RuntimeError):
    """The source folder is absent or holds no allow-listed file."""


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def list_files(spark: SparkSession, folder: str) -> list[str] | None:
    """File names directly under ``folder`` (any file system Spark can reach); None if absent."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p) or not fs.getFileStatus(p).isDirectory():
        return None
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]


def table_has_rows(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    if not fs.exists(p) or all(s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(p)):
        return False
    return not spark.read.parquet(path).isEmpty()


def table_name_of(file_name: str) -> str:
    stem = file_name[: -len(".csv")] if file_name.lower().endswith(".csv") else file_name
    return normalise_name(stem)


def ingest_directory(spark: SparkSession, src: str, dest: str, datasets: Sequence[str] = DATASETS) -> DataFrame:
    """Load allow-listed CSVs of ``src`` into Parquet tables under ``dest``; report per file.

    Status per file: ``loaded`` (target absent or empty), ``skipped`` (target
    already has rows, so a rerun after a stop resumes), ``missing``
    (allow-listed, not present) or ``ignored`` (a CSV not on the list).
    Columns are typed by the profiling rules. A target that can't be read fails
    the job rather than being replaced. Fails before writing anything if
    the folder is absent or holds no allow-listed file.
    """
    files = list_files(spark, src)
    if files is None:
        raise IngestError(f"source folder {src} does not exist")
    by_lower = {f.lower(): f for f in files}
    wanted = {d.lower(): d for d in datasets}
    if not any(k in by_lower for k in wanted):
        raise IngestError(f"no allow-listed file in {src}")
    report = []
    for low, listed in wanted.items():
        found = by_lower.get(low)
        table = table_name_of(listed)
        if found is None:
            report.append((listed, table, "missing", 0))
            continue
        target = f"{dest.rstrip('/')}/{table}"
        if table_has_rows(spark, target):
            report.append((listed, table, "skipped", 0))
            continue
        raw = read_csv(spark, f"{src.rstrip('/')}/{found}")
        typed = apply_types(raw, column_types(raw))
        typed.write.mode("overwrite").parquet(target)
        report.append((listed, table, "loaded", spark.read.parquet(target).count()))
    for f in sorted(files):
        if f.lower().endswith(".csv") and f.lower() not in wanted:
            report.append((f, None, "ignored", 0))
    return spark.createDataFrame(report, "file_name string, table_name string, status string, rows_loaded bigint")
