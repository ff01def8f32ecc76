"""Reading the landed source tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = ("areas", "observations", "stat_files", "indicator_pages", "decision_pages",
                 "rate_decisions", "decision_feed", "sdmx_documents")


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` below ``base_dir`` (one Parquet file or folder per table)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one landed table; projections and filters are pushed into the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))
