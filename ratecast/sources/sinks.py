"""Writing layers: dated partitions, replaced tables, and versioned rewrites.

* ``write_partitions`` overwrites only the partitions present in the frame
  (dynamic partition overwrite), so re-running one snapshot date replaces that
  date and leaves every other date alone.
* ``replace_table`` fully replaces a result table on every run.
* ``rewrite_version`` writes a filtered copy of a table to a new version folder
  and repoints a pointer file, because Spark cannot overwrite a path that the
  same plan is reading and plain Parquet has no atomic swap.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ratecast.session import work_path


def run_scope(base_dir: str) -> str:
    """A short stable folder name for outputs derived from one input folder."""
    return hashlib.sha1(os.path.abspath(base_dir).encode()).hexdigest()[:12]


def job_output(spark: SparkSession, job: str, base_dir: str) -> str:
    """Stable output folder of ``job`` for the inputs in ``base_dir``, below the shared work folder."""
    return work_path(spark, job, run_scope(base_dir))


def write_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    Rows of a partition are brought together first, so that it gets few files; a partition
    that is large for one task is split between several.
    """
    (df.hint("rebalance", *partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the whole table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def _pointer(table_root: str) -> str:
    return os.path.join(table_root, "_current.json")


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """Folder of the table's current version, or None if the table has none yet."""
    try:
        text = spark.read.text(_pointer(table_root), wholetext=True).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return json.loads(text)["version"]


def new_version(table_root: str) -> str:
    """A fresh folder below ``table_root`` for the next version."""
    return os.path.join(table_root, f"v-{uuid.uuid4().hex[:12]}")


def point_to(spark: SparkSession, table_root: str, version: str) -> None:
    """Make ``version`` the current one.  It must be written completely."""
    pointer = spark.createDataFrame([(json.dumps({"version": version}),)], "value string")
    pointer.coalesce(1).write.mode("overwrite").text(_pointer(table_root))


def rewrite_version(spark: SparkSession, df: DataFrame, table_root: str) -> str:
    """Write ``df`` as a new version below ``table_root`` and point the table at it.

    ``df`` may read the current version: the new data lands in a fresh folder and
    only then does the pointer move, so the old version is never overwritten while
    it is being read.
    """
    version = new_version(table_root)
    df.write.mode("errorifexists").parquet(version)
    point_to(spark, table_root, version)
    return version
