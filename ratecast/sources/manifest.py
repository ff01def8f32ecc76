"""Fetching the URLs of a manifest in parallel, one Spark task per slice of the manifest.

A manifest is a DataFrame of ``dataset`` and ``url``.  Rows are spread over
tasks and each task fetches its URLs with a transport: a picklable callable from
URL to ``(status, content)``.  The default transport uses the standard library
and reads ``http``, ``https`` and ``file`` URLs; tests and offline runs pass
their own.  A failed fetch is recorded with its error instead of stopping the
job, so one bad source cannot sink the others.
"""

from __future__ import annotations

import sys
import urllib.error
import urllib.request
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Task code of this module travels by value, so executors need not have the
# package installed to run a fetch.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCH_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
])

Transport = Callable[[str], tuple[int, bytes]]


def urllib_transport(url: str, timeout: float = 30.0) -> tuple[int, bytes]:
    """GET ``url``; returns (status, body).  HTTP errors raise ``HTTPError``."""
    with urllib.request.urlopen(url, timeout=timeout) as resp:
        return int(getattr(resp, "status", 200) or 200), resp.read()


def _fetched(transport: Transport, url: str) -> tuple[int | None, bytes | None, str | None]:
    """Status, content and error of one fetch."""
    try:
        status, content = transport(url)
        return int(status), bytes(content), None
    except urllib.error.HTTPError as err:
        return int(err.code), None, f"HTTP {err.code}: {err.reason}"
    except Exception as err:
        return None, None, f"{type(err).__name__}: {err}"


def _fetch_partition(transport: Transport):
    def run(batches):
        import pandas as pd
        for pdf in batches:
            # One file at a time: a task never holds more than the file that it fetches.
            for dataset, url in zip(pdf["dataset"], pdf["url"]):
                yield pd.DataFrame([(dataset, url, *_fetched(transport, url))], columns=[f.name for f in FETCH_SCHEMA.fields])
    return run


def fetch_manifest(manifest: DataFrame, transport: Transport | None = None,
                   parallelism: int | None = None) -> DataFrame:
    """One row per manifest row: dataset, url, status, content (on success) and error."""
    tasks = parallelism or manifest.sparkSession.sparkContext.defaultParallelism
    rows = manifest.select("dataset", "url").repartition(tasks)
    return rows.mapInPandas(_fetch_partition(transport or urllib_transport), FETCH_SCHEMA)
