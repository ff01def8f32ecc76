"""Source decoders against plain-Python readers, and the landing sinks' rerun behaviour."""

import datetime as dt
import os
import re
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratecast import jobs
from ratecast.sources import sinks
from tests import brute_force as bf
from tests import brute_html as bh
from tests.compare import data_dir

FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
def test_stat_file_cells_match_python_csv(spark, folder):
    base = data_dir(folder)
    got = Counter((r.file_id, r.record_no, r.width, tuple(r.cells)) for r in jobs.stat_file_cells(spark, base).collect())
    assert got == Counter(bf.stat_file_cells(os.path.join(base, "stat_files.parquet")))


def _sample_file(eol="\n", bom=False):
    # A made-up statistical file: quoted preamble cells with a comma and a line
    # break, blank lines, an invalid date, a gap in an unselected column.
    lines = ["SAMPLE TABLE", "Title,A,B,C", 'Description,"first, quoted","second' + eol + 'line",third',
             "Frequency,Quarterly,Quarterly,Quarterly", "Type,Original,Original,Original",
             "Units,Per cent,Per cent,Per cent", "", "", "Source,X,X,X", "Publication date,01-May-2024,x,x",
             "Series ID,SA,SB,SC", "31/03/2023,1.5,,2.5", "30/06/2023,,9,2.6", "30/09/2023,n/a,9,2.7",
             "31/02/2023,1,1,1", "01/12/2023,1.8,9,2.8", "", ""]
    text = eol.join(lines)
    return (("﻿" if bom else "") + text).encode("utf-8")


# Made-up markup that a search for patterns misreads.
ODD_PAGES = [
    "<!-- <table><tr><td>old</td></tr></table> --><table><tr><td>new</td></tr></table>",
    "<table><tr><td title=\"a>b\">x</td><td data-x='</td><td>'>y</td></tr></table>",
    "<table><tr><td>1 &#150; 2</td><td>A&amp B&nbsp;C&ampD; &euro &euro; &#129;&#x80</td></tr></table>",
    "<script>document.write('<table><tr><td>no</td></tr></table>')</script><table><tr><th>a<script>if (1<2) {}</script>b</th></tr></table>",
    "<table><tr><td>a <!-- > --> b</td><td>1 < 2</td></tr><!-- <tr><td>gone</td></tr> --><tr><td title=it's>c</td><td>d's</td></tr></table>",
    "<TABLE class=x><TR><TD>a<br/>b<td>c</TR ></table>", "<table-view><table><tr><td>z</td></tr></table></table-view>",
    "<style>td > p { content: '<td>' }</style><table\n><tr\t><td =\"q\">s</td\n></tr></table>", "<!-- <table><tr><td>never closed",
]



@pytest.mark.parametrize("folder", FOLDERS)
def test_html_rows_match_stdlib_parser(spark, folder):
    base = data_dir(folder)
    pages = pq.read_table(os.path.join(base, "decision_pages.parquet")).to_pylist()
    want = Counter((p["page_id"], i, h, cells) for p in pages for (i, h, cells, _) in bh.first_table_rows(p["html"]))
    got = Counter((r.page_id, r.row_no, r.is_header, tuple(r.cells)) for r in jobs.html_first_table_rows(spark, base).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_keyword_in_context_matches_finditer(spark, folder):
    base = data_dir(folder)
    pages = pq.read_table(os.path.join(base, "decision_pages.parquet")).to_pylist()
    want = Counter()
    for p in pages:
        for i, m in enumerate(re.finditer("[0-9]{4}</th>", p["html"])):
            if i >= 20:
                break
            want[(p["page_id"], i + 1, m.start(), p["html"][m.start():m.start() + 100])] += 1
    got = Counter((r.page_id, r.match_no, r.position, r.snippet)
                  for r in jobs.keyword_in_context(spark, base, "[0-9]{4}</th>").collect())
    assert got == want and sum(want.values()) > 0


def test_annual_silver_rerun_replaces_its_partitions(spark):
    base = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="annual-")
    first = sorted(map(tuple, jobs.annual_indicators_silver(spark, base, out).collect()), key=str)
    again = sorted(map(tuple, jobs.annual_indicators_silver(spark, base, out).collect()), key=str)
    assert first == again and len(first) > 0
    parts = {d for d in os.listdir(os.path.join(out, "silver")) if d.startswith("indicator=")}
    assert parts


def test_bronze_landing_is_idempotent_and_snapshot_read(spark):
    base = data_dir("odd")
    out = tempfile.mkdtemp(prefix="bronze-")
    n1 = jobs.stat_files_bronze(spark, base, out).count()
    first = jobs.stat_files_bronze(spark, base, out)   # a rerun replaces the same run dates
    assert first.count() == n1
    src = pq.read_table(os.path.join(base, "stat_files.parquet")).to_pylist()
    keys = {(r["dataset"], r["snapshot_date"], r["area_code"]) for r in src if r["content"] is not None}
    assert n1 == len(keys)
    row = first.first()
    raw = {r["file_id"]: r["content"] for r in src}
    assert bytes(row.content) == raw[row.file_id] and row.size == len(raw[row.file_id])
    date = row.snapshot_date
    want = {(r["dataset"], r["area_code"], r["content"]) for r in first.where(F.col("snapshot_date") == F.lit(date)).collect()}
    got = jobs.snapshot_read(spark, base, date, output_dir=f"{out}/snapshots").collect()
    assert {(r.dataset, r.area_code, r.content) for r in got if r.present} == want
    assert {r.dataset for r in got if not r.present} == set(jobs.STAT_DATASETS) - {d for d, _, _ in want}


def test_sentinel_purge_rewrites_a_new_version(spark):
    base = data_dir("odd")
    root = tempfile.mkdtemp(prefix="table-")
    out = jobs.decision_sentinel_purge(spark, base, root)
    assert out.where("trim(date) = '99 May 2099'").count() == 0
    again = jobs.decision_sentinel_purge(spark, base, root)
    versions = [d for d in os.listdir(root) if d.startswith("v-")]
    assert len(versions) == 2
    assert again.count() == out.count()


def test_partitions_get_few_files_and_others_stay(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.range(0, 1000, 1, 16).selectExpr("id", "id % 3 AS part")
    sinks.write_partitions(rows, path, ["part"])
    files = [f for f in tmp_path.rglob("*.parquet") if f.is_file()]
    assert len(files) == 3
    sinks.write_partitions(spark.range(5).selectExpr("id", "1L AS part"), path, ["part"])
    assert {r["part"]: r["count"] for r in spark.read.parquet(path).groupBy("part").count().collect()} == {0: 334, 1: 5, 2: 333}
