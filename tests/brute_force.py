"""Plain-Python implementations used to check the Spark jobs on small tables."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

import pyarrow.parquet as pq

PLAIN = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)$")


def file_records(content: bytes) -> list[list[str]]:
    """Data records after the 'Series ID' record, blank records skipped."""
    text = content.decode("utf-8")
    if text.startswith("﻿"):
        text = text[1:]
    rows = list(csv.reader(io.StringIO(text, newline="")))
    heads = [i for i, r in enumerate(rows) if r and r[0] == "Series ID"]
    if not heads:
        return []
    return [r for r in rows[heads[0] + 1:] if r != []]


def day_first(text: str):
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", text.strip())
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None


def number(text):
    if text is None:
        return None
    t = text.strip()
    return float(t) if PLAIN.match(t) else None


def stat_file_cells(path: str):
    tbl = pq.read_table(path).to_pylist()
    out = []
    for r in tbl:
        if r["content"] is None:
            continue
        for i, cells in enumerate(file_records(r["content"]), start=1):
            out.append((r["file_id"], i, len(cells), tuple(cells)))
    return out


def counted(path: str):
    rows = pq.read_table(path).to_pylist()
    best = {}
    for r in rows:
        key = (r["area_code"], r["dataset"], r["snapshot_date"])
        if key not in best or (r["fetched_at"], r["file_id"]) > (best[key]["fetched_at"], best[key]["file_id"]):
            best[key] = r
    return list(best.values())


def stat_tables_silver(path: str, positions: dict, measures: dict):
    out = {}
    for r in counted(path):
        if r["content"] is None:
            continue
        a, b = positions[r["dataset"]]
        for cells in file_records(r["content"]):
            d = day_first(cells[0])
            if d is None:
                continue
            m1 = number(cells[a]) if len(cells) > a else None
            m2 = number(cells[b]) if len(cells) > b else None
            if m1 is None or m2 is None:
                continue
            n1, n2 = measures[r["dataset"]]
            out[(r["area_code"], r["dataset"], r["snapshot_date"], d, n1)] = m1
            out[(r["area_code"], r["dataset"], r["snapshot_date"], d, n2)] = m2
    return sorted((k + (v,) for k, v in out.items()), key=str)


def rejected_rows(path: str):
    out = []
    for r in counted(path):
        if r["content"] is None:
            out.append((r["file_id"], "missing_file", 0, None))
            continue
        for i, cells in enumerate(file_records(r["content"]), start=1):
            if day_first(cells[0]) is None:
                out.append((r["file_id"], "bad_date", i, cells[0].strip()))
    return out
