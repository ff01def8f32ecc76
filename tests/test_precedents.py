"""Past decisions in similar conditions, against a comparison with every one of them."""

import datetime as dt
import math

import numpy as np
import pytest

from ratecast import jobs
from ratecast.plans import marts, training
from tests.compare import data_dir


def _plain(rows, k):
    """``rows`` as dicts; the expected (area, rank, similar area, similar date, distance)."""
    lags, now = marts.LAG_NAMES, marts.FEATURE_NAMES
    past = np.array([[r[c] for c in lags] for r in rows], float)
    unit = np.where(np.ptp(past, axis=0) > 0, past.std(axis=0), np.inf)
    newest = {}
    for r in rows:
        if r["area_code"] not in newest or r["date"] > newest[r["area_code"]]["date"]:
            newest[r["area_code"]] = r
    out = []
    for area, r in sorted(newest.items()):
        distance = np.sqrt((((np.array([r[c] for c in now]) - past) / unit) ** 2).sum(axis=1))
        order = sorted(range(len(rows)), key=lambda i: (round(distance[i], 9), rows[i]["area_code"], rows[i]["date"]))
        out += [(area, n + 1, rows[i]["area_code"], rows[i]["date"], distance[i]) for n, i in enumerate(order[:k])]
    return out


def _found(frame):
    return [(r["area_code"], r["rank"], r["similar_area"], r["similar_date"], r["distance"])
            for r in frame.orderBy("area_code", "rank").collect()]


def _same(found, expected):
    assert [f[:4] for f in found] == [e[:4] for e in expected]
    assert [f[4] for f in found] == pytest.approx([e[4] for e in expected], abs=1e-9)


def _history(spark, n, scale=1.0):
    """Made-up decisions on a coarse grid, so that equal conditions and equal distances are common."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(n):
        values = rng.integers(0, 6, 12) / 4
        values[[5, 11]] = 2.5  # never varies
        values[[0, 6]] *= scale
        rows.append((f"A{i % 7}", dt.date(2000, 1, 1) + dt.timedelta(i), 0.25, *values.tolist(), "raise"))
    columns = ", ".join(f"{c} double" for c in (*marts.FEATURE_NAMES, *marts.LAG_NAMES))
    return spark.createDataFrame(rows, f"area_code string, date date, rate_change double, {columns}, {training.LABEL} string")


def test_precedents_of_landed_decisions(spark, tmp_path):
    folder = data_dir("sf0.001")
    rows = training.meeting_training_set(jobs.live_decision_mart(spark, folder, str(tmp_path / "mart")))
    _same(_found(jobs.similar_past_decisions(spark, folder, output_dir=str(tmp_path / "precedents"))),
          _plain([r.asDict() for r in rows.collect()], 5))
