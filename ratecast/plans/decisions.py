"""Staging and reporting over the loaded decision table.

``rate_decisions`` is all text as scraped: month-name dates, signed changes,
rates that may be ranges, sentinel test rows and histories loaded twice.
Staging parses it into one row per (area_code, date); the reports here are
single aggregations or per-area windows over that small staged table.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecast.functions import month_name_date, rate_value
from ratecast.functions.numbers import RANGE_MODES
from ratecast.functions.text import stripped
from ratecast.operators import first_by

# Decisions dated after this day are test rows (the sentinel "99 May 2099").
LAST_VALID_DECISION_DATE = dt.date(2027, 12, 31)

# The sentinel test row's date text.
SENTINEL_DATE_TEXT = "99 May 2099"


def parse_decisions(raw: DataFrame, range_mode: str = "midpoint",
                    max_date: dt.date = LAST_VALID_DECISION_DATE) -> DataFrame:
    """Raw decision rows with parsed ``date``, ``rate_change`` and ``cash_rate``.

    Rows whose date does not parse, or is after ``max_date``, are dropped.
    """
    if range_mode not in RANGE_MODES:
        raise ValueError(f"range_mode must be one of {RANGE_MODES}")
    parsed = raw.select(
        "area_code",
        month_name_date("date").alias("date"),
        rate_value("change", range_mode).alias("rate_change"),
        rate_value("cash_rate", range_mode).alias("cash_rate"),
        "loaded_at",
    )
    return parsed.where(F.col("date").isNotNull() & (F.col("date") <= F.lit(max_date)))


def stage_decisions(raw: DataFrame, range_mode: str = "midpoint",
                    max_date: dt.date = LAST_VALID_DECISION_DATE) -> DataFrame:
    """One row per (area_code, date): latest loaded_at wins, then smallest cash_rate,
    then smallest rate_change, NULLs last."""
    parsed = parse_decisions(raw, range_mode, max_date)
    staged = first_by(parsed, ["area_code", "date"],
                      [("loaded_at", "desc", True), ("cash_rate", "asc", True), ("rate_change", "asc", True)])
    return staged.select("area_code", "date", "rate_change", "cash_rate")


def purge_sentinel_rows(raw: DataFrame, sentinel: str = SENTINEL_DATE_TEXT) -> DataFrame:
    """Every raw row except those whose trimmed date equals the sentinel; NULL dates stay."""
    return raw.where(~F.coalesce(stripped("date") == F.lit(sentinel), F.lit(False)))


def range_rate_count(raw: DataFrame) -> DataFrame:
    """Per area: raw rows, and rows whose cash_rate text contains 'to'."""
    return raw.groupBy("area_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(F.col("cash_rate").contains("to"), F.lit(False))).alias("ranges"),
    )


def recent_decisions(staged: DataFrame, n: int = 5) -> DataFrame:
    """Per area, its last ``n`` staged decisions; rank 1 is the latest.

    ``row_number() <= n`` is planned as a window group limit, which trims each
    partition before the shuffle.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy("area_code").orderBy(F.col("date").desc())
    return (staged.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("area_code", F.col("rank").cast("int").alias("rank"), "date", "rate_change", "cash_rate"))


def decision_change_counts(staged: DataFrame) -> DataFrame:
    """Per area and non-NULL rate_change: how many staged decisions have it."""
    return (staged.where(F.col("rate_change").isNotNull())
            .groupBy("area_code", "rate_change").agg(F.count(F.lit(1)).alias("n")))


def decision_duplicate_report(raw: DataFrame) -> DataFrame:
    """Areas whose loaded table holds a parsed decision date on more than one row.

    dup_dates counts such dates, extra_rows the rows beyond the first, and
    conflicting the dates whose rows disagree in parsed rate_change or cash_rate
    (NULLs compare equal).  Two aggregations, no window.
    """
    parsed = parse_decisions(raw, "midpoint")
    per_date = parsed.groupBy("area_code", "date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.struct(F.col("rate_change").isNull(), F.coalesce("rate_change", F.lit(0.0)),
                                  F.col("cash_rate").isNull(), F.coalesce("cash_rate", F.lit(0.0)))).alias("versions"),
    ).where(F.col("n") > 1)
    return per_date.groupBy("area_code").agg(
        F.count(F.lit(1)).alias("dup_dates"),
        F.sum(F.col("n") - 1).cast("long").alias("extra_rows"),
        F.count_if(F.col("versions") > 1).alias("conflicting"),
    )


def reconcile(page_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Decisions on which each area's newest official page and the ``stored`` ones disagree.

    ``page_rows`` are parsed rows of pages.  An area's page is the latest with a usable row;
    of a date repeated on it the first row counts.  Dates after the day on which the page was
    fetched count on neither side.
    """
    usable = page_rows.where(F.col("date").isNotNull() & (F.col("date") <= F.lit(LAST_VALID_DECISION_DATE)))
    newest = first_by(usable.select("area_code", "fetched_at", "page_id"), ["area_code"],
                      [("fetched_at", "desc", True), ("page_id", "desc", True)])
    fetched_on = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86_400).cast("int"))
    newest = newest.select("area_code", "page_id", fetched_on.alias("_day"))
    values = ("rate_change", "cash_rate")
    official = first_by(usable.join(newest, ["area_code", "page_id"]).where("date <= _day")
                        .select("area_code", "date", "row_no", *values), ["area_code", "date"], [("row_no", "asc", True)])
    official = official.select("area_code", "date", F.lit(True).alias("_page"), *(F.col(v).alias(f"page_{v}") for v in values))
    known = stored.join(newest, "area_code").where("date <= _day").select(
        "area_code", "date", F.lit(True).alias("_stored"), *(F.col(v).alias(f"stored_{v}") for v in values))
    same = [F.col(f"page_{v}").eqNullSafe(F.col(f"stored_{v}")) for v in values]
    status = (F.when(F.col("_stored").isNull(), "missing").when(F.col("_page").isNull(), "unexpected")
              .when(~(same[0] & same[1]), "different"))
    return (official.join(known, ["area_code", "date"], "full").withColumn("status", status).where("status is not null")
            .select("area_code", "date", "status", *(f"{side}_{v}" for v in values for side in ("page", "stored"))))


def range_midpoints(raw: DataFrame) -> DataFrame:
    """Patch that gives decisions with a range as cash rate the middle of that range."""
    midpoint = stage_decisions(raw, "midpoint").select("area_code", "date", "cash_rate")
    unread = stage_decisions(raw, "coerce").where("cash_rate is null").select("area_code", "date")
    return (midpoint.where("cash_rate is not null").join(unread, ["area_code", "date"], "left_semi")
            .withColumn("change", F.lit(None).cast("double")))


def apply_corrections(staged: DataFrame, patch: DataFrame) -> DataFrame:
    """Apply keyed corrections ``(area_code, date, cash_rate, change)`` to staged rows.

    A non-NULL correction replaces the value; NULL keeps it.  Patch keys without a
    base row add nothing, and a key repeated in the patch fails the job.
    """
    counted = patch.groupBy("area_code", "date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.first("cash_rate").alias("_cash_rate"),
        F.first("change").alias("_change"),
    )
    checked = counted.select(
        "area_code", "date",
        F.when(F.col("_n") > 1, F.raise_error(F.lit("a decision key is repeated in the patch")))
        .otherwise(F.col("_cash_rate")).cast("double").alias("_cash_rate"),
        F.col("_change").cast("double").alias("_change"),
        F.lit(True).alias("_hit"),
    )
    joined = staged.join(checked, ["area_code", "date"], "left")
    return joined.select(
        "area_code", "date",
        F.coalesce("_change", "rate_change").alias("rate_change"),
        F.coalesce("_cash_rate", "cash_rate").alias("cash_rate"),
        F.coalesce("_hit", F.lit(False)).alias("patched"),
    )


_PARSE_DATE_SQL = """COALESCE(try_strptime(trim(date), '%d %b %Y'), try_strptime(trim(date), '%d %B %Y'))::DATE"""


def _rate_sql(col: str, range_mode: str = "midpoint") -> str:
    t = f"replace(trim({col}), '+', '')"
    num = lambda e: f"CASE WHEN regexp_matches(trim({e}), '^[+-]?(\\d+\\.?\\d*|\\.\\d+)$') THEN TRY_CAST(trim({e}) AS DOUBLE) END"
    a = f"regexp_extract({t}, '^(\\S+)\\s+to\\s+(\\S+)$', 1)"
    b = f"regexp_extract({t}, '^(\\S+)\\s+to\\s+(\\S+)$', 2)"
    ranged = f"({num(a)} + {num(b)}) / 2.0" if range_mode == "midpoint" else "NULL"
    return (f"CASE WHEN regexp_matches({t}, '^(\\S+)\\s+to\\s+(\\S+)$') THEN {ranged} "
            f"ELSE {num(t)} END")


def parsed_decisions_sql(range_mode: str = "midpoint", source: str = "rate_decisions") -> str:
    return f"""
SELECT area_code, {_PARSE_DATE_SQL} AS date, {_rate_sql('change', range_mode)} AS rate_change,
       {_rate_sql('cash_rate', range_mode)} AS cash_rate, loaded_at
FROM {source}
WHERE {_PARSE_DATE_SQL} IS NOT NULL AND {_PARSE_DATE_SQL} <= DATE '2027-12-31'
"""


def staging_sql(range_mode: str = "midpoint", source: str = "rate_decisions") -> str:
    return f"""
WITH parsed AS ({parsed_decisions_sql(range_mode, source)}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY area_code, date
            ORDER BY loaded_at DESC, cash_rate ASC NULLS LAST, rate_change ASC NULLS LAST) AS rn
  FROM parsed)
SELECT area_code, date, rate_change, cash_rate FROM ranked WHERE rn = 1
"""


PARSED_DECISIONS_SQL = parsed_decisions_sql()
DECISION_STAGING_SQL = staging_sql()

SENTINEL_PURGE_SQL = """
SELECT area_code, date, change, cash_rate, loaded_at FROM rate_decisions
WHERE date IS NULL OR trim(date) <> '99 May 2099'
"""

RANGE_RATE_COUNT_SQL = """
SELECT area_code, count(*) AS rows, CAST(count(*) FILTER (WHERE cash_rate LIKE '%to%') AS BIGINT) AS ranges
FROM rate_decisions GROUP BY area_code
"""

RECENT_DECISIONS_SQL = f"""
WITH staged AS ({DECISION_STAGING_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY area_code ORDER BY date DESC) AS rank FROM staged)
SELECT area_code, CAST(rank AS INTEGER) AS rank, date, rate_change, cash_rate FROM ranked WHERE rank <= 5
"""

DECISION_CHANGE_COUNTS_SQL = f"""
WITH staged AS ({DECISION_STAGING_SQL})
SELECT area_code, rate_change, count(*) AS n FROM staged WHERE rate_change IS NOT NULL
GROUP BY area_code, rate_change
"""

DECISION_DUPLICATE_REPORT_SQL = f"""
WITH parsed AS ({PARSED_DECISIONS_SQL}),
per_date AS (
  SELECT area_code, date, count(*) AS n,
         count(DISTINCT (coalesce(CAST(rate_change AS VARCHAR), 'null') || '|' ||
                         coalesce(CAST(cash_rate AS VARCHAR), 'null'))) AS versions
  FROM parsed GROUP BY area_code, date HAVING count(*) > 1)
SELECT area_code, count(*) AS dup_dates, CAST(sum(n - 1) AS BIGINT) AS extra_rows,
       count(*) FILTER (WHERE versions > 1) AS conflicting
FROM per_date GROUP BY area_code
"""


DECISION_CORRECTIONS_SQL = f"""
WITH staged AS ({staging_sql("coerce")}), midpoint AS ({staging_sql("midpoint")})
SELECT s.area_code, s.date, s.rate_change, coalesce(s.cash_rate, m.cash_rate) AS cash_rate,
       s.cash_rate IS NULL AND m.cash_rate IS NOT NULL AS patched
FROM staged s LEFT JOIN midpoint m ON s.area_code = m.area_code AND s.date = m.date
"""
