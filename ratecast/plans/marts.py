"""Decision-aligned marts: every decision with the indicator values known at it.

The flagship ``decision_feature_mart`` answers: at each policy decision, what was
the latest clean value of each indicator, what was it at the previous decision,
and what change was made?  Alignment is one as-of window per area over the
staged decisions and the clean rows of six datasets.  An area's rows in that
window are bounded by its calendar (one clean row per dataset and period, one
decision per meeting), never by the size of the observation table, which is
resolved beforehand by fine-grained aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecast.functions import sql_safe_name
from ratecast.operators import asof_join_long, backward_fill, forward_fill
from ratecast.plans.observations import DATASET_MEASURES, LATEST_OBSERVATION_SQL

# Mart features: (output name, dataset, expression over the dataset's clean
# measures m1 and m2).  The commodity feature is the bulk-to-overall price ratio.
MART_FEATURES = (
    ("trimmed_mean_yoy", "cpi", lambda s: s["m1"]),
    ("unemployment_rate", "labour_force", lambda s: s["m1"]),
    ("ratio_commodity", "commodity_prices", lambda s: F.try_divide(s["m2"], s["m1"])),
    ("GDP_growth", "gdp", lambda s: s["m1"]),
    ("government_spending", "government_expenditure", lambda s: s["m2"]),
    ("year_ended_productivity_growth", "productivity", lambda s: s["m2"]),
)
FEATURE_NAMES = tuple(f for f, _, _ in MART_FEATURES)
LAG_NAMES = tuple(f"{f}_lag1" for f in FEATURE_NAMES)
MART_COLUMNS = ("area_code", "date", "rate_change", "cash_rate",
                *[c for f in FEATURE_NAMES for c in (f, f"{f}_lag1")])


def _align(staged: DataFrame, clean: DataFrame, how: str) -> DataFrame:
    """Decisions with one struct column per dataset: its latest clean row at or before the date."""
    return asof_join_long(staged.select("area_code", "date", "rate_change", "cash_rate"), clean, ["area_code"],
                          "date", "period", "dataset", list(DATASET_MEASURES), ["m1", "m2"], how=how)


def add_lags(df: DataFrame, features=FEATURE_NAMES, by=("area_code",), time: str = "date") -> DataFrame:
    """Each feature's value at the previous row of its entity (row lag, not calendar lag)."""
    w = Window.partitionBy(*by).orderBy(time)
    return df.select("*", *[F.lag(f, 1).over(w).alias(f"{f}_lag1") for f in features])


def decision_feature_mart(staged: DataFrame, clean: DataFrame) -> DataFrame:
    """Decisions with the six as-of features and their values at the previous kept decision.

    A decision lacking any dataset at or before its date is dropped before lags
    are taken, so a lag is always the previous row of the mart.
    """
    return add_lags(decision_indicators(staged, clean)).select(*MART_COLUMNS)


def decision_indicators(staged: DataFrame, clean: DataFrame, how: str = "inner") -> DataFrame:
    """Decisions with the six as-of features.

    Those lacking a dataset at or before their date are dropped, or with ``how="left"`` kept with NULLs.
    """
    return _align(staged, clean, how).select("area_code", "date", "rate_change", "cash_rate",
                                                 *[expr(F.col(d)).alias(name) for name, d, expr in MART_FEATURES])


# Gap-filled panel columns: (output name, dataset, clean measure position).
# Wage growth is left out; gdp contributes only its growth rate.
PANEL_MEASURES = (
    ("trimmed_mean_yoy", "cpi", "m1"), ("trimmed_mean_quarterly", "cpi", "m2"),
    (sql_safe_name("unemployed_%"), "labour_force", "m1"), ("unemployed_trend", "labour_force", "m2"),
    (sql_safe_name("overall_AU$"), "commodity_prices", "m1"), (sql_safe_name("bulk_AU$"), "commodity_prices", "m2"),
    ("household_consump", "government_expenditure", "m1"), ("government_spending", "government_expenditure", "m2"),
    ("year_ended_productivity_growth", "productivity", "m2"),
    (sql_safe_name("GDP_%"), "gdp", "m1"),
)
PANEL_COLUMNS = ("area_code", "date", "rate_change", "cash_rate", *[n for n, _, _ in PANEL_MEASURES])


def gap_filled_panel(staged: DataFrame, clean: DataFrame) -> DataFrame:
    """Left as-of panel of decisions; government spending filled forwards then backwards;
    complete rows only."""
    aligned = _align(staged, clean, "left")
    wide = aligned.select("area_code", "date", "rate_change", "cash_rate",
                          *[F.col(d)[m].alias(n) for n, d, m in PANEL_MEASURES])
    filled = forward_fill(wide, ["area_code"], "date", "government_spending", "_ffill")
    filled = backward_fill(filled, ["area_code"], "date", "_ffill", "_filled")
    out = filled.withColumn("government_spending", F.col("_filled")).select(*PANEL_COLUMNS)
    return out.dropna(how="any")


def _clean_sql() -> str:
    m1 = " ".join(f"WHEN dataset = '{d}' AND measure = '{a}' THEN value" for d, (a, _) in DATASET_MEASURES.items())
    m2 = " ".join(f"WHEN dataset = '{d}' AND measure = '{b}' THEN value" for d, (_, b) in DATASET_MEASURES.items())
    return f"""
SELECT area_code, dataset, period, max(CASE {m1} END) AS m1, max(CASE {m2} END) AS m2
FROM latest GROUP BY area_code, dataset, period
HAVING max(CASE {m1} END) IS NOT NULL AND max(CASE {m2} END) IS NOT NULL"""


def _staging_sql() -> str:
    from ratecast.plans.decisions import DECISION_STAGING_SQL
    return DECISION_STAGING_SQL


def _aligned_sql(join: str) -> str:
    aliases = {"cpi": "c", "labour_force": "l", "commodity_prices": "p", "gdp": "g",
               "government_expenditure": "e", "productivity": "r"}
    joins = "\n".join(
        f"{join} (SELECT * FROM clean WHERE dataset = '{d}') {a} "
        f"ON s.area_code = {a}.area_code AND s.date >= {a}.period" for d, a in aliases.items())
    return f"""
WITH latest AS ({LATEST_OBSERVATION_SQL}),
clean AS ({_clean_sql()}),
staged AS ({_staging_sql()}),
aligned AS (
SELECT s.area_code, s.date, s.rate_change, s.cash_rate,
       c.m1 AS trimmed_mean_yoy, c.m2 AS trimmed_mean_quarterly,
       l.m1 AS unemployed__, l.m2 AS unemployed_trend,
       p.m1 AS overall_AU_, p.m2 AS bulk_AU_,
       e.m1 AS household_consump, e.m2 AS government_spending,
       g.m1 AS GDP__, g.m2 AS ratio_exp_to_imp,
       r.m1 AS year_ended_wage_growth, r.m2 AS year_ended_productivity_growth
FROM staged s
{joins})"""


def indicators_sql(join: str) -> str:
    """The decisions with their six features, by ``ASOF JOIN`` or ``ASOF LEFT JOIN``."""
    return f"""{_aligned_sql(join)}
SELECT area_code, date, rate_change, cash_rate, trimmed_mean_yoy, unemployed__ AS unemployment_rate,
       CASE WHEN overall_AU_ = 0 THEN NULL ELSE bulk_AU_ / overall_AU_ END AS ratio_commodity,
       GDP__ AS GDP_growth, government_spending, year_ended_productivity_growth
FROM aligned"""


DECISION_FEATURE_MART_SQL = f"WITH features AS ({indicators_sql('ASOF JOIN')})" + """
SELECT area_code, date, rate_change, cash_rate,
  trimmed_mean_yoy, lag(trimmed_mean_yoy) OVER w AS trimmed_mean_yoy_lag1,
  unemployment_rate, lag(unemployment_rate) OVER w AS unemployment_rate_lag1,
  ratio_commodity, lag(ratio_commodity) OVER w AS ratio_commodity_lag1,
  GDP_growth, lag(GDP_growth) OVER w AS GDP_growth_lag1,
  government_spending, lag(government_spending) OVER w AS government_spending_lag1,
  year_ended_productivity_growth, lag(year_ended_productivity_growth) OVER w AS year_ended_productivity_growth_lag1
FROM features
WINDOW w AS (PARTITION BY area_code ORDER BY date)
"""

GAP_FILLED_PANEL_SQL = _aligned_sql("ASOF LEFT JOIN") + """,
filled AS (
SELECT area_code, date, rate_change, cash_rate, trimmed_mean_yoy, trimmed_mean_quarterly, unemployed__,
       unemployed_trend, overall_AU_, bulk_AU_, household_consump,
       coalesce(last_value(government_spending IGNORE NULLS) OVER (PARTITION BY area_code ORDER BY date
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(government_spending IGNORE NULLS) OVER (PARTITION BY area_code ORDER BY date
                    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS government_spending,
       year_ended_productivity_growth, GDP__
FROM aligned)
SELECT * FROM filled
WHERE area_code IS NOT NULL AND date IS NOT NULL AND rate_change IS NOT NULL AND cash_rate IS NOT NULL
  AND trimmed_mean_yoy IS NOT NULL AND trimmed_mean_quarterly IS NOT NULL AND unemployed__ IS NOT NULL
  AND unemployed_trend IS NOT NULL AND overall_AU_ IS NOT NULL AND bulk_AU_ IS NOT NULL
  AND household_consump IS NOT NULL AND government_spending IS NOT NULL
  AND year_ended_productivity_growth IS NOT NULL AND GDP__ IS NOT NULL
"""
