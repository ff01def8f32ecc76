"""ratecast: Spark-native pipelines for economic time series and policy-rate decisions.

The package turns landed source data (indicator API pages, statistical CSV files,
decision web pages, SDMX cubes and a decision message feed) into clean series,
decision-aligned feature marts, reports and MLlib classifiers.  Every function takes
and returns Spark DataFrames; nothing is collected to the driver except small
metadata such as model parameters.

Sub-packages:

* ``functions``  Column expressions (date, number, label and text parsing).
* ``sources``    Readers and sinks for the landed raw formats.
* ``operators``  Generic DataFrame operators: latest-per-key, as-of join, series
                 windows, pivots and profiles.
* ``plans``      The jobs that compose operators into silver tables, marts and reports.
* ``streaming``  The decision feed: publisher and Structured Streaming consumers.
* ``ml``         Train/test split, SMOTE, classifiers and scoring on MLlib.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "ml"]
