"""SDMX-JSON statistical cubes decoded to long observations and dimension listings.

A cube's series are keyed by value positions joined with ':' ("2:0:1:3:0"), and
each series maps period positions to arrays whose first element is the value.
Bodies are parsed once with an explicit schema into maps and arrays, then
exploded; keys are resolved against the dimension lists with array functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VALUE = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])
_DIMENSION = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("keyPosition", T.IntegerType()),
    T.StructField("values", T.ArrayType(_VALUE)),
])
_SERIES = T.StructType([T.StructField("observations", T.MapType(T.StringType(), T.ArrayType(T.StringType())))])

CUBE_SCHEMA = T.StructType([T.StructField("data", T.StructType([
    T.StructField("structures", T.ArrayType(T.StructType([
        T.StructField("dimensions", T.StructType([
            T.StructField("series", T.ArrayType(_DIMENSION)),
            T.StructField("observation", T.ArrayType(_DIMENSION)),
        ])),
    ]))),
    T.StructField("dataSets", T.ArrayType(T.StructType([
        T.StructField("series", T.MapType(T.StringType(), _SERIES)),
    ]))),
]))])

TIME_DIMENSION = "TIME_PERIOD"


def _first(arr):
    """First element of an array, NULL when the array is empty or NULL."""
    return F.try_element_at(arr, F.lit(1))


def _parsed(docs: DataFrame) -> DataFrame:
    cube = F.from_json(F.col("body"), CUBE_SCHEMA)
    return docs.select("doc_id", "area_code", "dataflow", cube["data"].alias("d"))


def sdmx_observations(docs: DataFrame, series_key: str | None = None) -> DataFrame:
    """Long observations: series key, the names of its key values, period and value."""
    d = _parsed(docs)
    dims = _first(F.col("d.structures"))["dimensions"]
    series = d.select("doc_id", "area_code", "dataflow", dims.alias("dims"),
                      F.explode(_first(F.col("d.dataSets"))["series"]).alias("series_key", "s"))
    if series_key is not None:
        series = series.where(F.col("series_key") == F.lit(series_key))
    time_dim = _first(F.filter(F.col("dims.observation"), lambda x: x["id"] == TIME_DIMENSION))

    def key_name(code, i):
        by_pos = F.filter(F.col("dims.series"), lambda x: x["keyPosition"] == i)
        dim = F.coalesce(F.try_element_at(by_pos, F.lit(1)), F.try_element_at(F.col("dims.series"), i + 1))
        return F.try_element_at(dim["values"], code.try_cast("int") + 1)["name"]

    names = F.transform(F.split(F.col("series_key"), ":"), key_name)
    obs = series.select("doc_id", "area_code", "dataflow", "series_key", names.alias("key_names"),
                        time_dim.alias("time_dim"), F.explode(F.col("s.observations")).alias("pos", "arr"))
    return obs.select(
        "doc_id", "area_code", "dataflow", "series_key", "key_names",
        F.try_element_at(F.col("time_dim.values"), F.col("pos").try_cast("int") + 1)["id"].alias("period"),
        F.try_element_at(F.col("arr"), F.lit(1)).try_cast("double").alias("value"),
    )


def sdmx_dimensions(docs: DataFrame) -> DataFrame:
    """One row per document, dimension and code value, for series and observation dimensions."""
    d = _parsed(docs)
    dims = _first(F.col("d.structures"))["dimensions"]
    levels = F.array(
        F.struct(F.lit("series").alias("level"), dims["series"].alias("dims")),
        F.struct(F.lit("observation").alias("level"), dims["observation"].alias("dims")))
    per_level = d.select("doc_id", F.inline(levels))
    per_dim = per_level.select("doc_id", "level", F.posexplode("dims").alias("dim_position", "dim"))
    per_value = per_dim.select("doc_id", "level", "dim_position", F.col("dim.id").alias("dim_id"),
                               F.posexplode("dim.values").alias("value_position", "v"))
    return per_value.select("doc_id", "level", F.col("dim_position").cast("int").alias("dim_position"), "dim_id",
                            F.col("value_position").cast("int").alias("value_position"),
                            F.col("v.id").alias("value_id"), F.col("v.name").alias("value_name"))


SDMX_OBSERVATIONS_SQL = """
WITH series AS (
  SELECT doc_id, area_code, dataflow, body,
         unnest(json_keys(json_extract(body, '$.data.dataSets[0].series'))) AS series_key
  FROM sdmx_documents WHERE json_extract(body, '$.data.dataSets[0].series') IS NOT NULL),
obs AS (
  SELECT *, unnest(json_keys(json_extract(body, '$.data.dataSets[0].series."' || series_key || '".observations'))) AS pos
  FROM series)
SELECT doc_id, area_code, dataflow, series_key,
       list_transform(string_split(series_key, ':'), lambda k, i: json_extract_string(body,
           '$.data.structures[0].dimensions.series[' || (i - 1) || '].values[' || k || '].name')) AS key_names,
       json_extract_string(body, '$.data.structures[0].dimensions.observation[0].values[' || pos || '].id') AS period,
       TRY_CAST(json_extract_string(body, '$.data.dataSets[0].series."' || series_key || '".observations."' || pos || '"[0]')
                AS DOUBLE) AS value
FROM obs
"""

SDMX_DIMENSIONS_SQL = """
WITH lv AS (
  SELECT doc_id, 'series' AS level, json_extract(body, '$.data.structures[0].dimensions.series') AS dims FROM sdmx_documents
  UNION ALL
  SELECT doc_id, 'observation', json_extract(body, '$.data.structures[0].dimensions.observation') FROM sdmx_documents),
d AS (SELECT doc_id, level, dims, unnest(range(CAST(json_array_length(dims) AS BIGINT))) AS dp FROM lv),
v AS (SELECT doc_id, level, dp, json_extract(dims, '$[' || dp || ']') AS dim FROM d),
vv AS (SELECT *, unnest(range(CAST(json_array_length(json_extract(dim, '$.values')) AS BIGINT))) AS vp FROM v)
SELECT doc_id, level, CAST(dp AS INTEGER) AS dim_position, json_extract_string(dim, '$.id') AS dim_id,
       CAST(vp AS INTEGER) AS value_position, json_extract_string(dim, '$.values[' || vp || '].id') AS value_id,
       json_extract_string(dim, '$.values[' || vp || '].name') AS value_name
FROM vv
"""
