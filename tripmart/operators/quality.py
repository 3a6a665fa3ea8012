"""Data-quality views of the raw files and of the cleaning.

These explain what cleaning keeps and drops: counts per rule, the dropped
rows themselves, repeated rows, pickups outside each file's month, licence
codes that decode to 'other', and whether each landed file has the columns
its feed needs.  Each works per dataset, so results name the file a
problem came from.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.feeds import Feed
from tripmart.functions import provider_from_licence
from tripmart.operators.cleaning import KEPT, classify, outcomes
from tripmart.schema import conform
from tripmart.sources.raw import scan_feed

REJECTED_COLUMNS = (
    "dataset",
    "feed",
    "reason",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "trip_distance",
    "fare_amount",
)

# Size of the sketches that count different values: a standard error of 0.8 %.
DISTINCT_SKETCH = 14

# Columns read from the yellow files for a raw yellow scan, with their types.
RAW_YELLOW_SCAN_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
    ]
)

SCHEMA_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("present", T.BooleanType()),
        T.StructField("data_type", T.StringType()),
    ]
)


def rejection_counts(classified: DataFrame, feed: Feed) -> DataFrame:
    """Rows per outcome of one feed's classified raw rows, zero outcomes included.

    One global aggregate with a conditional count per outcome (partial in
    every task, one tiny final merge), then unpivoted to one row per outcome.
    """
    names = outcomes(feed)
    wide = classified.agg(
        *[F.count_if(F.col("outcome") == n).alias(n) for n in names]
    ).withColumn("feed", F.lit(feed.name))
    return wide.unpivot("feed", names, "outcome", "row_count")


def rejection_counts_by_dataset(classified: DataFrame, feed: Feed) -> DataFrame:
    """Rows per raw dataset and outcome of one feed, zero outcomes included.

    One aggregate keyed by dataset with a conditional count per outcome
    (partial in every task), then unpivoted to one row per outcome.
    """
    names = outcomes(feed)
    wide = classified.groupBy(F.col("_dataset").alias("dataset")).agg(
        *[F.count_if(F.col("outcome") == n).alias(n) for n in names]
    ).withColumn("feed", F.lit(feed.name))
    return wide.unpivot(["dataset", "feed"], names, "outcome", "row_count")


def rejected_rows(classified: DataFrame, feed: Feed) -> DataFrame:
    """Raw rows that fail a rule, with their dataset and first failed rule."""
    return classified.where(F.col("outcome") != KEPT).select(
        F.col("_dataset").alias("dataset"),
        F.lit(feed.name).alias("feed"),
        F.col("outcome").alias("reason"),
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_location_id",
        "dropoff_location_id",
        "trip_distance",
        "fare_amount",
    )


def duplicate_summary(raw: DataFrame, dataset: str) -> DataFrame:
    """Rows, distinct rows and extra copies of one raw file.

    Rows are copies when equal in every column; Spark's grouping treats
    nulls as equal and NaN as equal to NaN.  Exact by construction: one
    aggregation over all columns (combined per task before the shuffle).
    """
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    return copies.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        F.lit(dataset).alias("dataset"),
        "row_count",
        "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("extra_copies"),
    )


def column_profile(raw: DataFrame, dataset: str) -> DataFrame:
    """One row per column of a file: rows, nulls, about how many different values, and a number's range.

    One pass over the file.  NaN is a value, but no part of a range.  The
    different values are counted within 5 %.
    """
    profiles = []
    for field in raw.schema.fields:
        column = F.col(f"`{field.name}`")
        fraction = isinstance(field.dataType, (T.DoubleType, T.FloatType))
        # One NaN and one zero, whatever their bits; a sign in front, as sketches leave out empty texts.
        value = F.when(F.isnan(column), float("nan")).otherwise(column + 0.0) if fraction else column
        value = F.concat(F.lit("="), value.cast("string"))
        number = F.when(~F.isnan(column), column) if fraction else column
        numeric = isinstance(field.dataType, T.NumericType)
        profiles.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(column.isNull()).alias("null_count"),
                F.hll_sketch_estimate(F.hll_sketch_agg(value, DISTINCT_SKETCH)).alias("distinct_count"),
                *[(f(number) if numeric else F.lit(None)).cast("double").alias(n) for f, n in ((F.min, "min_value"), (F.max, "max_value"))],
            )
        )
    return raw.agg(F.array(*profiles).alias("profiles")).select(F.lit(dataset).alias("dataset"), F.inline("profiles"))


def month_of_dataset(dataset: str) -> _dt.date:
    """First day of the month a ``<feed>_<year>_<month>`` dataset covers."""
    parts = dataset.rsplit("_", 2)
    if len(parts) != 3 or not (parts[1].isdigit() and parts[2].isdigit()):
        raise ValueError(f"dataset name {dataset!r} does not end in _<year>_<month>")
    return _dt.date(int(parts[1]), int(parts[2]), 1)


def _next_month(day: _dt.date) -> _dt.date:
    return _dt.date(day.year + day.month // 12, day.month % 12 + 1, 1)


def _ntz_literal(day: _dt.date):
    return F.to_timestamp_ntz(F.lit(day.strftime("%Y-%m-%d 00:00:00")))


def period_summary(raw: DataFrame, dataset: str, pickup: str) -> DataFrame:
    """Pickups before, inside and after the dataset's month, and missing pickups."""
    start = month_of_dataset(dataset)
    lo, hi = _ntz_literal(start), _ntz_literal(_next_month(start))
    t = F.col(pickup)
    return raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if((t >= lo) & (t < hi)).alias("in_month"),
        F.count_if(t < lo).alias("before_month"),
        F.count_if(t >= hi).alias("after_month"),
        F.count_if(t.isNull()).alias("null_pickup"),
    ).select(F.lit(dataset).alias("dataset"), "*")


def licence_audit(fhvhv_raw: DataFrame) -> DataFrame:
    """Row count and decoded provider of every distinct raw licence value (null included)."""
    return (
        fhvhv_raw.groupBy("hvfhs_license_num")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            "hvfhs_license_num",
            provider_from_licence("hvfhs_license_num").alias("provider"),
            "row_count",
        )
    )


def required_columns(feed: Feed) -> list[str]:
    return list(feed.raw_columns)


def schema_check_rows(dataset: str, feed: Feed, schema: T.StructType) -> list[tuple]:
    """One row per column the feed's cleaning needs: present, and its type as read."""
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    return [(dataset, c, c in types, types.get(c)) for c in required_columns(feed)]


def raw_yellow_scan(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Yellow files read one by one and stacked, passenger count widened to double."""
    parts = [conform(spark.read.parquet(p), RAW_YELLOW_SCAN_SCHEMA) for p in paths]
    return reduce(lambda a, b: a.unionByName(b), parts)


def classified_feed(spark: SparkSession, source_dir: str, feed: Feed) -> DataFrame:
    """Every raw row of a feed's datasets with its dataset name and outcome."""
    return classify(scan_feed(spark, source_dir, feed, tag=True), feed)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), list(frames))



# DuckDB statements of the quality views over the raw monthly tables.  The
# classification names the first failed cleaning rule of every raw row.
RAW_CLASSIFIED_SQL = """
WITH raw_rows AS (
    SELECT 'yellow_2024_01' AS dataset, 'yellow' AS feed, tpep_pickup_datetime AS pickup_datetime,
           tpep_dropoff_datetime AS dropoff_datetime, PULocationID AS pickup_location_id,
           DOLocationID AS dropoff_location_id, trip_distance, fare_amount,
           CAST(passenger_count AS DOUBLE) AS riders
    FROM yellow_2024_01
    UNION ALL
    SELECT 'yellow_2024_02', 'yellow', tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID,
           DOLocationID, trip_distance, fare_amount, CAST(passenger_count AS DOUBLE)
    FROM yellow_2024_02
    UNION ALL
    SELECT 'fhvhv_2024_01', 'fhvhv', pickup_datetime, dropoff_datetime, PULocationID, DOLocationID,
           trip_miles, base_passenger_fare, NULL
    FROM fhvhv_2024_01
    UNION ALL
    SELECT 'fhvhv_2024_02', 'fhvhv', pickup_datetime, dropoff_datetime, PULocationID, DOLocationID,
           trip_miles, base_passenger_fare, NULL
    FROM fhvhv_2024_02
),
measured AS (
    SELECT *, date_diff('second', pickup_datetime, dropoff_datetime) / 60.0 AS minutes FROM raw_rows
),
classified AS (
    SELECT *,
           CASE WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL
                     OR pickup_location_id IS NULL OR dropoff_location_id IS NULL THEN 'missing_field'
                WHEN NOT COALESCE(trip_distance > 0, FALSE) THEN 'distance'
                WHEN NOT COALESCE(fare_amount > 0, FALSE) THEN 'fare'
                WHEN feed = 'yellow' AND NOT COALESCE(riders BETWEEN 1 AND 6, FALSE) THEN 'passengers'
                WHEN NOT COALESCE(minutes BETWEEN 1 AND 300, FALSE) THEN 'duration'
                WHEN NOT COALESCE(trip_distance / (minutes / 60 + 0.001) < 100, FALSE) THEN 'speed'
                ELSE 'kept' END AS outcome
    FROM measured
)
"""

TRIP_REJECTION_COUNTS_SQL = RAW_CLASSIFIED_SQL + """
SELECT o.feed, o.outcome, COUNT(c.outcome) AS row_count
FROM (VALUES ('yellow', 'missing_field'), ('yellow', 'distance'), ('yellow', 'fare'),
             ('yellow', 'passengers'), ('yellow', 'duration'), ('yellow', 'speed'), ('yellow', 'kept'),
             ('fhvhv', 'missing_field'), ('fhvhv', 'distance'), ('fhvhv', 'fare'),
             ('fhvhv', 'duration'), ('fhvhv', 'speed'), ('fhvhv', 'kept')) o(feed, outcome)
LEFT JOIN classified c ON c.feed = o.feed AND c.outcome = o.outcome
GROUP BY 1, 2
"""

REJECTIONS_BY_DATASET_SQL = RAW_CLASSIFIED_SQL + """
SELECT d.dataset, d.feed, o.outcome, COUNT(c.outcome) AS row_count
FROM (SELECT DISTINCT dataset, feed FROM classified) d
JOIN (VALUES ('yellow', 'missing_field'), ('yellow', 'distance'), ('yellow', 'fare'),
             ('yellow', 'passengers'), ('yellow', 'duration'), ('yellow', 'speed'), ('yellow', 'kept'),
             ('fhvhv', 'missing_field'), ('fhvhv', 'distance'), ('fhvhv', 'fare'),
             ('fhvhv', 'duration'), ('fhvhv', 'speed'), ('fhvhv', 'kept')) o(feed, outcome) ON o.feed = d.feed
LEFT JOIN classified c ON c.dataset = d.dataset AND c.outcome = o.outcome
GROUP BY 1, 2, 3
"""

REJECTED_TRIPS_SQL = RAW_CLASSIFIED_SQL + """
SELECT dataset, feed, outcome AS reason, pickup_datetime, dropoff_datetime, pickup_location_id,
       dropoff_location_id, trip_distance, fare_amount
FROM classified WHERE outcome <> 'kept'
"""

RAW_DUPLICATE_ROWS_SQL = """
SELECT dataset, row_count, distinct_rows, row_count - distinct_rows AS extra_copies FROM (
    SELECT 'yellow_2024_01' AS dataset, (SELECT COUNT(*) FROM yellow_2024_01) AS row_count,
           (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM yellow_2024_01)) AS distinct_rows
    UNION ALL
    SELECT 'yellow_2024_02', (SELECT COUNT(*) FROM yellow_2024_02),
           (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM yellow_2024_02))
    UNION ALL
    SELECT 'fhvhv_2024_01', (SELECT COUNT(*) FROM fhvhv_2024_01),
           (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM fhvhv_2024_01))
    UNION ALL
    SELECT 'fhvhv_2024_02', (SELECT COUNT(*) FROM fhvhv_2024_02),
           (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM fhvhv_2024_02))
)
"""


def _period_sql(dataset: str, pickup: str, start: str, end: str) -> str:
    return f"""
    SELECT '{dataset}' AS dataset, COUNT(*) AS row_count,
           COUNT(*) FILTER (WHERE {pickup} >= TIMESTAMP '{start}' AND {pickup} < TIMESTAMP '{end}') AS in_month,
           COUNT(*) FILTER (WHERE {pickup} < TIMESTAMP '{start}') AS before_month,
           COUNT(*) FILTER (WHERE {pickup} >= TIMESTAMP '{end}') AS after_month,
           COUNT(*) FILTER (WHERE {pickup} IS NULL) AS null_pickup
    FROM {dataset}"""


OUT_OF_PERIOD_TRIPS_SQL = "\nUNION ALL".join(
    [
        _period_sql("yellow_2024_01", "tpep_pickup_datetime", "2024-01-01", "2024-02-01"),
        _period_sql("yellow_2024_02", "tpep_pickup_datetime", "2024-02-01", "2024-03-01"),
        _period_sql("fhvhv_2024_01", "pickup_datetime", "2024-01-01", "2024-02-01"),
        _period_sql("fhvhv_2024_02", "pickup_datetime", "2024-02-01", "2024-03-01"),
    ]
)

LICENCE_CODE_AUDIT_SQL = """
SELECT hvfhs_license_num,
       CASE hvfhs_license_num WHEN 'HV0002' THEN 'juno' WHEN 'HV0003' THEN 'uber'
            WHEN 'HV0004' THEN 'via' WHEN 'HV0005' THEN 'lyft' ELSE 'other' END AS provider,
       COUNT(*) AS row_count
FROM (SELECT hvfhs_license_num FROM fhvhv_2024_01 UNION ALL SELECT hvfhs_license_num FROM fhvhv_2024_02)
GROUP BY hvfhs_license_num
"""

SCAN_RAW_YELLOW_SQL = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, CAST(passenger_count AS DOUBLE) AS passenger_count,
       trip_distance, PULocationID, DOLocationID, fare_amount, tip_amount
FROM yellow_2024_01
UNION ALL
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, CAST(passenger_count AS DOUBLE),
       trip_distance, PULocationID, DOLocationID, fare_amount, tip_amount
FROM yellow_2024_02
"""

# Columns each feed's cleaning needs, as (feed, column) pairs, and the Spark
# names of the DuckDB types the raw files use.
RAW_SCHEMA_CHECK_SQL = """
WITH required(feed, column_name) AS (VALUES
    ('yellow', 'tpep_pickup_datetime'), ('yellow', 'tpep_dropoff_datetime'), ('yellow', 'PULocationID'),
    ('yellow', 'DOLocationID'), ('yellow', 'trip_distance'), ('yellow', 'fare_amount'),
    ('yellow', 'passenger_count'), ('yellow', 'tip_amount'),
    ('fhvhv', 'hvfhs_license_num'), ('fhvhv', 'pickup_datetime'), ('fhvhv', 'dropoff_datetime'),
    ('fhvhv', 'PULocationID'), ('fhvhv', 'DOLocationID'), ('fhvhv', 'trip_miles'),
    ('fhvhv', 'base_passenger_fare'), ('fhvhv', 'tips')
),
readable AS (
    SELECT d.name, d.feed FROM datasets d
    WHERE d.name IN (SELECT table_name FROM information_schema.tables)
)
SELECT r.name AS dataset, q.column_name, c.column_name IS NOT NULL AS present,
       CASE c.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int'
            WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(c.data_type) END AS data_type
FROM readable r
JOIN required q ON q.feed = r.feed
LEFT JOIN information_schema.columns c ON c.table_name = r.name AND c.column_name = q.column_name
"""
