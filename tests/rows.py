"""Hand-built raw trips for unit tests.

Every trip starts from one valid trip (made up for the tests): Sunday
2024-01-07 08:00:00 to 08:30:00, zones 1 to 2, 5 miles, fare 20, tip 2, one
passenger or licence HV0003.  Tests change only the fields they examine.
"""

from __future__ import annotations

import datetime as dt

from tripmart.schema import FHVHV_RAW_SCHEMA, YELLOW_RAW_SCHEMA

START = dt.datetime(2024, 1, 7, 8, 0, 0)
END = dt.datetime(2024, 1, 7, 8, 30, 0)


def yellow(**changes) -> dict:
    row = {
        "tpep_pickup_datetime": START,
        "tpep_dropoff_datetime": END,
        "PULocationID": 1,
        "DOLocationID": 2,
        "trip_distance": 5.0,
        "fare_amount": 20.0,
        "passenger_count": 1.0,
        "tip_amount": 2.0,
    }
    row.update(changes)
    return row


def fhvhv(**changes) -> dict:
    row = {
        "hvfhs_license_num": "HV0003",
        "pickup_datetime": START,
        "dropoff_datetime": END,
        "PULocationID": 1,
        "DOLocationID": 2,
        "trip_miles": 5.0,
        "base_passenger_fare": 20.0,
        "tips": 2.0,
    }
    row.update(changes)
    return row


def frame(spark, rows: list[dict], schema):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema)


def yellow_frame(spark, rows):
    return frame(spark, rows, YELLOW_RAW_SCHEMA)


def fhvhv_frame(spark, rows):
    return frame(spark, rows, FHVHV_RAW_SCHEMA)


def seconds(s: float) -> dt.datetime:
    return START + dt.timedelta(seconds=s)
