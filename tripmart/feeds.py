"""Descriptions of the two trip feeds.

Cleaning is written once; each feed is described as data: which raw column
plays which role, how the provider is derived, how tips are treated and
whether the passenger rule applies.  Adding a feed means adding a ``Feed``.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Optional

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions import provider_from_licence, tip_or_zero
from tripmart.schema import FHVHV_RAW_SCHEMA, YELLOW_RAW_SCHEMA


@dataclass(frozen=True)
class Feed:
    name: str
    raw_schema: T.StructType
    pickup: str
    dropoff: str
    pickup_zone: str
    dropoff_zone: str
    distance: str
    fare: str
    provider: Callable[[], Column]
    tip: Callable[[], Column]
    passengers: Optional[str]

    @property
    def raw_columns(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.raw_schema.fields)


YELLOW = Feed(
    name="yellow",
    raw_schema=YELLOW_RAW_SCHEMA,
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    pickup_zone="PULocationID",
    dropoff_zone="DOLocationID",
    distance="trip_distance",
    fare="fare_amount",
    provider=lambda: F.lit("yellow"),
    # A missing yellow tip stays missing, so means skip it.
    tip=lambda: F.col("tip_amount"),
    passengers="passenger_count",
)

FHVHV = Feed(
    name="fhvhv",
    raw_schema=FHVHV_RAW_SCHEMA,
    pickup="pickup_datetime",
    dropoff="dropoff_datetime",
    pickup_zone="PULocationID",
    dropoff_zone="DOLocationID",
    distance="trip_miles",
    fare="base_passenger_fare",
    provider=lambda: provider_from_licence("hvfhs_license_num"),
    # A missing ride-hail tip counts as no tip.
    tip=lambda: tip_or_zero("tips"),
    passengers=None,
)

FEEDS = {YELLOW.name: YELLOW, FHVHV.name: FHVHV}


def feed_named(name: str) -> Feed:
    try:
        return FEEDS[name]
    except KeyError:
        raise ValueError(f"unknown feed {name!r}; known feeds: {sorted(FEEDS)}") from None


def feed_of_dataset(dataset: str) -> Feed:
    """Feed of a dataset named ``<feed>_<year>_<month>``."""
    return feed_named(dataset.split("_", 1)[0])
