"""Local calendar time of houses, whatever the time zone of the session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattsight.functions.parsing import TICKS_PER_SECOND

SECONDS_PER_HOUR = 3600


def house_zones(houses: DataFrame) -> DataFrame:
    """Time zone of every house; of several register rows that with the least id counts."""
    return houses.groupBy(F.col("house_code").alias("house")).agg(F.min_by("tz", "house_id").alias("tz"))


def local_hour(ticks, tz) -> tuple[Column, Column]:
    """(date, hour 0..23) on the clock of zone ``tz`` (null: UTC) at a time in 100-ns ticks.

    ``from_utc_timestamp`` gives the instant at which a UTC clock shows the local
    time, so whole hours of its epoch seconds are hours of the local clock.
    """
    ticks = F.col(ticks) if isinstance(ticks, str) else ticks
    tz = F.col(tz) if isinstance(tz, str) else tz
    second = F.lit(TICKS_PER_SECOND).cast("bigint")
    utc = F.timestamp_seconds(((ticks - F.pmod(ticks, second)) / second).cast("bigint"))
    shown = F.unix_seconds(F.from_utc_timestamp(utc, F.coalesce(tz, F.lit("UTC"))))
    hours = F.floor(shown / F.lit(SECONDS_PER_HOUR)).cast("bigint")
    day = F.floor(hours / F.lit(24)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), day), F.pmod(hours, F.lit(24)).cast("int")
