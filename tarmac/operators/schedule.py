"""Timetable work: first flight per number, schedule templates and their expansion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators import merge


def first_flight_by_number(flights: DataFrame) -> DataFrame:
    """The earliest flight (ties: lowest id) and the row count of every flight number."""
    g = flights.groupBy("flight_number").agg(
        F.min(F.struct("departure_time", "flight_id")).alias("m"),
        F.count(F.lit(1)).alias("flights"))
    return g.select("flight_number", F.col("m.flight_id").alias("flight_id"),
                    F.col("m.departure_time").alias("departure_time"), "flights")


def templates(flights: DataFrame) -> DataFrame:
    """One schedule line per flight number, from its earliest flight."""
    first = first_flight_by_number(flights).select("flight_id")
    f = flights.join(first, "flight_id", "left_semi")
    midnight = F.date_trunc("day", "departure_time")
    offset = F.floor((F.unix_micros("departure_time") - F.unix_micros(midnight)) / 60_000_000)
    return f.select("flight_number", "airline_id", "origin_airport_id", "destination_airport_id",
                    offset.cast("int").alias("dep_offset_min"), "duration_minutes",
                    "economy_price", "business_price", F.col("available_seats").alias("seats"))


def expand_schedule(tmpl: DataFrame, start: str, end: str) -> DataFrame:
    """One scheduled flight per template and day, both ends of the range inclusive."""
    days = F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    x = tmpl.select("*", F.explode(days).alias("d"))
    dep = F.col("d").cast("timestamp") + F.make_dt_interval(mins=F.col("dep_offset_min"))
    x = x.withColumn("departure_time", dep)
    arr = F.col("departure_time") + F.make_dt_interval(mins=F.col("duration_minutes"))
    return x.select("flight_number", "airline_id", "origin_airport_id", "destination_airport_id",
                    "departure_time", arr.alias("arrival_time"), "duration_minutes",
                    "economy_price", "business_price", F.col("seats").alias("available_seats"),
                    F.lit("scheduled").alias("status"))


def seed_flight_schedule(flights: DataFrame, start: str, end: str) -> DataFrame:
    """Expanded flights not yet present by (flight_number, departure_time), with new ids.

    Loading the output and running again adds nothing: every added key is then
    present.
    """
    cand = expand_schedule(templates(flights), start, end)
    added = merge.insert_missing(flights, cand, ["flight_number", "departure_time"],
                                 ["airline_id"])
    base = merge.current_max(flights, "flight_id")
    added = merge.assign_ids(added, ["departure_time", "flight_number"], base, "flight_id")
    return added.select("flight_id", "flight_number", "airline_id", "origin_airport_id",
                        "destination_airport_id", "departure_time", "arrival_time",
                        "duration_minutes", "economy_price", "available_seats", "status")


# Reference SQL (DuckDB) for first_flight_by_number.
FIRST_FLIGHT_BY_NUMBER_SQL = """
SELECT flight_number, flight_id, departure_time AT TIME ZONE 'UTC' AS departure_time, flights
FROM (
  SELECT flight_number, flight_id, departure_time,
         COUNT(*) OVER (PARTITION BY flight_number) AS flights,
         ROW_NUMBER() OVER (PARTITION BY flight_number ORDER BY departure_time, flight_id) AS r
  FROM flights) WHERE r = 1
"""
