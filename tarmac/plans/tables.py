"""Timetable, document and merge jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import documents as Doc
from tarmac.operators import schedule as Sch
from tarmac.operators.common import settled
from tarmac.plans.changes import write_versions
from tarmac.sources.requests import request_log
from tarmac.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def first_flight_by_number(spark: SparkSession, data_dir: str) -> DataFrame:
    (f,) = _t(spark, data_dir, "flights")
    return Sch.first_flight_by_number(f)


def expand_schedule(spark: SparkSession, data_dir: str, start: str = "2026-05-20",
                    end: str = "2026-09-30") -> DataFrame:
    """Schedule lines from the stored flights, expanded over a date range."""
    (f,) = _t(spark, data_dir, "flights")
    return Sch.expand_schedule(Sch.templates(f), start, end)


def seed_flight_schedule(spark: SparkSession, data_dir: str, start: str = "2027-06-01",
                         end: str = "2027-09-30", out_dir: str | None = None) -> DataFrame:
    """Flights that the schedule adds to the stored ones; writes the new flights table."""
    (f,) = _t(spark, data_dir, "flights")
    added = settled(Sch.seed_flight_schedule(f, start, end), "scheduled-flights")
    now = F.current_timestamp()
    rows = added.withColumns({"created_at": now, "updated_at": now})
    write_versions(spark, {"flights": f.unionByName(rows, allowMissingColumns=True)}, "seed-flights", out_dir)
    return added


def first_departure_by_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    t, f, b = _t(spark, data_dir, "tickets", "flights", "bookings")
    return Doc.first_departure_by_booking(t, f, b)


def booking_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Doc.booking_documents(*_t(spark, data_dir, "bookings", "customers", "passengers",
                                     "tickets", "flights", "airports", "airlines", "payments"))


def booking_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    req = request_log(spark, data_dir, ["booking_lookup"])
    return Doc.booking_lookup(req, *_t(spark, data_dir, "bookings", "passengers", "tickets",
                                       "flights", "airports", "airlines", "payments"))


def booking_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    req = request_log(spark, data_dir, ["booking_lookup"])
    return Doc.booking_summaries(req, *_t(spark, data_dir, "bookings", "customers", "tickets",
                                          "flights", "airports", "airlines"))
