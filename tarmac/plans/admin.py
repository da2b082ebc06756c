"""Admin screen jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import admin as A
from tarmac.operators import views as V
from tarmac.sources.tables import read_table


def _booking_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.booking_details(*[read_table(spark, data_dir, n) for n in
                               ("bookings", "customers", "staff")])


def _flight_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.flight_details(*[read_table(spark, data_dir, n) for n in
                              ("flights", "airlines", "airports", "aircraft")])


def admin_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.admin_dashboard(_booking_view(spark, data_dir), _flight_view(spark, data_dir),
                             read_table(spark, data_dir, "payments"))


def list_bookings(spark: SparkSession, data_dir: str, status: str | None = "pending",
                  start: str | None = "2026-06-01", end: str | None = "2026-06-30",
                  customer_id: int | None = None, q: str | None = None, page_no: int = 2,
                  limit: int = 50, after: A.Key | None = None) -> DataFrame:
    """Default: pending bookings of June 2026, page 2 of 50. `after` continues from a row's time and id."""
    return A.list_bookings(_booking_view(spark, data_dir), status, start, end, customer_id, q,
                           page_no, limit, after)


def hub_code(spark: SparkSession, data_dir: str, airport_id: int = 1) -> str | None:
    row = (read_table(spark, data_dir, "airports").where(F.col("airport_id") == airport_id)
           .select("iata_code").first())
    return row.iata_code if row else None


def list_flights(spark: SparkSession, data_dir: str, origin: str | None = None,
                 dest: str | None = None, status: str | None = "scheduled",
                 date: str | None = None, page_no: int = 3, limit: int = 100,
                 after: A.Key | None = None) -> DataFrame:
    """Default: scheduled flights leaving the hub (airport 1), page 3 of 100. `after` as in list_bookings."""
    if origin is None and date is None:
        origin = hub_code(spark, data_dir)
    return A.list_flights(_flight_view(spark, data_dir), origin, dest, status, date, page_no, limit, after)
