"""Report and view jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import revenue, views
from tarmac.sources.requests import request_log
from tarmac.sources.tables import read_table
from tarmac.functions import json as J
from pyspark.sql import functions as F


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def revenue_total(spark: SparkSession, data_dir: str, period: str | None = None,
                  start: str | None = None, end: str | None = None) -> DataFrame:
    """Total of successful payments in a period, with the report's label."""
    (payments,) = _t(spark, data_dir, "payments")
    return revenue.revenue_total(payments, period, start, end)


def revenue_by_month(spark: SparkSession, data_dir: str, period: str | None = None,
                     start: str | None = None, end: str | None = None) -> DataFrame:
    """Revenue per month, the latest twelve months that have payments."""
    (payments,) = _t(spark, data_dir, "payments")
    return revenue.revenue_by_month(payments, period, start, end)


def prorate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticket's share of its booking's successful payments."""
    payments, tickets, flights = _t(spark, data_dir, "payments", "tickets", "flights")
    return revenue.prorate_payments(payments, tickets, flights)


def revenue_by_airline(spark: SparkSession, data_dir: str, period: str | None = None,
                       start: str | None = None, end: str | None = None) -> DataFrame:
    """Top ten carriers by prorated revenue."""
    p, t, f, a = _t(spark, data_dir, "payments", "tickets", "flights", "airlines")
    return revenue.revenue_by_airline(p, t, f, a, period, start, end)


def carrier_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorated revenue for every month and carrier."""
    p, t, f, a = _t(spark, data_dir, "payments", "tickets", "flights", "airlines")
    return revenue.carrier_revenue_by_month(p, t, f, a)


def revenue_report(spark: SparkSession, data_dir: str, period: str | None = None,
                   start: str | None = None, end: str | None = None) -> DataFrame:
    """Total, latest twelve months and top ten carriers, as one table of sections."""
    p, t, f, a = _t(spark, data_dir, "payments", "tickets", "flights", "airlines")
    return revenue.revenue_report(p, t, f, a, period, start, end)


def active_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    (airlines,) = _t(spark, data_dir, "airlines")
    return views.active_airlines(airlines)


def flight_details(spark: SparkSession, data_dir: str) -> DataFrame:
    f, a, ap, ac = _t(spark, data_dir, "flights", "airlines", "airports", "aircraft")
    return views.flight_details(f, a, ap, ac)


def booking_details(spark: SparkSession, data_dir: str) -> DataFrame:
    b, c, s = _t(spark, data_dir, "bookings", "customers", "staff")
    return views.booking_details(b, c, s)


def ticket_itinerary(spark: SparkSession, data_dir: str) -> DataFrame:
    t, f, ap, a = _t(spark, data_dir, "tickets", "flights", "airports", "airlines")
    return views.ticket_itinerary(t, f, ap, a)


def flight_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents for every flight id named by logged booking requests."""
    req = request_log(spark, data_dir, ["booking_create"])
    v = J.parse("body")
    ids = req.select(F.explode(F.array(J.whole_number(v, "$.outbound_flight_id"),
                                       J.whole_number(v, "$.return_flight_id"))).alias("flight_id"))
    ids = ids.where(F.col("flight_id") > 0)
    f, a, ap, ac = _t(spark, data_dir, "flights", "airlines", "airports", "aircraft")
    return views.flight_documents(ids, f, a, ap, ac)
