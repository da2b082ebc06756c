"""Admin screens: dashboard figures and paged booking and flight lists."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.time import utc
from tarmac.functions.text import ilike_contains, trim_all


def admin_dashboard(booking_view: DataFrame, flight_view: DataFrame, payments: DataFrame
                    ) -> DataFrame:
    """One row: bookings, flights, revenue, payments and pending among the five newest.

    Each figure is a one-row aggregate; the rows are stacked and folded by a
    final one-row aggregate instead of being joined.
    """
    null_long, null_money = F.lit(None).cast("long"), F.lit(None).cast("decimal(18,2)")
    b = booking_view.agg(F.count(F.lit(1)).alias("bookings")).select(
        "bookings", null_long.alias("flights"), null_money.alias("revenue"),
        null_long.alias("payments"), null_long.alias("pending_latest5"))
    f = flight_view.agg(F.count(F.lit(1)).alias("flights")).select(
        null_long.alias("bookings"), "flights", null_money.alias("revenue"),
        null_long.alias("payments"), null_long.alias("pending_latest5"))
    p = payments.where(F.col("status") == "success").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        F.count(F.lit(1)).alias("payments")).select(
        null_long.alias("bookings"), null_long.alias("flights"), "revenue", "payments",
        null_long.alias("pending_latest5"))
    newest = (booking_view.orderBy(F.col("booking_date").desc(), F.col("booking_id").desc())
              .limit(5))
    n = newest.agg(F.count_if(F.col("booking_status") == "pending").alias("pending_latest5")).select(
        null_long.alias("bookings"), null_long.alias("flights"), null_money.alias("revenue"),
        null_long.alias("payments"), "pending_latest5")
    stacked = b.unionByName(f).unionByName(p).unionByName(n)
    return stacked.agg(F.max("bookings").alias("bookings"), F.max("flights").alias("flights"),
                       F.max("revenue").alias("revenue"), F.max("payments").alias("payments"),
                       F.max("pending_latest5").cast("int").alias("pending_latest5"))


Key = tuple[dt.datetime | None, int]


def _beyond(time: str, row_id: str, newest_first: bool, last: Key) -> Column:
    """Rows that follow the one with key `last`; rows without a time are the oldest."""
    at, number = F.lit(last[0]).cast("timestamp"), F.lit(last[1])
    t, i = F.col(time), F.col(row_id)
    tied = t.eqNullSafe(at) & ((i < number) if newest_first else (i > number))
    if last[0] is None:
        return tied if newest_first else tied | t.isNotNull()
    return tied | ((t < at) | t.isNull() if newest_first else t > at)


def page(matching: DataFrame, time: str, row_id: str, newest_first: bool, page_no: int, limit: int,
         cols: list[str], after: Key | None = None) -> DataFrame:
    """One page of rows by time and id, numbered from 1, with the total and page count.

    A page given by number is a distributed top-(page x limit) with an offset,
    so deep pages cost more. With `after`, the time and id of the last row seen
    as collected from it, the page holds the rows that follow and costs as much
    as the first one; the page number is not used. The total is one number
    counted separately.
    """
    order = [F.col(c).desc() if newest_first else F.col(c).asc() for c in (time, row_id)]
    limit = max(1, min(int(limit), 100))
    page_no = max(1, int(page_no))
    total = matching.count()
    if after is None:
        rows = matching.orderBy(*order).offset((page_no - 1) * limit).limit(limit)
    else:
        rows = matching.where(_beyond(time, row_id, newest_first, after)).orderBy(*order).limit(limit)
    w = Window.orderBy(*order)
    return rows.select(*cols, F.row_number().over(w).cast("int").alias("position")).select(
        cols[0], "position", *cols[1:], F.lit(total).cast("long").alias("total"),
        F.lit(math.ceil(total / limit)).cast("long").alias("pages"))


def list_bookings(booking_view: DataFrame, status: str | None = None, start: str | None = None,
                  end: str | None = None, customer_id: int | None = None, q: str | None = None,
                  page_no: int = 1, limit: int = 20, after: Key | None = None) -> DataFrame:
    """Admin booking list: optional filters joined by AND, newest first, one page (see page)."""
    cond = F.lit(True)
    if status:
        cond = cond & (F.col("booking_status") == status)
    if start:
        cond = cond & (F.col("booking_date") >= utc(dt.datetime.fromisoformat(start)))
    if end:
        cond = cond & (F.col("booking_date") < utc(dt.datetime.fromisoformat(end)
                                                      + dt.timedelta(days=1)))
    if customer_id is not None:
        cond = cond & (F.col("customer_id") == customer_id)
    if q:
        t = F.lit(q.strip())
        cond = cond & F.coalesce(ilike_contains("booking_code", t) | ilike_contains("customer_name", t)
                                 | ilike_contains("customer_phone", t), F.lit(False))
    m = booking_view.where(cond)
    return page(m, "booking_date", "booking_id", True, page_no, limit,
                ["booking_id", "booking_code", "booking_date"], after)


def list_flights(flight_view: DataFrame, origin: str | None = None, dest: str | None = None,
                 status: str | None = None, date: str | None = None, page_no: int = 1,
                 limit: int = 20, after: Key | None = None) -> DataFrame:
    """Admin flight list: optional route, status and UTC-day filters, by departure, one page (see page)."""
    cond = F.lit(True)
    if origin:
        cond = cond & (F.col("origin_code") == origin.strip().upper())
    if dest:
        cond = cond & (F.col("dest_code") == dest.strip().upper())
    if status:
        cond = cond & (F.col("status") == status)
    if date:
        d = dt.datetime.fromisoformat(date)
        cond = cond & (F.col("departure_time") >= utc(d)) & (
            F.col("departure_time") < utc(d + dt.timedelta(days=1)))
    m = flight_view.where(cond)
    return page(m, "departure_time", "flight_id", False, page_no, limit,
                ["flight_id", "flight_number", "departure_time"], after)


# Reference SQL (DuckDB) for admin_dashboard.
ADMIN_DASHBOARD_SQL = """
WITH bv AS (SELECT b.* FROM bookings b JOIN customers c USING (customer_id)),
fv AS (SELECT f.flight_id FROM flights f JOIN airlines a USING (airline_id)
       JOIN airports o ON o.airport_id = f.origin_airport_id
       JOIN airports d ON d.airport_id = f.destination_airport_id),
latest AS (SELECT status FROM bv ORDER BY booking_date DESC, booking_id DESC LIMIT 5)
SELECT (SELECT COUNT(*) FROM bv) AS bookings, (SELECT COUNT(*) FROM fv) AS flights,
       (SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) FROM payments WHERE status = 'success') AS revenue,
       (SELECT COUNT(*) FROM payments WHERE status = 'success') AS payments,
       (SELECT CAST(COUNT(*) FILTER (WHERE status = 'pending') AS INTEGER) FROM latest) AS pending_latest5
"""
