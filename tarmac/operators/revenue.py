"""Revenue reports: totals, months, carrier revenue prorated over tickets, dashboard.

Only successful payments count, in any currency (amounts are not converted).
A booking's paid sum is split over its tickets in proportion to price, so a
join of payments to tickets never counts money twice. Money stays exact: the
carrier sums are computed in integer cents with an exact remainder, and only
the final figure is rounded half up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.time import utc
from tarmac.functions import money
from tarmac.operators.common import small

REVENUE = "decimal(18,2)"

# Units of the exact fractional remainder carried per share: 10^-15 cent.
_FRAC = 10 ** 15


def period_bounds(period: str | None = None, start: str | None = None,
                  end: str | None = None) -> tuple[dt.datetime | None, dt.datetime | None]:
    """Half-open [lo, hi) UTC range for a YYYY-MM period or inclusive start/end days.

    A period overrides the dates. The end day is inclusive, so hi is the next
    midnight.
    """
    if period:
        y, m = (int(x) for x in period.split("-"))
        lo = dt.datetime(y, m, 1)
        hi = dt.datetime(y + (m == 12), m % 12 + 1, 1)
        return lo, hi
    lo = dt.datetime.fromisoformat(start) if start else None
    hi = dt.datetime.fromisoformat(end) + dt.timedelta(days=1) if end else None
    return lo, hi


def period_label(period: str | None = None, start: str | None = None,
                 end: str | None = None) -> str:
    """The report's label: the period, else start..end, else start..now, else all."""
    if period:
        return period
    if start:
        return f"{start}..{end or 'now'}"
    return "all"


def counted_payments(payments: DataFrame, period: str | None = None, start: str | None = None,
                     end: str | None = None) -> DataFrame:
    """Successful payments in the window, as a plain timestamp range the scan can push down."""
    lo, hi = period_bounds(period, start, end)
    cond = F.col("status") == "success"
    if lo is not None:
        cond = cond & (F.col("paid_at") >= utc(lo))
    if hi is not None:
        cond = cond & (F.col("paid_at") < utc(hi))
    return payments.where(cond)


def revenue_total(payments: DataFrame, period: str | None = None, start: str | None = None,
                  end: str | None = None) -> DataFrame:
    """One row: label, revenue (0 when nothing matches) and number of payments."""
    p = counted_payments(payments, period, start, end)
    return p.agg(
        F.lit(period_label(period, start, end)).alias("label"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(REVENUE).alias("revenue"),
        F.count(F.lit(1)).alias("payments"))


def revenue_by_month(payments: DataFrame, period: str | None = None, start: str | None = None,
                     end: str | None = None, months: int = 12) -> DataFrame:
    """Revenue and payment count per UTC month, the latest months that have payments."""
    p = counted_payments(payments, period, start, end)
    per_month = (p.groupBy(F.date_format("paid_at", "yyyy-MM").alias("month"))
                 .agg(F.sum("amount").cast(REVENUE).alias("revenue"),
                      F.count(F.lit(1)).alias("payments")))
    return per_month.orderBy(F.col("month").desc()).limit(months)


def booking_paid(payments: DataFrame) -> DataFrame:
    """Paid sum per booking over already-filtered payments (map-side partial sums)."""
    return payments.groupBy("booking_id").agg(F.sum("amount").alias("paid"))


def priced_tickets(tickets: DataFrame, flights: DataFrame) -> DataFrame:
    """Tickets of any status whose flight exists, with the flight's carrier."""
    f = flights.select("flight_id", "airline_id")
    return tickets.select("ticket_id", "booking_id", "flight_id", "price").join(f, "flight_id")


def prorate_payments(payments: DataFrame, tickets: DataFrame, flights: DataFrame) -> DataFrame:
    """Each ticket's share of its booking's successful payments, by price.

    share = paid * price / (sum of the booking's ticket prices), exact and then
    rounded half up to millionths; halves away from zero; a zero price sum gives shares of 0. Price
    sums come from a grouped aggregate joined back on booking_id rather than a
    window, so a booking with very many tickets is split by AQE's skew join
    instead of landing whole in one task.
    """
    paid = booking_paid(counted_payments(payments))
    t = priced_tickets(tickets, flights).join(paid, "booking_id")
    totals = t.groupBy("booking_id").agg(F.sum("price").alias("price_sum"))
    t = t.join(totals, "booking_id")
    s = money.cents("price_sum")
    num = money.cents("paid") * money.cents("price") * 10_000
    share_units = F.when(s != 0, money.div_half_up(num, s)).otherwise(F.lit(0))
    return t.select(
        "ticket_id", "booking_id", "flight_id", "price",
        F.col("paid").cast(REVENUE).alias("paid"),
        money.from_units(share_units, 6, 24).alias("share"))


def _carrier_shares(payments: DataFrame, tickets: DataFrame, flights: DataFrame,
                    by: list[str]) -> DataFrame:
    """Exact prorated revenue per carrier (and extra keys such as month).

    Tickets are first summed per booking and carrier, so each booking adds one
    exact rational paid * P / S per carrier, kept as an integer quotient q and
    a remainder in 10^-15 cent units. Sums of integers are exact; the rounding
    to cents happens once per carrier.
    """
    keys = ["booking_id"] + by
    t = priced_tickets(tickets, flights)
    per_carrier = t.groupBy("booking_id", "airline_id").agg(F.sum("price").alias("carrier_price"))
    # A booking's price total is the sum of its per-carrier sums: no second ticket scan.
    totals = per_carrier.groupBy("booking_id").agg(F.sum("carrier_price").alias("price_sum"))
    paid = payments.groupBy(*keys).agg(F.sum("amount").alias("paid"))
    j = (paid.join(totals, "booking_id").join(per_carrier, "booking_id"))
    sign = F.when(F.col("price_sum") < 0, -1).otherwise(1)  # a negative price sum splits like any other
    s = money.cents("price_sum") * sign
    num = money.cents("paid") * money.cents("carrier_price") * sign
    q = F.when(s > 0, money.floor_div(num, s)).otherwise(F.lit(0).cast(money.WIDE))
    rem = F.when(s > 0, num - q * s).otherwise(F.lit(0).cast(money.WIDE))
    scaled = rem * _FRAC
    frac = F.when(s > 0, money.floor_div(scaled, s)).otherwise(F.lit(0).cast(money.WIDE))
    inexact = F.when((s > 0) & (scaled % s != 0), 1).otherwise(0)
    j = j.select(*by, "airline_id", "booking_id", q.alias("q"), frac.alias("frac"),
                 inexact.alias("inexact"))
    agg = j.groupBy(*by, "airline_id").agg(
        F.sum("q").alias("q"), F.sum("frac").alias("frac"), F.sum("inexact").alias("inexact"),
        F.count(F.lit(1)).alias("bookings"))
    # An exact half cent rounds up; a value a few 10^-15 cent under it is treated
    # as the half it almost certainly is.
    rounded = money.wide("q") + money.floor_div(
        money.wide("frac") + money.wide("inexact") + _FRAC // 2, F.lit(_FRAC))
    return agg.select(*by, "airline_id", money.from_cents(rounded).alias("revenue"), "bookings")


def revenue_by_airline(payments: DataFrame, tickets: DataFrame, flights: DataFrame,
                       airlines: DataFrame, period: str | None = None, start: str | None = None,
                       end: str | None = None, k: int = 10) -> DataFrame:
    """Top carriers by prorated revenue, with distinct paying bookings per carrier."""
    p = counted_payments(payments, period, start, end)
    shares = _carrier_shares(p, tickets, flights, [])
    a = small(airlines.select("airline_id", "iata_code", F.col("name").alias("airline_name")))
    ranked = shares.join(a, "airline_id")
    w = Window.orderBy(F.col("revenue").desc(), F.col("iata_code"))
    top = ranked.orderBy(F.col("revenue").desc(), F.col("iata_code")).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "iata_code",
                      "airline_name", "revenue", "bookings")


def carrier_revenue_by_month(payments: DataFrame, tickets: DataFrame, flights: DataFrame,
                             airlines: DataFrame) -> DataFrame:
    """Prorated revenue for every month and carrier; each month splits only its own payments."""
    p = counted_payments(payments).withColumn("month", F.date_format("paid_at", "yyyy-MM"))
    shares = _carrier_shares(p, tickets, flights, ["month"])
    a = small(airlines.select("airline_id", "iata_code"))
    return shares.join(a, "airline_id").select("month", "iata_code", "revenue", "bookings")


def revenue_report(payments: DataFrame, tickets: DataFrame, flights: DataFrame,
                   airlines: DataFrame, period: str | None = None, start: str | None = None,
                   end: str | None = None) -> DataFrame:
    """The three report sections (total, month, airline) as one long table."""
    total = revenue_total(payments, period, start, end).select(
        F.lit("total").alias("section"), "label", "revenue", "payments",
        F.lit(None).cast("long").alias("bookings"))
    months = revenue_by_month(payments, period, start, end).select(
        F.lit("month").alias("section"), F.col("month").alias("label"), "revenue", "payments",
        F.lit(None).cast("long").alias("bookings"))
    carriers = revenue_by_airline(payments, tickets, flights, airlines, period, start, end).select(
        F.lit("airline").alias("section"), F.col("iata_code").alias("label"), "revenue",
        F.lit(None).cast("long").alias("payments"), "bookings")
    return total.unionByName(months).unionByName(carriers)


# Reference SQL (DuckDB, tables registered as views under their names) for the
# all-time forms of the revenue queries.
REVENUE_TOTAL_SQL = """
SELECT 'all' AS label, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS revenue,
       COUNT(*) AS payments
FROM payments WHERE status = 'success'
"""

REVENUE_BY_MONTH_SQL = """
SELECT strftime(paid_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS revenue, COUNT(*) AS payments
FROM payments WHERE status = 'success'
GROUP BY 1 ORDER BY 1 DESC LIMIT 12
"""

# Exact prorating in integer cents: per booking and carrier one quotient and a
# remainder, summed, then rounded half up once.
REVENUE_BY_AIRLINE_SQL = """
WITH paid AS (
  SELECT booking_id, CAST(SUM(amount) * 100 AS HUGEINT) AS paid_c
  FROM payments WHERE status = 'success' GROUP BY booking_id),
t AS (
  SELECT t.booking_id, f.airline_id, CAST(t.price * 100 AS HUGEINT) AS price_c
  FROM tickets t JOIN flights f USING (flight_id)),
tot AS (SELECT booking_id, SUM(price_c) AS s FROM t GROUP BY booking_id),
per AS (SELECT booking_id, airline_id, SUM(price_c) AS p FROM t GROUP BY booking_id, airline_id),
sh AS (
  SELECT per.airline_id, per.booking_id, paid.paid_c * per.p AS num, tot.s
  FROM per JOIN tot USING (booking_id) JOIN paid USING (booking_id)),
agg AS (
  SELECT airline_id, COUNT(*) AS bookings,
         SUM(CASE WHEN s > 0 THEN num // s ELSE 0 END) AS q,
         SUM(CASE WHEN s > 0 THEN ((num % s) * CAST(1000000000000000 AS HUGEINT)) // s ELSE 0 END) AS fr,
         SUM(CASE WHEN s > 0 AND ((num % s) * CAST(1000000000000000 AS HUGEINT)) % s <> 0 THEN 1 ELSE 0 END) AS inexact
  FROM sh GROUP BY airline_id),
ranked AS (
  SELECT a.iata_code, a.name AS airline_name,
         CAST((q + (fr + inexact + 500000000000000) // 1000000000000000) AS DECIMAL(30,0))
           * CAST(0.01 AS DECIMAL(3,2)) AS revenue,
         bookings
  FROM agg JOIN airlines a USING (airline_id))
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, iata_code) AS INTEGER) AS rank, iata_code,
       airline_name, CAST(revenue AS DECIMAL(18,2)) AS revenue, bookings
FROM ranked ORDER BY revenue DESC, iata_code LIMIT 10
"""

PRORATE_PAYMENTS_SQL = """
WITH paid AS (
  SELECT booking_id, SUM(amount) AS paid FROM payments WHERE status = 'success' GROUP BY booking_id),
t AS (SELECT t.ticket_id, t.booking_id, t.flight_id, t.price FROM tickets t JOIN flights f USING (flight_id)),
tot AS (SELECT booking_id, SUM(price) AS s FROM t GROUP BY booking_id)
SELECT t.ticket_id, t.booking_id, t.flight_id, t.price, CAST(paid.paid AS DECIMAL(18,2)) AS paid,
       CAST(CASE WHEN tot.s <> 0 THEN SIGN(t.price) * SIGN(tot.s) *
         ((CAST(paid.paid * 100 AS HUGEINT) * CAST(ABS(t.price) * 100 AS HUGEINT) * 20000
          + CAST(ABS(tot.s) * 100 AS HUGEINT)) // (2 * CAST(ABS(tot.s) * 100 AS HUGEINT)))
       ELSE 0 END AS DECIMAL(30,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS share
FROM t JOIN tot USING (booking_id) JOIN paid USING (booking_id)
"""

CARRIER_REVENUE_BY_MONTH_SQL = """
WITH paid AS (
  SELECT booking_id, strftime(paid_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
         CAST(SUM(amount) * 100 AS HUGEINT) AS paid_c
  FROM payments WHERE status = 'success' GROUP BY 1, 2),
t AS (
  SELECT t.booking_id, f.airline_id, CAST(t.price * 100 AS HUGEINT) AS price_c
  FROM tickets t JOIN flights f USING (flight_id)),
tot AS (SELECT booking_id, SUM(price_c) AS s FROM t GROUP BY booking_id),
per AS (SELECT booking_id, airline_id, SUM(price_c) AS p FROM t GROUP BY booking_id, airline_id),
sh AS (
  SELECT paid.month, per.airline_id, paid.paid_c * per.p AS num, tot.s
  FROM per JOIN tot USING (booking_id) JOIN paid USING (booking_id)),
agg AS (
  SELECT month, airline_id, COUNT(*) AS bookings,
         SUM(CASE WHEN s > 0 THEN num // s ELSE 0 END) AS q,
         SUM(CASE WHEN s > 0 THEN ((num % s) * CAST(1000000000000000 AS HUGEINT)) // s ELSE 0 END) AS fr,
         SUM(CASE WHEN s > 0 AND ((num % s) * CAST(1000000000000000 AS HUGEINT)) % s <> 0 THEN 1 ELSE 0 END) AS inexact
  FROM sh GROUP BY month, airline_id)
SELECT month, a.iata_code,
       CAST(CAST((q + (fr + inexact + 500000000000000) // 1000000000000000) AS DECIMAL(30,0))
            * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS revenue, bookings
FROM agg JOIN airlines a USING (airline_id)
"""
