"""Live seat and payment ledgers from the change feed read as a stream.

Changes of one key may arrive in any order and more than once. Each key's
state holds the commits seen so far (seq and delta): a flight has at most a
few changes per seat, a booking a few per payment, so the state is bounded by
the size of the thing it describes, not by the feed. Every micro-batch adds
its rows to the state and re-folds the key in seq order, so the result never
depends on arrival order, batch boundaries or restarts. Rows that come in a
later batch than a higher seq of their key are counted as late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _commits(rows: DataFrame, key: str, opening: list[str], fields: list[str]) -> DataFrame:
    """Streaming state per key: the `opening` values first seen, and every commit once, in seq order."""
    rows = rows.withColumn("arrived", F.current_timestamp()).dropDuplicates([key, "seq"])
    state = rows.groupBy(key).agg(
        F.min_by(F.struct(*opening), "arrived").alias("opening"),
        F.collect_list(F.struct("seq", "arrived", *fields)).alias("commits"))
    return state.withColumn("commits", F.array_sort("commits"))


def _late() -> Column:
    """How many commits arrived after a higher seq, going back from the last one."""
    start = F.struct(F.lit(None).cast("timestamp").alias("first"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(F.reverse("commits"), start, lambda s, c: F.struct(
        F.least(s["first"], c["arrived"]).alias("first"),
        (s["n"] + F.coalesce((c["arrived"] > s["first"]).cast("long"), F.lit(0))).alias("n")), lambda s: s["n"])


def seat_stream(changes: DataFrame, flights: DataFrame) -> DataFrame:
    """Streaming seats left per flight; one updated row per touched flight per batch."""
    rows = (changes.where(F.col("table_name") == "tickets")
            .join(flights.select("flight_id", F.col("available_seats").cast("long").alias("seats")),
                  "flight_id"))
    take = (F.col("op") == "INSERT") & (F.col("new_status") == "issued")
    give = ((F.col("op") == "UPDATE") & (F.col("old_status") == "issued")
            & F.col("new_status").isin("cancelled", "refunded"))
    rows = rows.select("flight_id", "seq", "seats",
                       F.when(take, -1).when(give, 1).otherwise(0).cast("long").alias("delta"))
    seats = F.aggregate("commits", F.col("opening.seats"), lambda left, c: F.when(
        c["delta"] < 0, F.greatest(F.lit(0).cast("long"), left + c["delta"])).otherwise(left + c["delta"]))
    return _commits(rows, "flight_id", ["seats"], ["delta"]).select(
        "flight_id", seats.cast("int").alias("seats_left"), F.size("commits").cast("long").alias("changes"), _late().alias("late"))


def payment_stream(changes: DataFrame, bookings: DataFrame) -> DataFrame:
    """Streaming paid amount and status per booking; one updated row per touched booking."""
    b = bookings.select("booking_id", (F.col("total_amount") * 100).cast("long").alias("total_cents"),
                        F.col("status").alias("open_status"))
    rows = changes.where(F.col("table_name") == "payments").join(b, "booking_id")
    credit = (((F.col("op") == "INSERT") & (F.col("new_status") == "success"))
              | ((F.col("op") == "UPDATE") & (F.col("old_status") == "pending")
                 & (F.col("new_status") == "success")))
    debit = ((F.col("op") == "UPDATE") & (F.col("old_status") == "success")
             & (F.col("new_status") == "refunded"))
    delta = (F.when(credit, F.coalesce(F.col("new_amount"), F.lit(0)) * 100)
             .when(debit, -F.coalesce(F.col("old_amount"), F.lit(0)) * 100).otherwise(0))
    rows = rows.select("booking_id", "seq", "total_cents", "open_status",
                       delta.cast("long").alias("delta"), F.coalesce(credit, F.lit(False)).alias("credit"))

    def apply(s: Column, c: Column) -> Column:
        paid = F.greatest(F.lit(0).cast("long"), s["paid"] + c["delta"])
        full = c["credit"] & (paid >= F.col("opening.total_cents"))
        return F.struct(paid.alias("paid"), F.when(full, "confirmed").otherwise(s["status"]).alias("status"))

    start = F.struct(F.lit(0).cast("long").alias("paid"), F.col("opening.open_status").alias("status"))
    return (_commits(rows, "booking_id", ["total_cents", "open_status"], ["delta", "credit"])
            .withColumn("end", F.aggregate("commits", start, apply))
            .select("booking_id", F.col("end.paid").alias("paid_cents"), F.col("end.status").alias("status"),
                    F.size("commits").cast("long").alias("changes"), _late().alias("late")))
