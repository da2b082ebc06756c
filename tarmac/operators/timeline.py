"""Requests of all kinds applied in the order they came.

A booking request depends on what stood before it: the flight's fare, times and
status after earlier edits, and the seats left after earlier bookings,
cancellations, refunds and seat corrections. Each flight therefore gets a
history of states, and every request looks up the state of its moment. Only the
seats need more: a correction starts a new pool of seats, returned tickets fill
it up, and admission shares it out in request order (see bookings.admit_legs).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators import bookings as B
from tarmac.operators import changes as C
from tarmac.operators.common import settled
from tarmac.operators.ledgers import chunked_prefix

ORDER = C.ORDER
LEG = ("status", "departure_time", "economy_price", "business_price", "first_price", "airline_id")


def _moment() -> Column:
    return F.struct(*ORDER)


def flight_history(flights: DataFrame, created: DataFrame, patches: DataFrame) -> DataFrame:
    """Every state a flight had: its fields, `since` and `until`, and its pool of seats.

    `created` (flight_id, requested_at, request_id) tells when new flights came;
    all others have always been there. `patches` are valid patches of known
    flights. A state holds from just after the request that made it until just
    after the next one; `available_seats` are those its pool began with.
    """
    born = created.select("flight_id", _moment().alias("since"))
    fields = [c for c in LEG if c != "airline_id"] + ["available_seats"]
    first = flights.select("flight_id", "airline_id", *fields).join(born, "flight_id", "left")
    later = patches.select(F.col("f_flight_id").alias("flight_id"), F.lit(None).cast("long").alias("airline_id"),
                           *(F.col(f"f_{c}").cast(flights.schema[c].dataType).alias(c) for c in fields), _moment().alias("since"))
    states = first.withColumn("first", F.lit(True)).unionByName(later.withColumn("first", F.lit(False)))
    order = Window.partitionBy("flight_id").orderBy(F.desc("first"), "since")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    number = F.coalesce("since.request_id", F.lit(0))
    pool = F.concat_ws(":", "flight_id", F.last(F.when(F.col("first") | F.col("available_seats").isNotNull(), number), ignorenulls=True).over(so_far))
    return states.select("flight_id", "since", F.lead("since").over(order).alias("until"), pool.alias("pool"),
                         *(F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("airline_id", *fields)))


def at_their_time(rows: DataFrame, history: DataFrame, flight: str, prefix: str) -> DataFrame:
    """`rows` with the state of a flight at the time of each; nulls where there was none."""
    state = history.select(*(F.col(c).alias(f"{prefix}{c}") for c in history.columns))
    since, until = F.col(f"{prefix}since"), F.col(f"{prefix}until")
    during = (since.isNull() | (since < _moment())) & (until.isNull() | (until > _moment()))
    return rows.join(state, (F.col(flight) == F.col(f"{prefix}flight_id")) & during, "left").drop(f"{prefix}since", f"{prefix}until")


def close_bookings(cancels: DataFrame, refunds: DataFrame, tables: dict[str, DataFrame], history: DataFrame) -> dict[str, DataFrame]:
    """Cancellations and refunds in order: outcomes of both, new versions, refund audit, returned seats.

    A booking can be cancelled once and only before its refund, while a refund
    may follow a cancellation. So the cancellations that count come first. What
    they give back depends on the departure known at that time.
    """
    b, t, p, f = (tables[n] for n in ("bookings", "tickets", "payments", "flights"))
    times = cancels.select("request_id", "requested_at").unionByName(refunds.select("request_id", "requested_at"))
    refunded = C.refund_bookings(refunds, b, t, p, f)["outcomes"].where("outcome = 'REFUNDED'").select("booking_id", "request_id").join(times, "request_id")
    refunded = refunded.select("booking_id", _moment().alias("refunded"))
    asked = C.cancel_bookings(cancels, b, t, f)["outcomes"].join(times, "request_id").join(refunded, "booking_id", "left")
    late = F.col("outcome").isin("CANCELLED", "ALREADY_COMPLETED") & F.coalesce(F.col("refunded") < _moment(), F.lit(False))
    asked = settled(asked.withColumn("outcome", F.when(late, "ALREADY_CANCELLED").otherwise(F.col("outcome"))), "cancellations")
    done = asked.where("outcome = 'CANCELLED'").select("request_id", "requested_at", "booking_id")

    held = t.where("status = 'issued'").select("booking_id", "flight_id")
    departures = (at_their_time(done.join(held, "booking_id"), history, "flight_id", "s_")
                  .groupBy("request_id").agg(F.min("s_departure_time").alias("first_departure")))
    quoted = asked.select("request_id", "booking_id", "outcome", "requested_at").join(departures, "request_id", "left").join(
        b.select("booking_id", "paid_amount"), "booking_id", "left")
    _, pct, refund, fee = C.refund_terms(F.col("paid_amount"), F.col("first_departure"), F.col("requested_at"))
    ok = F.col("outcome") == "CANCELLED"
    quoted = quoted.select("request_id", "outcome", F.when(ok, pct).alias("refund_pct"), F.when(ok, refund).alias("refund"), F.when(ok, fee).alias("fee"))

    after = C.cancel_bookings(cancels.join(done.select("request_id"), "request_id", "left_semi"), b, t, f)
    last = C.refund_bookings(refunds, after["bookings"], after["tickets"], p, f)
    paid_back = settled(last["outcomes"], "refunds")
    closed = done.unionByName(paid_back.where("outcome = 'REFUNDED'").select("request_id", "booking_id").join(times, "request_id"))
    closed = closed.groupBy("booking_id").agg(F.min(_moment()).alias("at"))
    freed = held.join(closed, "booking_id").select("flight_id", "at.*")
    return {"cancelled": quoted, "refunded": paid_back, "audit": last["audit"], "freed": freed,
            "bookings": last["bookings"], "tickets": last["tickets"], "payments": last["payments"]}


def with_legs_at_their_time(valid: DataFrame, history: DataFrame, freed: DataFrame) -> DataFrame:
    """Valid booking requests with both flights as they were, and the seats returned to their pools before."""
    j = at_their_time(at_their_time(valid, history, "outbound_flight_id", "o_"), history, "return_flight_id", "r_")
    j = settled(B.leg_terms(j).drop("v"), "legs")
    returns = at_their_time(freed, history, "flight_id", "s_").select(F.col("s_pool").alias("pool"), *ORDER, F.lit(1).cast("long").alias("freed"), F.lit(None).cast("string").alias("leg"))
    probes = [j.where(f"{p}_pool IS NOT NULL").select(F.col(f"{p}_pool").alias("pool"), *ORDER, F.lit(0).cast("long").alias("freed"), F.lit(p).alias("leg")) for p in "or"]
    run = chunked_prefix(returns.unionByName(probes[0]).unionByName(probes[1]), "pool", ORDER, "freed", chunk_col=F.to_date("requested_at"))
    for p in "or":
        more = run.where(F.col("leg") == p).select("request_id", F.col("csum").alias("more"))
        j = j.join(more, "request_id", "left").withColumn(
            f"{p}_available_seats", F.col(f"{p}_available_seats") + F.coalesce("more", F.lit(0))).drop("more")
    return j.join(valid.select("request_id", "v"), "request_id")


def closing_seats(history: DataFrame, freed: DataFrame, accepted: DataFrame) -> DataFrame:
    """(pool, flight_id, until, seats, moved_at): the seats left when each pool ended, and when they last changed."""
    back = at_their_time(freed, history, "flight_id", "s_").select(F.col("s_pool").alias("pool"), F.lit(1).alias("delta"), "requested_at")
    gone = B.seats_taken(accepted).select("pool", (-F.col("passengers")).alias("delta"), "requested_at")
    moved = back.unionByName(gone).groupBy("pool").agg(F.sum("delta").alias("delta"), F.max("requested_at").alias("moved_at"))
    pools = history.groupBy("pool", "flight_id").agg(F.first("available_seats").alias("opening"),
                                                     F.max(F.struct(F.col("until").isNull(), "until")).alias("end"))
    return pools.join(moved, "pool", "left").select(
        "pool", "flight_id", F.col("end.until").alias("until"), (F.col("opening") + F.coalesce("delta", F.lit(0))).cast("int").alias("seats"), "moved_at")
