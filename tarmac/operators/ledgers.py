"""Seat and payment ledgers: replay the change feed in commit order.

Both ledgers fold deltas with a floor at zero (a seat count or paid amount
never goes below 0). With S the opening balance plus the running sum of
deltas, the floored balance is S - least(0, running minimum of the sums), so
the fold becomes running sums and minimums: window functions, no Python.

A single flight or booking may hold a large share of all changes. Prefix
sums are therefore computed in two levels: within chunks of the global commit
order (partitioned by key and chunk), then across a key's chunks. No task
has to hold one key's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Commit-order numbers per chunk; a chunk of one key is one window partition.
CHUNK = 1 << 22

_ALL_BEFORE = (Window.unboundedPreceding, -1)
_UP_TO_ROW = (Window.unboundedPreceding, Window.currentRow)


def chunked_prefix(df: DataFrame, key: str, order: str | list[str], delta: str,
                   flag: str | None = None, chunk: int = CHUNK,
                   chunk_col: Column | None = None) -> DataFrame:
    """Add running sum `csum` and running minimum `cmin` of `delta` per key in `order`.

    With `flag`, also add `cany`, the running OR of the boolean flag column.
    Rows are split into (key, chunk) partitions, where chunk is order // chunk
    or the given chunk_col (which must be monotone in the order); per-chunk
    totals are carried across a key's chunks by a second, much smaller window.
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    c = chunk_col if chunk_col is not None else F.floor(F.col(order_cols[0]) / chunk)
    d = df.withColumn("_chunk", c)
    w = Window.partitionBy(key, "_chunk").orderBy(*order_cols).rowsBetween(*_UP_TO_ROW)
    d = d.withColumn("_lc", F.sum(delta).over(w)).withColumn("_lmin", F.min("_lc").over(w))
    aggs = [F.sum(delta).alias("_D"), F.min("_lc").alias("_M")]
    if flag:
        d = d.withColumn("_lany", F.max(F.col(flag).cast("int")).over(w))
        aggs.append(F.max(F.col(flag).cast("int")).alias("_A"))
    per_chunk = d.groupBy(key, "_chunk").agg(*aggs)
    w2 = Window.partitionBy(key).orderBy("_chunk").rowsBetween(*_ALL_BEFORE)
    zero = F.lit(0).cast(df.schema[delta].dataType)
    per_chunk = per_chunk.withColumn("_off", F.coalesce(F.sum("_D").over(w2), zero))
    per_chunk = per_chunk.withColumn("_pmin", F.min(F.col("_off") + F.col("_M")).over(w2))
    cols = [key, "_chunk", "_off", "_pmin"]
    if flag:
        per_chunk = per_chunk.withColumn("_pany", F.max("_A").over(w2))
        cols.append("_pany")
    j = d.join(per_chunk.select(*cols), [key, "_chunk"])
    j = (j.withColumn("csum", F.col("_off") + F.col("_lc"))
         .withColumn("cmin", F.least(F.col("_off") + F.col("_lmin"), F.col("_pmin"))))
    if flag:
        j = j.withColumn("cany", F.greatest(F.col("_lany"), F.coalesce(F.col("_pany"), F.lit(0))) == 1)
    return j.drop("_chunk", "_lc", "_lmin", "_lany", "_off", "_pmin", "_pany")


def floored(opening: Column, csum: Column, cmin: Column) -> Column:
    """Balance after a fold of deltas with a floor at zero, from running sum and minimum."""
    s = opening + csum
    return s - F.least(F.lit(0), opening + cmin)


def ticket_changes(row_changes: DataFrame, flights: DataFrame) -> DataFrame:
    """Ticket changes of existing flights, each commit once, with their seat delta."""
    c = (row_changes.where(F.col("table_name") == "tickets")
         .dropDuplicates(["seq"])
         .join(flights.select("flight_id"), "flight_id", "left_semi"))
    take = (F.col("op") == "INSERT") & (F.col("new_status") == "issued")
    give = ((F.col("op") == "UPDATE") & (F.col("old_status") == "issued")
            & F.col("new_status").isin("cancelled", "refunded"))
    return c.withColumn("delta", F.when(take, -1).when(give, 1).otherwise(0).cast("long"))


def seat_inventory(row_changes: DataFrame, flights: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Seats left on the flight after every ticket change."""
    c = ticket_changes(row_changes, flights).select("seq", "flight_id", "ticket_id", "delta")
    p = chunked_prefix(c, "flight_id", "seq", "delta", chunk=chunk)
    p = p.join(flights.select("flight_id", F.col("available_seats").cast("long").alias("open")),
               "flight_id")
    return p.select("seq", "flight_id", "ticket_id",
                    floored(F.col("open"), F.col("csum"), F.col("cmin")).cast("int")
                    .alias("seats_left"))


def payment_changes(row_changes: DataFrame, bookings: DataFrame) -> DataFrame:
    """Payment changes of existing bookings, each commit once, with credit and debit."""
    c = (row_changes.where(F.col("table_name") == "payments")
         .dropDuplicates(["seq"])
         .join(bookings.select("booking_id"), "booking_id", "left_semi"))
    credit = (((F.col("op") == "INSERT") & (F.col("new_status") == "success"))
              | ((F.col("op") == "UPDATE") & (F.col("old_status") == "pending")
                 & (F.col("new_status") == "success")))
    debit = ((F.col("op") == "UPDATE") & (F.col("old_status") == "success")
             & (F.col("new_status") == "refunded"))
    cents = "decimal(20,2)"
    delta = (F.when(credit, F.coalesce(F.col("new_amount"), F.lit(0)))
             .when(debit, -F.coalesce(F.col("old_amount"), F.lit(0)))
             .otherwise(F.lit(0))).cast(cents)
    return c.withColumn("delta", delta).withColumn("credit", credit)


def payment_ledger(row_changes: DataFrame, bookings: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Paid amount and status of the booking after every payment change.

    A credit that brings paid to the total confirms the booking from any
    status; a debit never changes the status.
    """
    c = payment_changes(row_changes, bookings).select(
        "seq", "booking_id", "payment_id", "delta", "credit")
    p = chunked_prefix(c, "booking_id", "seq", "delta", chunk=chunk)
    b = bookings.select("booking_id", "total_amount", F.col("status").alias("open_status"))
    p = p.join(b, "booking_id")
    zero = F.lit(0).cast("decimal(20,2)")
    p = p.withColumn("paid", floored(zero, F.col("csum"), F.col("cmin")))
    p = p.withColumn("reach", F.col("credit") & (F.col("paid") >= F.col("total_amount")))
    q = chunked_prefix(p.withColumn("_z", F.lit(0).cast("long")), "booking_id", "seq", "_z",
                       flag="reach", chunk=chunk)
    return q.select("seq", "booking_id", "payment_id",
                    F.col("paid").cast("decimal(12,2)").alias("paid_amount"),
                    F.when(F.col("cany"), F.lit("confirmed")).otherwise(F.col("open_status"))
                    .alias("status"))


def final_seats(ledger: DataFrame) -> DataFrame:
    """Seats left per flight after its last change, with the number of changes applied."""
    return ledger.groupBy("flight_id").agg(
        F.max_by("seats_left", "seq").alias("seats_left"), F.count(F.lit(1)).alias("changes"))


def final_payments(ledger: DataFrame) -> DataFrame:
    """Paid amount and status per booking after its last change."""
    return ledger.groupBy("booking_id").agg(
        F.max_by("paid_amount", "seq").alias("paid_amount"),
        F.max_by("status", "seq").alias("status"))


# Reference SQL (DuckDB) for seat_inventory: a recursive fold per flight in seq
# order, so it does not share the running-minimum shortcut used above.
SEAT_INVENTORY_SQL = """
WITH RECURSIVE c AS (
  SELECT seq, flight_id, ticket_id,
         CASE WHEN op = 'INSERT' AND new_status = 'issued' THEN -1
              WHEN op = 'UPDATE' AND old_status = 'issued'
                   AND new_status IN ('cancelled', 'refunded') THEN 1 ELSE 0 END AS delta,
         ROW_NUMBER() OVER (PARTITION BY flight_id ORDER BY seq) AS k
  FROM (SELECT DISTINCT seq, flight_id, ticket_id, op, old_status, new_status FROM row_changes
        WHERE table_name = 'tickets' AND flight_id IN (SELECT flight_id FROM flights))),
fold AS (
  SELECT c.seq, c.flight_id, c.ticket_id, c.k,
         CASE WHEN c.delta < 0 THEN GREATEST(f.available_seats + c.delta, 0)
              ELSE f.available_seats + c.delta END AS seats_left
  FROM c JOIN flights f USING (flight_id) WHERE c.k = 1
  UNION ALL
  SELECT c.seq, c.flight_id, c.ticket_id, c.k,
         CASE WHEN c.delta < 0 THEN GREATEST(fold.seats_left + c.delta, 0)
              ELSE fold.seats_left + c.delta END
  FROM fold JOIN c ON c.flight_id = fold.flight_id AND c.k = fold.k + 1)
SELECT seq, flight_id, ticket_id, CAST(seats_left AS INTEGER) AS seats_left FROM fold
"""

# Reference SQL (DuckDB) for payment_ledger: a recursive fold per booking in seq order.
PAYMENT_LEDGER_SQL = """
WITH RECURSIVE c AS (
  SELECT seq, booking_id, payment_id,
         (op = 'INSERT' AND new_status = 'success')
           OR (op = 'UPDATE' AND old_status = 'pending' AND new_status = 'success') AS credit,
         (op = 'UPDATE' AND old_status = 'success' AND new_status = 'refunded') AS debit,
         COALESCE(new_amount, 0) AS new_amount, COALESCE(old_amount, 0) AS old_amount,
         ROW_NUMBER() OVER (PARTITION BY booking_id ORDER BY seq) AS k
  FROM (SELECT DISTINCT seq, booking_id, payment_id, op, old_status, new_status, old_amount, new_amount
        FROM row_changes WHERE table_name = 'payments'
          AND booking_id IN (SELECT booking_id FROM bookings))),
step AS (
  SELECT c.*, b.total_amount, b.status AS open_status FROM c JOIN bookings b USING (booking_id)),
fold AS (
  SELECT seq, booking_id, payment_id, k, total_amount,
         CAST(CASE WHEN credit THEN new_amount WHEN debit THEN GREATEST(0 - old_amount, 0) ELSE 0 END
              AS DECIMAL(18,2)) AS paid,
         CASE WHEN credit AND new_amount >= total_amount THEN 'confirmed' ELSE open_status END AS status
  FROM step WHERE k = 1
  UNION ALL
  SELECT s.seq, s.booking_id, s.payment_id, s.k, s.total_amount,
         CAST(CASE WHEN s.credit THEN f.paid + s.new_amount
                   WHEN s.debit THEN GREATEST(f.paid - s.old_amount, 0) ELSE f.paid END AS DECIMAL(18,2)),
         CASE WHEN s.credit AND f.paid + s.new_amount >= s.total_amount THEN 'confirmed' ELSE f.status END
  FROM fold f JOIN step s ON s.booking_id = f.booking_id AND s.k = f.k + 1)
SELECT seq, booking_id, payment_id, CAST(paid AS DECIMAL(12,2)) AS paid_amount, status FROM fold
"""


def chunked_sums(df: DataFrame, key: str, order: list[str], cols: list[str],
                 chunk_col: Column) -> DataFrame:
    """Add running sums `<col>_sum` of several columns per key in `order`, in one pass.

    Same two-level scheme as chunked_prefix: sums within (key, chunk) windows,
    then per-chunk totals carried across a key's chunks by a small window.
    """
    d = df.withColumn("_chunk", chunk_col)
    w = Window.partitionBy(key, "_chunk").orderBy(*order).rowsBetween(*_UP_TO_ROW)
    for c in cols:
        d = d.withColumn(f"_l_{c}", F.sum(c).over(w))
    per_chunk = d.groupBy(key, "_chunk").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    w2 = Window.partitionBy(key).orderBy("_chunk").rowsBetween(*_ALL_BEFORE)
    for c in cols:
        per_chunk = per_chunk.withColumn(f"_o_{c}", F.coalesce(F.sum(f"_t_{c}").over(w2), F.lit(0)))
    j = d.join(per_chunk.select(key, "_chunk", *[f"_o_{c}" for c in cols]), [key, "_chunk"])
    for c in cols:
        j = j.withColumn(f"{c}_sum", F.col(f"_o_{c}") + F.col(f"_l_{c}"))
    return j.drop("_chunk", *[f"_l_{c}" for c in cols], *[f"_o_{c}" for c in cols])
