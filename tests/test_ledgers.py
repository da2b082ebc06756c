import random
from decimal import Decimal

from tarmac.operators import ledgers as L
from tests.helpers import table


def _seat_changes(spark, flight_seats, events):
    flights = table(spark, "flights", [{"flight_id": f, "available_seats": s}
                                       for f, s in flight_seats.items()])
    rows = [{"seq": seq, "table_name": "tickets", "op": op, "flight_id": f, "ticket_id": seq,
             "old_status": old, "new_status": new} for seq, f, op, old, new in events]
    return table(spark, "row_changes", rows), flights


def test_floor_makes_order_matter(spark):
    # One seat; issue, issue, cancel, cancel gives 0, 0, 1, 2 (a plain sum would end at 1).
    events = [(1, 7, "INSERT", None, "issued"), (2, 7, "INSERT", None, "issued"),
              (3, 7, "UPDATE", "issued", "cancelled"), (4, 7, "UPDATE", "issued", "cancelled")]
    changes, flights = _seat_changes(spark, {7: 1}, events)
    got = [r.seats_left for r in L.seat_inventory(changes, flights).orderBy("seq").collect()]
    assert got == [0, 0, 1, 2]


def test_seats_match_sequential_fold_with_repeats_and_chunks(spark):
    rnd = random.Random(5)
    seats = {f: rnd.randint(0, 3) for f in range(1, 6)}
    events, seq = [], 0
    for _ in range(300):
        seq += rnd.randint(1, 3)
        f = rnd.randint(1, 6)  # flight 6 does not exist and must be ignored
        kind = rnd.random()
        if kind < 0.5:
            events.append((seq, f, "INSERT", None, "issued"))
        elif kind < 0.8:
            events.append((seq, f, "UPDATE", "issued", rnd.choice(["cancelled", "refunded", "used"])))
        else:
            events.append((seq, f, "UPDATE", "used", "refunded"))
    events += events[:10]  # repeated deliveries
    rnd.shuffle(events)
    changes, flights = _seat_changes(spark, seats, events)
    bal, expected = dict(seats), {}
    for s, f, op, old, new in sorted(set(events)):
        if f not in seats:
            continue
        if op == "INSERT" and new == "issued":
            bal[f] = max(0, bal[f] - 1)
        elif op == "UPDATE" and old == "issued" and new in ("cancelled", "refunded"):
            bal[f] += 1
        expected[s] = bal[f]
    for chunk in (L.CHUNK, 17):
        got = {r.seq: r.seats_left for r in L.seat_inventory(changes, flights, chunk).collect()}
        assert got == expected


def _payments(spark, bookings, events):
    b = table(spark, "bookings", [{"booking_id": k, "total_amount": Decimal(t), "status": s}
                                  for k, (t, s) in bookings.items()])
    rows = [{"seq": seq, "table_name": "payments", "op": op, "booking_id": bid, "payment_id": seq,
             "old_status": old, "new_status": new,
             "old_amount": None if oa is None else Decimal(oa),
             "new_amount": None if na is None else Decimal(na)}
            for seq, bid, op, old, new, oa, na in events]
    return table(spark, "row_changes", rows), b


def test_payment_ledger_examples(spark):
    changes, b = _payments(spark, {1: ("100", "pending"), 2: ("50", "cancelled"),
                                   3: ("10", "pending")}, [
        (1, 1, "INSERT", None, "success", None, "100"),
        (2, 1, "UPDATE", "success", "refunded", "100", "100"),
        (3, 2, "INSERT", None, "success", None, "50"),
        (4, 3, "INSERT", None, "failed", None, "10"),
        (5, 3, "UPDATE", "failed", "success", "10", "10"),
    ])
    got = {r.seq: (r.paid_amount, r.status) for r in L.payment_ledger(changes, b).collect()}
    # Credit to the total confirms; a refund keeps the status; failed->success does nothing.
    assert got[1] == (Decimal("100.00"), "confirmed")
    assert got[2] == (Decimal("0.00"), "confirmed")
    assert got[3] == (Decimal("50.00"), "confirmed")
    assert got[5] == (Decimal("0.00"), "pending")
