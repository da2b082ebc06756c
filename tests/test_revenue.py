import datetime as dt
from decimal import Decimal

from tarmac.operators import revenue as R
from tests.helpers import table


def _world(spark, payments, tickets):
    airlines = table(spark, "airlines", [{"airline_id": 1, "iata_code": "AA", "name": "A"},
                                         {"airline_id": 2, "iata_code": "BB", "name": "B"}])
    flights = table(spark, "flights", [{"flight_id": 10, "airline_id": 1},
                                       {"flight_id": 20, "airline_id": 2},
                                       {"flight_id": 30, "airline_id": 99}])
    p = table(spark, "payments", [{"payment_id": i, "booking_id": b, "amount": Decimal(a),
                                   "status": s, "paid_at": at} for i, (b, a, s, at) in
                                  enumerate(payments)])
    t = table(spark, "tickets", [{"ticket_id": i, "booking_id": b, "flight_id": f,
                                  "price": Decimal(pr)} for i, (b, f, pr) in enumerate(tickets)])
    return p, t, flights, airlines


def test_prorated_carrier_revenue_rounds_once(spark):
    at = dt.datetime(2026, 9, 5)
    p, t, f, a = _world(spark, [(1, "100", "success", at), (2, "50", "success", at),
                                (3, "70", "failed", at), (4, "40", "success", at)],
                        [(1, 10, "100"), (1, 20, "200"), (2, 10, "0"), (2, 20, "0"),
                         (3, 10, "5"), (9, 10, "5")])
    rows = {r.iata_code: (r.revenue, r.bookings)
            for r in R.revenue_by_airline(p, t, f, a).collect()}
    # Paid 100 over prices 100 and 200 -> 33.33 and 66.67; zero prices add 0 but count.
    assert rows == {"AA": (Decimal("33.33"), 2), "BB": (Decimal("66.67"), 2)}
    shares = {r.ticket_id: r.share for r in R.prorate_payments(p, t, f).collect()}
    assert shares[0] == Decimal("33.333333") and shares[1] == Decimal("66.666667")
    assert shares[2] == Decimal("0.000000")


def test_exact_half_cents_round_up(spark):
    at = dt.datetime(2026, 9, 5)
    # 1/3 + 1/6 of a cent-pair lands exactly on a half cent across two bookings.
    p, t, f, a = _world(spark, [(1, "0.01", "success", at), (2, "0.01", "success", at)],
                        [(1, 10, "1"), (1, 20, "2"), (2, 10, "1"), (2, 20, "5")])
    rows = {r.iata_code: r.revenue for r in R.revenue_by_airline(p, t, f, a).collect()}
    # AA: 0.01/3 + 0.01/6 = 0.005 exactly -> 0.01
    assert rows["AA"] == Decimal("0.01")


def test_totals_labels_and_months(spark):
    p, _, _, _ = _world(spark, [(1, "10", "success", dt.datetime(2026, 8, 31, 23, 59, 59)),
                                (2, "5", "success", dt.datetime(2026, 9, 1)),
                                (3, "7", "pending", dt.datetime(2026, 9, 2))], [])
    assert R.revenue_total(p, period="2026-09").first().asDict() == {
        "label": "2026-09", "revenue": Decimal("5.00"), "payments": 1}
    r = R.revenue_total(p, start="2026-08-01", end="2026-08-31").first()
    assert (r.label, r.revenue) == ("2026-08-01..2026-08-31", Decimal("10.00"))
    assert R.revenue_total(p, start="2026-12-01").first().asDict() == {
        "label": "2026-12-01..now", "revenue": Decimal("0.00"), "payments": 0}
    assert R.revenue_total(p, end="2026-08-01").first().label == "all"
    months = [r.month for r in R.revenue_by_month(p).collect()]
    assert months == ["2026-09", "2026-08"]
