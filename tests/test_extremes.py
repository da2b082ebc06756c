"""Values far from the usual: negative price sums and bodies nested thousands of levels deep."""

import json
from decimal import Decimal

from tests.helpers import table

from tarmac.operators import logs, revenue
from tarmac.sources.requests import distinct_requests


def test_negative_price_sums_are_split_like_others(spark):
    payments = table(spark, "payments", [{"payment_id": 1, "booking_id": 1, "amount": Decimal(90), "status": "success", "payment_method": "cash"}])
    tickets = table(spark, "tickets", [{"ticket_id": i, "booking_id": 1, "flight_id": i, "passenger_id": 1, "price": Decimal(p)} for i, p in ((1, -50), (2, 20))])
    flights = table(spark, "flights", [{"flight_id": i, "airline_id": i} for i in (1, 2)])
    airlines = table(spark, "airlines", [{"airline_id": i, "iata_code": f"A{i}", "name": "x"} for i in (1, 2)])
    by_ticket = {r.ticket_id: r.share for r in revenue.prorate_payments(payments, tickets, flights).collect()}
    by_airline = {int(r.iata_code[1]): r.revenue for r in revenue.revenue_by_airline(payments, tickets, flights, airlines).collect()}
    assert by_ticket == by_airline == {1: Decimal(150), 2: Decimal(-60)}


def test_members_are_removed_at_any_depth(spark):
    # a made-up body with a made-up password
    body = "[" * 3000 + '{"password": "x", "a": [{"password": {"password": 1}}], "b": 2}' + "]" * 3000
    row = logs.redact_pii(distinct_requests(table(spark, "api_requests", [{"request_id": 1, "kind": "login", "client_ip": "::1", "body": body}]))).first()
    assert row.removed == 2
    inner = json.loads(row.body_redacted)
    for _ in range(3000):
        (inner,) = inner
    assert inner == {"a": [{}], "b": 2}
