"""Request-driven table changes against plain-Python versions applied in request order."""

import datetime as dt
import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import duckdb
from tarmac.plans import changes as change_jobs
from tarmac.sources.tables import read_table


def _log(d, kind):
    rows = duckdb.sql(f"select distinct request_id, requested_at, body from '{d}/api_requests.parquet' "
                      f"where kind = '{kind}' order by requested_at, request_id").fetchall()
    return [(rid, at.replace(tzinfo=None), body) for rid, at, body in rows]


def _body(text):
    try:
        b = json.loads(text)
    except (TypeError, ValueError):
        return {}
    return b if isinstance(b, dict) else {}


def _positive(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, (int, float)) and x == int(x) and x > 0:
        return int(x)
    if isinstance(x, str) and x.strip().isdigit() and int(x.strip()) > 0:
        return int(x.strip())
    return None


def test_cancellations_and_refunds(spark, data_dir):
    bookings = {b.booking_id: b for b in read_table(spark, data_dir, "bookings").collect()}
    by_code = {}
    for b in bookings.values():
        by_code.setdefault(b.booking_code, b)
    flights = {f.flight_id: f for f in read_table(spark, data_dir, "flights").collect()}
    first_dep, issued, paid = {}, defaultdict(int), defaultdict(Decimal)
    for t in read_table(spark, data_dir, "tickets").collect():
        if t.status == "issued":
            issued[t.booking_id] += 1
            if t.flight_id in flights:
                d = flights[t.flight_id].departure_time
                first_dep[t.booking_id] = min(first_dep.get(t.booking_id, d), d)
    for p in read_table(spark, data_dir, "payments").collect():
        if p.status == "success":
            paid[p.booking_id] += p.amount
    exp, done = {}, set()
    for rid, at, text in _log(data_dir, "booking_cancel"):
        b = _body(text)
        code = b.get("booking_code").strip() if isinstance(b.get("booking_code"), str) else ""
        bid = _positive(b.get("booking_id"))
        if not code and bid is None:
            exp[rid] = ("INVALID_REQUEST", None)
            continue
        x = by_code.get(code) if code else bookings.get(bid)
        if x is None:
            exp[rid] = ("NOT_FOUND", None)
        elif x.status in ("cancelled", "refunded") or x.booking_id in done:
            exp[rid] = ("ALREADY_CANCELLED", None)
        elif x.status == "completed":
            exp[rid] = ("ALREADY_COMPLETED", None)
        else:
            done.add(x.booking_id)
            fd = first_dep.get(x.booking_id)
            hours = None if fd is None else (fd - at).total_seconds() / 3600
            pct = 100 if hours is None or hours >= 24 else 50 if hours >= 4 else 0
            refund = (x.paid_amount * pct / 100).quantize(Decimal("1"), ROUND_HALF_UP)
            exp[rid] = ("CANCELLED", (pct, refund, x.paid_amount - refund))
    got = {x.request_id: (x.outcome, (x.refund_pct, x.refund, x.fee) if x.outcome == "CANCELLED" else None)
           for x in change_jobs.cancel_from_requests(spark, data_dir).collect()}
    assert got == exp
    exp, done = {}, set()
    for rid, _, text in _log(data_dir, "booking_refund"):
        bid = _positive(_body(text).get("booking_id"))
        x = bookings.get(bid) if bid is not None else None
        if bid is None:
            exp[rid] = ("INVALID_REQUEST", None)
        elif x is None:
            exp[rid] = ("NOT_FOUND", None)
        elif x.status == "refunded" or bid in done:
            exp[rid] = ("ALREADY_REFUNDED", None)
        else:
            done.add(bid)
            exp[rid] = ("REFUNDED", (paid[bid], issued[bid]))
    got = {x.request_id: (x.outcome, (x.refunded_amount, x.tickets_refunded) if x.outcome == "REFUNDED" else None)
           for x in change_jobs.refund_from_requests(spark, data_dir).collect()}
    assert got == exp


def test_idempotent_flight_inserts(spark, data_dir):
    existing = {(f.flight_number, f.departure_time) for f in read_table(spark, data_dir, "flights").collect()}
    carriers = {a.airline_id for a in read_table(spark, data_dir, "airlines").collect()}
    instant = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})$"
    seen, exp = set(), {}
    for rid, _, text in _log(data_dir, "flight_create"):
        b = _body(text)
        if not isinstance(b.get("flight_number"), str) or not isinstance(b.get("departure_time"), str):
            continue
        dep = b["departure_time"].strip()
        if not re.fullmatch(instant, dep):
            continue
        t = dt.datetime.fromisoformat(dep.replace("Z", "+00:00")).astimezone(dt.timezone.utc)
        key = (b["flight_number"].strip(), t.replace(tzinfo=None))
        if key in seen:
            continue
        seen.add(key)
        if key not in existing and _positive(b.get("airline_id")) in carriers:
            exp[rid] = key
    got = {r.request_id: (r.flight_number, r.departure_time)
           for r in change_jobs.insert_missing_flights(spark, data_dir).collect()}
    assert got == exp


def test_city_aliases_and_login_audit(spark, data_dir):
    from tarmac.plans import airports as airport_jobs
    from tarmac.plans import logs as log_jobs

    airports = read_table(spark, data_dir, "airports").collect()
    by_city = defaultdict(list)
    for a in airports:
        by_city[a.city.strip().lower()].append(a.iata_code)
    alias = {k: v[0] for k, v in by_city.items() if len(v) == 1}
    alias.update({a.iata_code.lower(): a.iata_code for a in airports})
    exp = {}
    for rid, _, text in _log(data_dir, "airport_search"):
        q = _body(text).get("q")
        if isinstance(q, str):
            n = q.strip().lower()
            exp[rid] = (q, alias.get(n, q), n in alias)
    got = {r.request_id: (r.q, r.resolved, r.hit)
           for r in airport_jobs.resolve_city_alias(spark, data_dir).collect()}
    assert got == exp
    staff = {s.username: s for s in read_table(spark, data_dir, "staff").collect()}
    results, last = {}, {}
    for rid, at, text in _log(data_dir, "login"):
        b = _body(text)
        user = b.get("username").strip() if isinstance(b.get("username"), str) else None
        ok = b.get("password_ok")
        try:
            parsed = isinstance(json.loads(text), dict)
        except (TypeError, ValueError):
            parsed = False
        if not parsed or user is None or not 1 <= len(user) <= 50 or not isinstance(ok, bool):
            results[rid] = ("INVALID_REQUEST", None)
            continue
        s = staff.get(user)
        if s is None:
            results[rid] = ("UNKNOWN_USER", None)
            continue
        r = "DISABLED" if not s.is_active else "BAD_PASSWORD" if not ok else "SUCCESS"
        results[rid] = (r, s)
        if r == "SUCCESS":
            last[s.user_id] = max(last.get(s.user_id, at), at)
    exp = {rid: (r, s.user_id if s else None, s.user_id if s else 0,
                 (last.get(s.user_id) or s.last_login_at) if s else None)
           for rid, (r, s) in results.items()}
    got = {x.request_id: (x.result, x.user_id, x.record_id, x.last_login_at)
           for x in log_jobs.login_audit(spark, data_dir).collect()}
    assert got == exp
