"""Request validation against plain-Python validators written from the same rules."""

import datetime as dt
import json
import os
import re

import duckdb

from tarmac.plans import bookings as booking_jobs


def _rows(d, kinds):
    k = ", ".join(f"'{x}'" for x in kinds)
    return duckdb.sql(f"select distinct request_id, kind, body from '{d}/api_requests.parquet' "
                      f"where kind in ({k})").fetchall()


def day(s):
    if not isinstance(s, str):
        return None
    s = s.strip()
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def whole(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return x
    if isinstance(x, float):
        return int(x) if x == int(x) else None
    if isinstance(x, str) and re.fullmatch(r"\d+", x.strip()):
        return int(x.strip())
    return None


def _parse(body):
    try:
        b = json.loads(body)
    except (TypeError, ValueError):
        return {}, False
    return (b, True) if isinstance(b, dict) else ({}, False)


def expected_search(kind, body):
    b, ok = _parse(body)

    def code(k):
        return b.get(k).strip().upper() if isinstance(b.get(k), str) else None

    if kind == "flight_search":
        o, d = code("origin"), code("dest")
        dep = day(b.get("departure_date"))
        ret_p = b.get("return_date") is not None
        ret = day(b.get("return_date"))
        pax = whole(b["passengers"]) if b.get("passengers") is not None else 1
        cls = b.get("class")
        cls_ok = cls is None or (isinstance(cls, str) and cls.strip() in ("economy", "business", "first"))
        v = (ok and o is not None and len(o) == 3 and d is not None and len(d) == 3 and o != d
             and dep is not None and (not ret_p or (ret is not None and ret >= dep))
             and pax is not None and 1 <= pax <= 9 and cls_ok)
        return (v, o if v else None, d if v else None, dep if v else None, ret if v else None,
                pax if v else None)
    if kind == "airport_search":
        q = b.get("q").strip() if isinstance(b.get("q"), str) else None
        lim = whole(b["limit"]) if b.get("limit") is not None else 10
        v = ok and q is not None and 1 <= len(q) <= 50 and lim is not None and 1 <= lim <= 50
        return (v, q if v else None, lim if v else None)
    o, d = code("origin"), code("dest")
    dd = day(b.get("date"))
    v = ok and o is not None and len(o) == 3 and d is not None and len(d) == 3 and dd is not None
    return (v, o if v else None, d if v else None, dd if v else None)


def _s(x):
    return x.strip() if isinstance(x, str) else None


def _len(x, lo, hi):
    return x is not None and lo <= len(x) <= hi


def _opt_text(o, k, hi):
    return o.get(k) is None or (isinstance(o.get(k), str) and len(o[k].strip()) <= hi)


def _positive(x):
    v = whole(x)
    return v if v is not None and v > 0 else None


def _passenger_ok(p):
    if not isinstance(p, dict):
        return False
    expiry = p.get("passport_expiry")
    return (_len(_s(p.get("last_name")), 1, 60) and _len(_s(p.get("first_name")), 1, 60)
            and day(p.get("birth_date")) is not None and _s(p.get("gender")) in ("M", "F", "O")
            and (p.get("passenger_type") is None
                 or _s(p.get("passenger_type")) in ("adult", "child", "infant"))
            and (expiry is None or (isinstance(expiry, str)
                                    and (expiry.strip() == "" or day(expiry) is not None)))
            and _opt_text(p, "passport_no", 20) and _opt_text(p, "nationality", 60)
            and _opt_text(p, "meal_preference", 30))


def expected_booking(body):
    b, ok = _parse(body)
    trip = _s(b.get("trip_type")) if b.get("trip_type") is not None else "one_way"
    cls = _s(b.get("class_type")) if b.get("class_type") is not None else "economy"
    out = _positive(b.get("outbound_flight_id"))
    ret_p = b.get("return_flight_id") is not None
    ret = _positive(b.get("return_flight_id"))
    c = b.get("customer") if isinstance(b.get("customer"), dict) else {}
    phone, email = _s(c.get("phone")), _s(c.get("email"))
    email_ok = c.get("email") is None or (isinstance(c.get("email"), str) and (
        email == "" or re.fullmatch(r"[^\s@]+@[^\s@]+\.[^\s@]+", email) is not None))
    pax = b.get("passengers")
    v = (ok and trip in ("one_way", "round_trip", "multi_city") and out is not None
         and (not ret_p or (ret is not None and ret != out)) and (trip != "round_trip" or ret_p)
         and cls in ("economy", "business", "first")
         and _len(_s(c.get("last_name")), 1, 60) and _len(_s(c.get("first_name")), 1, 60)
         and phone is not None and re.fullmatch(r"\+?\d{6,15}", phone) is not None and email_ok
         and isinstance(pax, list) and 1 <= len(pax) <= 9 and all(_passenger_ok(p) for p in pax)
         and _opt_text(b, "notes", 500))
    return (v, out if v else None, ret if v else None, len(pax) if v else None,
            phone if v else None, (email or None) if v else None)


def test_booking_validation_matches_plain_python(spark, data_dir):
    d = os.path.join(os.path.dirname(data_dir), "sf0.01")
    got = {r.request_id: r for r in booking_jobs.validate_booking_requests(spark, d).collect()}
    rows = _rows(d, ["booking_create"])
    assert len(got) == len(rows)
    for rid, _, body in rows:
        g = got[rid]
        have = (g.valid, g.outbound_flight_id, g.return_flight_id, g.passengers, g.phone, g.email)
        assert have == expected_booking(body), (rid, body)
