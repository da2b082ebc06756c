"""Booking requests: validation, fares, seat admission, customers, codes and tickets.

Requests apply in (requested_at, request_id) order, standing in for the row
locks of one-at-a-time booking. Everything that does not depend on seats left
is settled with joins. Only requests on oversubscribed flights are folded in
order, grouped by connected component of the flights they tie together, and
the fold streams through a sorted partition keeping a few integers per flight.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import json as J
from tarmac.functions.text import trim_all
from tarmac.operators.common import evaluate_once
from tarmac.operators.ledgers import chunked_prefix, chunked_sums
from tarmac.operators.search import real_date
from tarmac.session import checkpoint_dir
from tarmac.sources.tables import ENUMS

EMAIL = r"^[^\s@]+@[^\s@]+\.[^\s@]+$"
PHONE = r"^\+?\d{6,15}$"
DEPARTED = ("cancelled", "departed", "arrived")
ORDER = ["requested_at", "request_id"]


def _str(v: Column, path: str) -> Column:
    return trim_all(J.string(v, path))


def _len_between(c: Column, lo: int, hi: int) -> Column:
    return F.coalesce(F.length(c).between(lo, hi), F.lit(False))


def _opt_text(v: Column, path: str, hi: int) -> Column:
    """Absent, or a string of at most hi characters after trimming."""
    return ~J.present(v, path) | (J.is_string(v, path) & (F.length(_str(v, path)) <= hi))


def _positive_id(v: Column, path: str) -> Column:
    """A positive whole number given as a JSON number or a digit string."""
    s = _str(v, path)
    n = F.when(J.is_number(v, path), J.whole_number(v, path)).otherwise(
        F.when(s.rlike(r"^\d+$"), s.try_cast("long")))
    return F.when(n > 0, n)


def _passenger_ok_sql(p: str) -> str:
    """SQL test of one passenger object bound to lambda variable p."""
    def text(path: str) -> str:
        return J.sql_trim(J.sql_string(p, path))

    def opt_text(path: str, hi: int) -> str:
        return (f"(NOT {J.sql_present(p, path)} OR ({J.sql_is_string(p, path)} "
                f"AND length({text(path)}) <= {hi}))")

    def real_day(x: str) -> str:
        return f"(({x}) RLIKE '^\\\\d{{4}}-\\\\d{{2}}-\\\\d{{2}}$' AND try_to_date({x}, 'yyyy-MM-dd') IS NOT NULL)"

    genders = ", ".join(f"'{g}'" for g in ENUMS["gender"])
    types = ", ".join(f"'{t}'" for t in ENUMS["passenger_type"])
    expiry = text("$.passport_expiry")
    return " AND ".join([
        f"coalesce(length({text('$.last_name')}) BETWEEN 1 AND 60, false)",
        f"coalesce(length({text('$.first_name')}) BETWEEN 1 AND 60, false)",
        f"coalesce({real_day(text('$.birth_date'))}, false)",
        f"coalesce({text('$.gender')} IN ({genders}), false)",
        f"(NOT {J.sql_present(p, '$.passenger_type')} OR coalesce({text('$.passenger_type')} IN ({types}), false))",
        f"(NOT {J.sql_present(p, '$.passport_expiry')} OR ({J.sql_is_string(p, '$.passport_expiry')} "
        f"AND ({expiry} = '' OR coalesce({real_day(expiry)}, false))))",
        opt_text("$.passport_no", 20), opt_text("$.nationality", 60),
        opt_text("$.meal_preference", 30)])


def validate_booking_requests(requests: DataFrame) -> DataFrame:
    """Normalise and check booking requests; defaults filled, errors named."""
    v = F.col("v")
    typed = evaluate_once(requests, {
        "_parsed": v.isNotNull() & J.is_object("body"),
        "_trip_present": J.present(v, "$.trip_type"), "_trip": _str(v, "$.trip_type"),
        "_cls_present": J.present(v, "$.class_type"), "_cls": _str(v, "$.class_type"),
        "_out_id": _positive_id(v, "$.outbound_flight_id"),
        "_ret_present": J.present(v, "$.return_flight_id"),
        "_ret_id": _positive_id(v, "$.return_flight_id"),
        "_last": _str(v, "$.customer.last_name"), "_first": _str(v, "$.customer.first_name"),
        "_phone": _str(v, "$.customer.phone"),
        "_email_present": J.present(v, "$.customer.email"),
        "_email_is_string": J.is_string(v, "$.customer.email"),
        "_email": _str(v, "$.customer.email"),
        "_n": F.size(F.try_variant_get(v, "$.passengers", "array<variant>")),
        "_pax_ok": F.expr("coalesce(forall(try_variant_get(v, '$.passengers', 'array<variant>'), "
                          f"p -> {_passenger_ok_sql('p')}), false)"),
        "_notes_ok": _opt_text(v, "$.notes", 500)})
    c = F.col
    trip = F.when(c("_trip_present"), c("_trip")).otherwise("one_way")
    cls = F.when(c("_cls_present"), c("_cls")).otherwise("economy")
    out_id, ret_id, ret_present = c("_out_id"), c("_ret_id"), c("_ret_present")
    phone, email, n = c("_phone"), c("_email"), c("_n")
    checks = [
        (c("_parsed"), "body_unparseable"),
        (F.coalesce(trip.isin(*ENUMS["trip_type"]), F.lit(False)), "trip_type"),
        (out_id.isNotNull(), "outbound_flight_id"),
        (~ret_present | ret_id.isNotNull(), "return_flight_id"),
        (~ret_present | F.coalesce(ret_id != out_id, F.lit(True)), "return_equals_outbound"),
        ((trip != "round_trip") | ret_present, "return_required"),
        (F.coalesce(cls.isin(*ENUMS["class_type"]), F.lit(False)), "class_type"),
        (_len_between(c("_last"), 1, 60), "customer_last_name"),
        (_len_between(c("_first"), 1, 60), "customer_first_name"),
        (F.coalesce(phone.rlike(PHONE), F.lit(False)), "phone"),
        (~c("_email_present") | (c("_email_is_string")
                                 & ((email == "") | email.rlike(EMAIL))), "email"),
        (n.between(1, 9), "passenger_count"),
        (c("_pax_ok"), "passengers"),
        (c("_notes_ok"), "notes"),
    ]
    errors = F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name))
                                       for ok, name in checks]))
    out = typed.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)
    ok = F.col("valid")
    return out.select(
        "request_id", "requested_at", "v", "valid",
        F.when(ok, trip).alias("trip_type"), F.when(ok, out_id).alias("outbound_flight_id"),
        F.when(ok, ret_id).alias("return_flight_id"), F.when(ok, cls).alias("class_type"),
        F.when(ok, n).cast("int").alias("passengers"), F.when(ok, phone).alias("phone"),
        F.when(ok, F.when(email != "", email)).alias("email"), "errors")


def _fare(cls: Column, prefix: str) -> Column:
    return (F.when(cls == "business", F.col(f"{prefix}business_price"))
            .when(cls == "first", F.col(f"{prefix}first_price"))
            .otherwise(F.col(f"{prefix}economy_price")))


def with_legs(valid: DataFrame, flights: DataFrame) -> DataFrame:
    """Valid requests joined to their outbound (o_) and return (r_) flights.

    A leg draws its seats from a pool, here its flight.
    """
    cols = ["flight_id", "status", "departure_time", "available_seats", "economy_price",
            "business_price", "first_price", "airline_id"]
    o = flights.select(*[F.col(c).alias(f"o_{c}") for c in cols])
    r = flights.select(*[F.col(c).alias(f"r_{c}") for c in cols])
    j = (valid.join(o, valid["outbound_flight_id"] == o["o_flight_id"], "left")
         .join(r, valid["return_flight_id"] == r["r_flight_id"], "left"))
    return leg_terms(j.withColumns({"o_pool": F.col("o_flight_id"), "r_pool": F.col("r_flight_id")}))


def leg_terms(j: DataFrame) -> DataFrame:
    """Fares of both legs, and what is missing for them."""
    has_ret = F.col("return_flight_id").isNotNull()
    missing = F.col("o_flight_id").isNull() | (has_ret & F.col("r_flight_id").isNull())
    o_fare, r_fare = _fare(F.col("class_type"), "o_"), _fare(F.col("class_type"), "r_")
    no_class = o_fare.isNull() | (has_ret & r_fare.isNull())
    return j.withColumns({"has_ret": has_ret, "missing": missing, "o_fare": o_fare,
                          "r_fare": r_fare, "no_class": no_class})


def quote_fares(valid: DataFrame, flights: DataFrame) -> DataFrame:
    """Price each valid request: (outbound + return fare) x passengers for its cabin."""
    j = with_legs(valid, flights)
    err = F.when(F.col("missing"), "FLIGHT_NOT_FOUND").when(F.col("no_class"), "CLASS_UNAVAILABLE")
    ok = err.isNull()
    total = ((F.col("o_fare") + F.coalesce(F.col("r_fare"), F.lit(0))) * F.col("passengers"))
    return j.select("request_id",
                    F.when(ok, F.col("o_fare")).cast("decimal(10,2)").alias("outbound_fare"),
                    F.when(ok, F.col("r_fare")).cast("decimal(10,2)").alias("return_fare"),
                    F.when(ok, total).cast("decimal(12,2)").alias("total_amount"),
                    err.alias("error_code"))


def _departed(prefix: str) -> Column:
    return (F.col(f"{prefix}status").isin(*DEPARTED)
            | (F.col(f"{prefix}departure_time") <= F.col("requested_at")))


def settle_in_rounds(contended: DataFrame) -> DataFrame:
    """Decide contended candidates round by round with distributed prefix sums.

    In each round every contended leg of an undecided request gets two bounds on
    the seats left at its turn: a pessimistic one that counts every earlier
    request not yet refused, and an optimistic one that counts only earlier
    requests already accepted. A request whose legs all fit pessimistically is
    accepted; one with a leg that fails optimistically is refused. The earliest
    undecided request of any chain always settles, so rounds go on until none
    is left. Returns (request_id, accepted).
    """
    legs = (contended.where("o_contended").select(
        *ORDER, "passengers", F.col("o_pool").alias("pool"),
        F.col("o_available_seats").cast("long").alias("opening"))
        .unionByName(contended.where("r_contended").select(
            *ORDER, "passengers", F.col("r_pool").alias("pool"),
            F.col("r_available_seats").cast("long").alias("opening")))).checkpoint()
    status = contended.select("request_id", F.lit("U").alias("st")).checkpoint()
    while True:
        x = legs.join(status, "request_id")
        n = F.col("passengers").cast("long")
        x = (x.withColumn("pess", F.when(F.col("st") != "R", n).otherwise(F.lit(0).cast("long")))
             .withColumn("opt", F.when(F.col("st") == "A", n).otherwise(F.lit(0).cast("long"))))
        x = chunked_sums(x, "pool", ORDER, ["pess", "opt"], F.to_date("requested_at"))
        lo = F.col("opening") - (F.col("pess_sum") - F.col("pess"))
        hi = F.col("opening") - (F.col("opt_sum") - F.col("opt"))
        verdict = x.where(F.col("st") == "U").groupBy("request_id").agg(
            F.min((lo >= n).cast("int")).alias("sure"), F.max((hi < n).cast("int")).alias("fail"))
        verdict = verdict.select("request_id", F.when(F.col("fail") == 1, "R")
                                 .when(F.col("sure") == 1, "A").otherwise("U").alias("new"))
        status = (status.join(verdict, "request_id", "left")
                  .select("request_id", F.coalesce("new", "st").alias("st")).checkpoint())
        if status.where(F.col("st") == "U").limit(1).count() == 0:
            return status.select("request_id", (F.col("st") == "A").alias("accepted"))


def seats_taken(accepted: DataFrame) -> DataFrame:
    """One row per leg of the accepted requests: its pool, flight and party."""
    legs = [accepted.select(F.col(f"{p}_pool").alias("pool"), F.col(f"{p}_flight_id").alias("flight_id"), *ORDER, "passengers", "has_ret") for p in "or"]
    return legs[0].unionByName(legs[1].where("has_ret")).drop("has_ret")


def admit(valid: DataFrame, flights: DataFrame) -> DataFrame:
    """Accept or refuse each valid request against the seats left at its turn.

    Returns request_id, outcome, seats_after_outbound plus the legs, fares and
    party size used by later steps.
    """
    return admit_legs(with_legs(valid, flights))


def admit_legs(j: DataFrame) -> DataFrame:
    """Accept or refuse requests whose legs are known (see with_legs and admit).

    A leg's available_seats are those of its pool at the request's turn, were no
    other request of the batch accepted. They may grow from one request to the
    next, as when seats are returned, but never shrink within a pool.
    """
    checkpoint_dir(j.sparkSession)
    candidate = (~F.col("missing") & ~_departed("o_")
                 & ~(F.col("has_ret") & _departed("r_")) & ~F.col("no_class"))
    j = j.withColumn("candidate", candidate).checkpoint()
    cand = j.where("candidate")
    # Demand per pool over all candidates; a pool whose demand fits never refuses.
    asked = (cand.select(F.col("o_pool").alias("pool"), "passengers", F.col("o_available_seats").alias("seats"))
             .unionByName(cand.where("has_ret").select(F.col("r_pool").alias("pool"), "passengers",
                                                       F.col("r_available_seats").alias("seats"))))
    tight = (asked.groupBy("pool").agg(F.sum("passengers").alias("demand"), F.min("seats").alias("seats"))
             .where(F.col("demand") > F.col("seats")).select("pool"))
    tight_o = tight.select(F.col("pool").alias("o_pool"), F.lit(True).alias("o_contended"))
    tight_r = tight.select(F.col("pool").alias("r_pool"), F.lit(True).alias("r_contended"))
    c = (cand.join(tight_o, "o_pool", "left").join(tight_r, "r_pool", "left")
         .withColumn("o_contended", F.coalesce("o_contended", F.lit(False)))
         .withColumn("r_contended", F.coalesce("r_contended", F.lit(False)) & F.col("has_ret")))
    contended = c.where(F.col("o_contended") | F.col("r_contended")).checkpoint()
    refused = settle_in_rounds(contended).where(~F.col("accepted")).select("request_id")
    accepted = cand.select("request_id").join(refused, "request_id", "left_anti").withColumn(
        "accepted", F.lit(True))
    j = j.join(accepted, "request_id", "left").withColumn(
        "accepted", F.coalesce("accepted", F.lit(False))).checkpoint()
    # Seats before each request = opening minus accepted demand strictly earlier on that pool.
    takes = seats_taken(j.where("accepted"))
    probes = (j.where(F.col("o_flight_id").isNotNull()).select(
        F.col("o_pool").alias("pool"), *ORDER, F.lit("o").alias("leg"))
        .unionByName(j.where(F.col("r_flight_id").isNotNull()).select(
            F.col("r_pool").alias("pool"), *ORDER, F.lit("r").alias("leg"))))
    events = (takes.select("pool", *ORDER, F.col("passengers").cast("long").alias("take"),
                           F.lit(None).cast("string").alias("leg"))
              .unionByName(probes.select("pool", *ORDER, F.lit(0).cast("long").alias("take"),
                                         "leg")))
    # Running sum per pool in request order, chunked by request day so a hot
    # flight spreads over many window partitions; a probe sorts before its own take.
    events = events.withColumn("_tie", F.col("take"))
    run = chunked_prefix(events, "pool", [*ORDER, "_tie"], "take",
                         chunk_col=F.to_date("requested_at"))
    before = run.where(F.col("leg").isNotNull()).select(
        "request_id", "leg", F.col("csum").alias("taken"))
    ob = before.where("leg = 'o'").select("request_id", F.col("taken").alias("o_taken"))
    rb = before.where("leg = 'r'").select("request_id", F.col("taken").alias("r_taken"))
    j = j.join(ob, "request_id", "left").join(rb, "request_id", "left")
    o_left = F.col("o_available_seats") - F.col("o_taken")
    r_left = F.col("r_available_seats") - F.col("r_taken")
    n = F.col("passengers")
    outcome = (F.when(F.col("missing"), "FLIGHT_NOT_FOUND")
               .when(F.col("accepted"), "ACCEPTED")
               .when(_departed("o_"), "FLIGHT_DEPARTED")
               .when(o_left < n, "SEATS_UNAVAILABLE")
               .when(F.col("has_ret") & _departed("r_"), "FLIGHT_DEPARTED")
               .when(F.col("has_ret") & (r_left < n), "SEATS_UNAVAILABLE")
               .when(F.col("no_class"), "CLASS_UNAVAILABLE")
               .otherwise("SEATS_UNAVAILABLE"))
    after = F.when(F.col("o_flight_id").isNotNull(),
                   o_left - F.when(F.col("accepted"), n).otherwise(F.lit(0)))
    return j.select("*", outcome.alias("outcome"), after.cast("int").alias("seats_after_outbound"))


def match_customers(valid: DataFrame, customers: DataFrame, base_id: int) -> DataFrame:
    """Find or create each request's customer by phone and decide who may set an email.

    The lowest customer_id holding a phone matches; a phone new to the table
    creates one customer at its first request, with an id above base_id. An
    email is written only when non-empty, held by no other customer before the
    batch, and first claimed in the batch by this customer.
    """
    from tarmac.operators import merge

    r = valid.where("valid").select("request_id", "requested_at", "phone", "email")
    held = customers.groupBy("phone").agg(F.min("customer_id").alias("matched_id"))
    r = r.join(held, "phone", "left")
    new_phones = (r.where(F.col("matched_id").isNull())
                  .groupBy("phone").agg(F.min(F.struct(*ORDER)).alias("first")))
    new_phones = merge.assign_ids(
        new_phones.select("phone", F.col("first.requested_at").alias("requested_at"),
                          F.col("first.request_id").alias("request_id")),
        ORDER, base_id, "new_id")
    r = r.join(new_phones.select("phone", "new_id", F.col("request_id").alias("creator")),
               "phone", "left")
    r = r.withColumn("customer_id", F.coalesce("matched_id", "new_id")).withColumn(
        "created", F.coalesce(F.col("creator") == F.col("request_id"), F.lit(False)))
    owners = (customers.where(F.col("email").isNotNull()).groupBy("email")
              .agg(F.min("customer_id").alias("owner"), F.max("customer_id").alias("owner2")))
    claims = (r.where(F.col("email").isNotNull()).groupBy("email")
              .agg(F.min_by("customer_id", F.struct(*ORDER)).alias("claimant")))
    r = r.join(owners, "email", "left").join(claims, "email", "left")
    free = (F.col("owner").isNull()
            | ((F.col("owner") == F.col("customer_id")) & (F.col("owner2") == F.col("customer_id"))))
    email_set = F.coalesce(F.col("email").isNotNull() & free
                           & (F.col("claimant") == F.col("customer_id")), F.lit(False))
    # A later request for a phone created in this batch matches that new customer.
    return r.select("request_id", F.when(~F.col("created"), F.col("customer_id")).alias("matched_id"),
                    "created", email_set.alias("email_set"), "customer_id", "requested_at",
                    "phone", "email")


CODE_ALPHABET = "ABCDEFGHJKLMNPQRSTUVWXYZ23456789"  # booking-code symbols: no I, O, 0 or 1
_CODE_SPACE = 1 << 25
_CODE_MULT = 0x2F0F1E7  # odd, so n -> n * mult mod 2^25 is a bijection
_CODE_STEP = 0x1A2B3C5  # odd probe step
_PROBES = 10            # rounds of probing before the rest take free codes in order


def _code(x: Column) -> Column:
    digits = [F.substring(F.lit(CODE_ALPHABET), (F.shiftright(x, 5 * i) % 32 + 1).cast("int"), 1)
              for i in range(4, -1, -1)]
    return F.concat(F.lit("AG"), *digits)


def assign_booking_codes(requests: DataFrame, existing: DataFrame) -> DataFrame:
    """Unique, reproducible codes: AG + 5 symbols from a 32-symbol alphabet.

    A request's first candidate is id * odd constant mod 2^25; a candidate
    taken by a stored booking or by a lower request_id in the batch probes on
    by a fixed odd step. Requests that are left after some rounds, as when many
    ids share a remainder, are numbered and take the free codes in order: among
    as many codes as are taken or wanted, enough are free for all of them.
    Raises ValueError when the format has fewer codes left than requests.
    """
    from tarmac.operators import merge

    spark = requests.sparkSession
    checkpoint_dir(spark)
    taken = (existing.select(F.col("booking_code").alias("code"))
             .where(F.col("code").rlike(f"^AG[{CODE_ALPHABET}]{{5}}$")).distinct())
    pending = requests.select("request_id").distinct()
    needed = taken.count() + pending.count()
    if needed > _CODE_SPACE:
        raise ValueError("booking codes are used up: a longer format is needed")
    done = []
    for k in range(_PROBES):
        x = (F.pmod("request_id", F.lit(_CODE_SPACE)) * _CODE_MULT + k * _CODE_STEP) % _CODE_SPACE
        free = pending.withColumn("code", _code(x)).join(taken, "code", "left_anti")
        done.append(free.groupBy("code").agg(F.min("request_id").alias("request_id"))
                    .select("request_id", "code").checkpoint())
        taken = taken.unionByName(done[-1].select("code"))
        pending = pending.join(done[-1].select("request_id"), "request_id", "left_anti").checkpoint()
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, done)
    codes = spark.range(needed).select("id", _code(F.col("id") * _CODE_MULT % _CODE_SPACE).alias("code"))
    free = merge.number_within(codes.join(taken, "code", "left_anti"), [], ["id"], "_n")
    rest = merge.number_within(pending, [], ["request_id"], "_n").join(free, "_n").select("request_id", "code")
    return reduce(DataFrame.unionByName, [*done, rest])


def ticket_rows(accepted: DataFrame) -> DataFrame:
    """One row per passenger (body order, from 1) and leg of accepted requests."""
    v = F.col("v")
    pax = F.try_variant_get(v, "$.passengers", "array<variant>")
    legs = F.array(F.struct(F.lit("OUT").alias("leg"), F.col("o_flight_id").alias("flight_id"),
                            F.col("o_fare").alias("price"), F.col("o_airline_id").alias("airline_id")),
                   F.struct(F.lit("RET").alias("leg"), F.col("r_flight_id").alias("flight_id"),
                            F.col("r_fare").alias("price"), F.col("r_airline_id").alias("airline_id")))
    x = accepted.select("request_id", "requested_at", "class_type",
                        F.posexplode(pax).alias("pos", "p"), legs.alias("legs"))
    x = x.select("*", F.explode("legs").alias("l")).where(F.col("l.flight_id").isNotNull())
    p = F.col("p")
    passport = trim_all(J.string(p, "$.passport_no"))
    ptype = F.coalesce(_str(p, "$.passenger_type"), F.lit("adult"))
    nat = F.coalesce(_str(p, "$.nationality"), F.lit("Mongolian"))
    return x.select(
        "request_id", "requested_at", (F.col("pos") + 1).cast("int").alias("passenger_no"),
        F.col("l.leg").alias("leg"), F.col("l.flight_id").alias("flight_id"),
        F.col("l.price").cast("decimal(10,2)").alias("price"),
        F.col("l.airline_id").alias("airline_id"), "class_type",
        F.lit(20).alias("baggage_kg"), F.lit("issued").alias("status"),
        ptype.alias("passenger_type"), F.when(passport != "", passport).alias("passport_no"),
        _str(p, "$.last_name").alias("last_name"), _str(p, "$.first_name").alias("first_name"),
        real_date(_str(p, "$.birth_date")).alias("birth_date"), _str(p, "$.gender").alias("gender"),
        nat.alias("nationality"),
        F.when(_str(p, "$.passport_expiry") != "", real_date(_str(p, "$.passport_expiry")))
        .alias("passport_expiry"),
        _str(p, "$.meal_preference").alias("meal_preference"))


def number_tickets(rows: DataFrame, airlines: DataFrame, tickets: DataFrame) -> DataFrame:
    """Ticket numbers carrier-year-serial, continuing each carrier and year's highest serial."""
    from tarmac.operators import merge
    from tarmac.operators.common import small

    parts = F.split("ticket_number", "-")
    existing = (tickets.select(parts.getItem(0).alias("carrier"),
                               F.try_element_at(parts, F.lit(2)).try_cast("int").alias("year"),
                               F.try_element_at(parts, F.lit(-1)).try_cast("long").alias("serial"))
                .where(F.col("serial").isNotNull() & F.col("year").isNotNull())
                .groupBy("carrier", "year").agg(F.max("serial").alias("top")))
    r = rows.join(small(airlines.select("airline_id", F.col("iata_code").alias("carrier"))),
                  "airline_id", "left").withColumn("year", F.year("requested_at"))
    r = merge.number_within(r, ["carrier", "year"], ["requested_at", "request_id", "passenger_no", "leg"], "pos")
    r = r.join(existing, ["carrier", "year"], "left").withColumn(
        "serial", F.coalesce(F.col("top"), F.lit(-1)) + F.col("pos"))
    return r.withColumn("ticket_number", F.format_string("%s-%d-%04d", F.col("carrier"),
                                                         F.col("year"), F.col("serial"))
                        ).drop("pos", "top", "serial")
