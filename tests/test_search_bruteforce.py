"""Flight and airport search against plain-Python versions that compare every pair."""

import datetime as dt
import re

from tarmac.plans import airports as P_air
from tarmac.sources.tables import read_table


def test_autocomplete_matches_brute_force_on_logged_terms(spark, data_dir):
    D = data_dir
    P_ = P_air
    aps = [r.asDict() for r in read_table(spark, D, "airports").collect()]
    terms = [(r.request_id, r.term, r.result_limit) for r in P_._valid_terms(spark, D).collect()]
    def grams(s):
        out = set()
        for w in re.findall(r"[^\W_]+", s.lower()):
            p = "  " + w + " "; out |= {p[i:i+3] for i in range(len(p)-2)}
        return out
    AG = {a["airport_id"]: (grams(a["city"]), grams(a["name"])) for a in aps}
    def like(text, pat):  # SQL LIKE with % and _ wildcards, case-insensitive, backslash literal
        rx = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in pat.lower())
        return re.fullmatch(rx, text.lower(), re.S) is not None
    def score(t, a):
        tg = grams(t); cg, ng = AG[a["airport_id"]]
        def sim(g):
            if not tg or not g: return 0.0, 0, 0
            sh = len(tg & g); un = len(tg | g); return sh / un, sh, un
        cs, csh, cun = sim(cg); ns, nsh, nun = sim(ng)
        vals = []
        if like(a["iata_code"], t): vals.append(1.0)
        if like(a["iata_code"], t + "%"): vals.append(0.9)
        if like(a["city"], t + "%"): vals.append(0.85)
        if like(a["city"], "%" + t + "%"): vals.append(0.7)
        if like(a["name"], "%" + t + "%"): vals.append(0.65)
        if cun and csh * 100 >= 15 * cun: vals.append(cs)
        if nun and nsh * 100 >= 20 * nun: vals.append(ns * 0.8)
        return max(vals) if vals else None
    cache = {}
    exp = {}
    for rid, t, lim in terms:
        if t not in cache:
            sc = [(score(t, a), a) for a in aps]
            cache[t] = sorted([(-s, a["city"], a["airport_id"]) for s, a in sc if s is not None])
        exp[rid] = [x[2] for x in cache[t][:lim]]
    got = {}
    for r in P_.autocomplete_airports(spark, D).orderBy("request_id", "rank").collect():
        got.setdefault(r.request_id, []).append(r.airport_id)
    exp = {k: v for k, v in exp.items() if v}
    assert got == exp
