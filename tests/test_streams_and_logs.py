import json
import os

import pyarrow.parquet as pq
from tarmac.operators import logs as G
from tarmac.sources.tables import read_table
from tests.helpers import table


def _split(src, folder, parts, rows_from_end=0):
    """Write a table's rows as several files in shuffled order to mimic arrival in batches."""
    t = pq.read_table(src)
    n = t.num_rows
    idx = list(range(n))
    idx = idx[::-1] if rows_from_end else idx
    os.makedirs(folder, exist_ok=True)
    size = (n + parts - 1) // parts
    for i in range(parts):
        chunk = t.take(idx[i * size:(i + 1) * size])
        pq.write_table(chunk, os.path.join(folder, f"part-{i:03d}.parquet"))


def test_redaction_at_any_depth(spark):
    # Credentials and identity numbers below are made up for the test.
    bodies = [
        {"username": "a", "password": "x", "nested": [{"passport_no": "E1", "keep": 1}],
         "deep": {"register_no": "R", "Password": "kept"}},
        None, "{not json", {"authorization": "t"}]
    log = table(spark, "api_requests", [
        {"request_id": i, "kind": "login", "client_ip": "1", "body": b if isinstance(b, str) or b is None
         else json.dumps(b)} for i, b in enumerate(bodies)])
    got = {r.request_id: (r.body_redacted, r.removed) for r in G.redact_pii(log).collect()}
    assert json.loads(got[0][0]) == {"username": "a", "nested": [{"keep": 1}],
                                     "deep": {"Password": "kept"}}
    assert got[0][1] == 3 and got[1] == (None, 0) and got[2] == (None, 0)
    assert json.loads(got[3][0]) == {} and got[3][1] == 1
