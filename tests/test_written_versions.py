"""New table versions keep the declared rules: no job that writes one adds a fault."""

import os

import pytest

from tarmac.operators.quality import check_constraints
from tarmac.plans import changes, tables
from tarmac.sources.tables import DOMAIN_TABLES, read_table, table_path


@pytest.mark.parametrize("job, added", [
                                        (tables.seed_flight_schedule, "flights"), (changes.insert_missing_flights, "flights")])
def test_written_versions_hold_the_rules(spark, data_dir, tmp_dir, job, added):
    rows = job(spark, data_dir, out_dir=tmp_dir).collect()
    stored = {n: read_table(spark, data_dir, n) for n in DOMAIN_TABLES}
    new = stored | {n: read_table(spark, tmp_dir, n) for n in DOMAIN_TABLES if os.path.exists(table_path(tmp_dir, n))}
    expected = sum(r.created for r in rows) if added == "customers" else len(rows)
    assert new[added].count() == stored[added].count() + expected
    faults = [{tuple(r) for r in check_constraints(t).collect()} for t in (stored, new)]
    assert faults[1] - faults[0] == set()
    if added == "tickets":
        seats = [t["flights"].agg({"available_seats": "sum"}).first()[0] for t in (stored, new)]
        assert seats[0] - seats[1] == len(rows) and (len(rows) == 0) == (new["flights"].exceptAll(stored["flights"]).count() == 0)
