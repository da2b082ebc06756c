"""Builders of small typed tables for tests."""

import datetime as dt
from decimal import Decimal

from tarmac.sources.tables import columns, schema

T0 = dt.datetime(2026, 6, 1)


def table(spark, name, rows):
    """A table with the declared schema; unspecified columns take defaults or placeholders."""
    cols = columns(name)
    full = []
    for r in rows:
        rec = []
        for c, t, nullable, default in cols:
            if c in r:
                rec.append(r[c])
            elif default is not None:
                rec.append(Decimal(default) if t.startswith("money") else default)
            elif c in ("created_at", "updated_at", "issued_at", "paid_at", "changed_at",
                       "booking_date", "requested_at", "received_at"):
                rec.append(T0)
            else:
                rec.append(None)
        full.append(tuple(rec))
    return spark.createDataFrame(full, schema(name))
