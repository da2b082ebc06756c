"""Time literals that mean the same on every machine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc(value: dt.datetime) -> Column:
    """A timestamp literal; a datetime without a zone is UTC, not the machine's own zone."""
    return F.lit(value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc))
