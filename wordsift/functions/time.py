"""Conversions between wall-clock UTC timestamps and instants, independent of the session time zone.

The input tables store times as ``TIMESTAMP_NTZ`` wall-clock values in UTC.
Streaming watermarks and windows need ``TIMESTAMP`` instants; casting would
apply the session time zone, so we go through microseconds since the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def ntz_to_instant(col: str) -> Column:
    """The instant of a UTC wall-clock ``TIMESTAMP_NTZ`` column."""
    return F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, {_EPOCH_NTZ}, `{col}`)"))


def instant_to_ntz(col: Column) -> Column:
    """The UTC wall-clock ``TIMESTAMP_NTZ`` of an instant."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), F.expr(_EPOCH_NTZ))
