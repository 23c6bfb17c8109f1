"""Zone-free conversions between local date-times (TIMESTAMP_NTZ) and instants (TIMESTAMP).

Log times carry no zone. Reading them as UTC instants gives hour windows aligned to the clock
hours of the log and makes event-time watermarks available, with no daylight-saving gaps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a local date-time, from its calendar fields
    alone (arithmetic on TIMESTAMP_NTZ would pass through the session time zone)."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def ntz_as_utc_instant(ts: Column) -> Column:
    """The instant at which a local date-time occurs in UTC."""
    return F.timestamp_seconds(ntz_seconds(ts))


def utc_instant_as_ntz(ts: Column) -> Column:
    """The UTC wall-clock date-time of an instant."""
    return F.timestamp_add("SECOND", F.unix_seconds(ts), _epoch())


def ntz_hour_as_utc_instant(ts: Column) -> Column:
    """The clock hour containing a local date-time, as the UTC instant of that hour's start
    (``date_trunc`` on TIMESTAMP_NTZ would pass through the session time zone)."""
    return F.timestamp_seconds(F.floor(ntz_seconds(ts) / 3600) * 3600)
