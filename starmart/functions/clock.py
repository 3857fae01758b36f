"""Run times and load-time arithmetic on ``timestamp_ntz`` values.

Every timestamp in the warehouse is a ``timestamp_ntz`` holding UTC.  Run
times are passed in explicitly and turned into NTZ literals from text, so no
step depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label format of landed batches: the run time to the second, e.g. 20240701060000.
BATCH_LABEL_FORMAT = "%Y%m%d%H%M%S"


def parse_ts(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else \
            value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return dt.datetime.fromisoformat(value)


def ntz(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal for a UTC wall-clock time."""
    ts = parse_ts(value)
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def batch_label(run_ts: str | dt.datetime) -> str:
    """The batch folder label of a run: its UTC time as yyyyMMddHHmmss."""
    return parse_ts(run_ts).strftime(BATCH_LABEL_FORMAT)


def run_time(first: dt.datetime, index: Column) -> Column:
    """The time of daily run ``index`` of a schedule starting at ``first`` (``timestamp_ntz``)."""
    return from_epoch_micros(epoch_micros(ntz(first)) + index.cast("bigint") * DAY_US)


def daily_runs(first: str | dt.datetime, last: str | dt.datetime) -> tuple[dt.datetime, int]:
    """Start and number of a daily run schedule from ``first`` to ``last`` inclusive."""
    a, b = parse_ts(first), parse_ts(last)
    return a, (b - a).days + 1


DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz``, from its fields only.

    Spark's ``timestamp_diff`` on ``timestamp_ntz`` passes through the
    session time zone and shifts wall-clock times that fall in a
    daylight-saving gap; field arithmetic never does.
    """
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (F.unix_date(F.to_date(ts)).cast("bigint") * DAY_US
            + F.hour(ts).cast("bigint") * HOUR_US + F.minute(ts).cast("bigint") * 60_000_000
            + (seconds * 1_000_000).cast("bigint"))


def from_epoch_micros(us: Column) -> Column:
    """The ``timestamp_ntz`` that is ``us`` microseconds after 1970-01-01 00:00 (zone-free)."""
    day = F.date_from_unix_date(F.floor(us / F.lit(DAY_US)).cast("int"))
    rem = F.pmod(us, F.lit(DAY_US))
    hour = F.floor(rem / F.lit(HOUR_US)).cast("int")
    minute = F.floor(F.pmod(rem, F.lit(HOUR_US)) / F.lit(60_000_000)).cast("int")
    second = (F.pmod(rem, F.lit(60_000_000)) / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour, minute, second)


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` for ``timestamp_ntz`` columns, zone-free."""
    return epoch_micros(end) - epoch_micros(start)


def time_of_day_micros(ts: Column) -> Column:
    """Microseconds since midnight of a ``timestamp_ntz`` (from its fields)."""
    return (F.hour(ts).cast("bigint") * HOUR_US + F.minute(ts).cast("bigint") * 60_000_000
            + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint"))


def run_index(ts: Column, first: dt.datetime, runs: int) -> Column:
    """Index of the first daily run at or after ``ts`` (0 for ``ts`` up to the first run).

    Null for a ``ts`` after the last run.  A null ``ts`` maps to run 0, since
    every run's source holds the rows with no load time.  Runs fall at the
    same time of day, so the index is the number of days from the first run's
    date, plus one when ``ts`` is later in its day than the run time.  The
    expression is kept small because Catalyst copies it into every filter
    and projection that uses it.
    """
    first_tod = (first - first.replace(hour=0, minute=0, second=0, microsecond=0)) // dt.timedelta(microseconds=1)
    days = F.datediff(F.to_date(ts), F.lit(first.date().isoformat()).cast("date"))
    idx = F.greatest(days + (time_of_day_micros(ts) > F.lit(first_tod)).cast("int"), F.lit(0))
    idx = F.coalesce(idx, F.lit(0))
    return F.when(idx < runs, idx)


def hour_start(ts: Column) -> Column:
    """``ts`` truncated to the hour, staying ``timestamp_ntz`` (no time zone involved)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def day_instant(date: Column) -> Column:
    """A date as the ``timestamp`` instant of its UTC midnight (for event-time watermarks)."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * 86400)


def instant_day(ts: Column) -> Column:
    """The UTC calendar day of a ``timestamp`` instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
