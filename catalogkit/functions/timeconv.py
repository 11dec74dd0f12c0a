"""Conversions between time-zone-free timestamps and instants.

The catalog's times are recorded without a zone and mean UTC. Streaming
watermarks need instants (``TIMESTAMP``), so event times are converted to
the instant whose UTC wall clock they are, and back the same way for output,
by plain arithmetic on their fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_DAY_MICROS = 86_400_000_000


def _epoch_day():
    return F.lit("1970-01-01").cast("date")


def ntz_micros(c) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-free timestamp read as UTC.

    Computed from its date and time-of-day fields, which carry no zone, so
    neither the session zone nor its daylight-saving gaps play a part.
    """
    col = F.col(c) if isinstance(c, str) else c
    days = F.datediff(F.to_date(col), _epoch_day()).cast("bigint")
    minutes = (F.hour(col) * 60 + F.minute(col)).cast("bigint")
    second_micros = (F.extract(F.lit("SECOND"), col) * 1_000_000).cast("bigint")
    return days * _DAY_MICROS + minutes * 60_000_000 + second_micros


def ntz_to_instant(c) -> Column:
    """The UTC instant of a zone-free timestamp."""
    return F.timestamp_micros(ntz_micros(c))


def instant_to_ntz(c) -> Column:
    """The zone-free UTC wall-clock time of an instant."""
    col = F.col(c) if isinstance(c, str) else c
    micros = F.unix_micros(col)
    days = F.floor(micros / F.lit(_DAY_MICROS)).cast("bigint")
    rest = micros - days * _DAY_MICROS
    date = F.date_add(_epoch_day(), days.cast("int"))
    hours = F.floor(rest / F.lit(3_600_000_000)).cast("int")
    minutes = F.floor((rest % 3_600_000_000) / F.lit(60_000_000)).cast("int")
    seconds = ((rest % 60_000_000).cast("decimal(18,0)") / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date), hours, minutes, seconds)


def ntz_diff_micros(start, end) -> Column:
    """``end - start`` in microseconds for zone-free timestamps, with no zone involved."""
    return ntz_micros(end) - ntz_micros(start)
