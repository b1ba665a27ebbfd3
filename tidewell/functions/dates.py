"""Strict parsing of date text.

Accepted: 'YYYY-MM-DD', optionally followed by ' 00:00:00', after trimming
Unicode white space, naming a real calendar day.  Anything else (other
layouts, month 13, 30 February, empty text) yields NULL, which callers use
to route the row to quarantine.  The check is explicit arithmetic rather
than a lenient parser, so it behaves the same on every Spark version.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tidewell.functions.labels import trim_unicode

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$"


def parse_date_text(c: Column | str) -> Column:
    """DATE for valid text, NULL otherwise (never raises)."""
    text = trim_unicode(F.col(c) if isinstance(c, str) else c)
    shaped = text.rlike(_DATE_TEXT)
    year = F.substring(text, 1, 4).cast("int")
    month = F.substring(text, 6, 2).cast("int")
    day = F.substring(text, 9, 2).cast("int")
    month_ok = month.between(1, 12)
    first = F.make_date(year, month, F.lit(1))
    day_ok = (day >= 1) & (day <= F.dayofmonth(F.last_day(first)))
    valid = shaped & (year >= 1)
    # Each stage only evaluates the next once the previous one holds, so
    # the casts and make_date never see malformed input.
    return F.when(valid, F.when(month_ok, F.when(day_ok, F.make_date(year, month, day))))


def seconds_of(timestamp: str) -> Column:
    """Seconds from 1970 to a time without a zone, whatever the session's zone."""
    day = F.datediff(F.col(timestamp).cast("date"), F.lit("1970-01-01").cast("date"))
    return day * 86400.0 + F.hour(timestamp) * 3600 + F.minute(timestamp) * 60 + F.extract(F.lit("SECOND"), F.col(timestamp)).cast("double")
