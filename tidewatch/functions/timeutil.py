"""Time parsing, bucketing and formatting that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of report times in the receiver files, day first.
REPORT_TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_report_time(text, fmt: str = REPORT_TIME_FORMAT) -> Column:
    """Parse day-first report time text as UTC; anything else (null, empty, other layouts,
    impossible dates) gives null instead of failing under ANSI mode.

    An explicit +0000 offset is appended so the result does not depend on the session zone.
    """
    return F.try_to_timestamp(F.concat(_col(text), F.lit(" +0000")), F.lit(fmt + " Z"))


def epoch_minute(ts, bucket_seconds: int = 60) -> Column:
    """Clock bucket number: floor(unix seconds / bucket_seconds)."""
    return F.floor(F.unix_seconds(_col(ts)) / F.lit(bucket_seconds)).cast("bigint")


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def midpoint_ts(a, b) -> Column:
    """Timestamp halfway between two timestamps, to the microsecond."""
    micros = (F.unix_micros(_col(a)) + F.unix_micros(_col(b))) / F.lit(2)
    return F.timestamp_micros(F.floor(micros).cast("bigint"))


def utc_text(ts, micros: bool = False) -> Column:
    """A timestamp as UTC text ``yyyy-MM-dd HH:mm:ss``, with six decimals if ``micros``.

    The text is built from the seconds since 1970, so no session zone and none of its skipped or
    repeated hours can change it.
    """
    seconds = F.unix_seconds(_col(ts))
    of_day = F.pmod(seconds, F.lit(86400))
    text = F.format_string(
        "%s %02d:%02d:%02d", utc_day(ts).cast("string"), F.floor(of_day / 3600), F.floor(F.pmod(of_day, F.lit(3600)) / 60), F.pmod(of_day, F.lit(60))
    )
    text = F.concat(text, F.format_string(".%06d", F.pmod(F.unix_micros(_col(ts)), F.lit(1_000_000)))) if micros else text
    return F.when(seconds.isNotNull(), text)
