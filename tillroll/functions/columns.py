"""Small column expressions with the exact semantics the reports need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_cancelled(invoice: Column | str = "InvoiceNo") -> Column:
    """True when the invoice number starts with upper-case 'C'.

    No trimming or case folding: ' C1' and 'c1' are not cancellations.  A null
    invoice number gives null, which every filter and count treats as false.
    """
    return _col(invoice).startswith("C")


def nan_to_null(c: Column | str) -> Column:
    """Turn a not-a-number double into null; Spark orders NaN above every number."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def elapsed_days(later: Column | str, earlier: Column | str) -> Column:
    """Whole elapsed 24-hour periods from ``earlier`` to ``later``, rounded down.

    Works on wall-clock (NTZ) timestamps without any zone conversion, so 23:00
    to 01:00 the next day is 0 days, not the calendar difference of 1.
    """
    micros = _micros_between(_col(later), _col(earlier))
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")


def _micros_between(later: Column, earlier: Column) -> Column:
    # The difference of two NTZ timestamps is a day-time interval; reading it back
    # as whole seconds plus a fraction avoids time-zone dependent conversions.
    interval = later - earlier
    seconds = (
        F.extract(F.lit("DAY"), interval).cast("bigint") * 86_400
        + F.extract(F.lit("HOUR"), interval).cast("bigint") * 3_600
        + F.extract(F.lit("MINUTE"), interval).cast("bigint") * 60
    )
    # SECOND carries the fractional part as decimal(8, 6).
    frac = F.extract(F.lit("SECOND"), interval)
    return seconds * 1_000_000 + (frac * 1_000_000).cast("bigint")


# Doubles are first fixed to nine decimals, which removes binary noise below that
# place, so a value that is a decimal tie (8570.415) rounds as a tie.
ROUNDING_DECIMAL = "decimal(38,9)"


def round_half_away(c: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals, halves away from zero, as a decimal would."""
    return F.round(_col(c).try_cast(ROUNDING_DECIMAL), places).cast("double")


def round_half_even(c: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals with halves to even (banker's rounding)."""
    return F.bround(_col(c).try_cast(ROUNDING_DECIMAL), places).cast("double")


def year_month(ts: Column | str = "InvoiceDate") -> Column:
    """Wall-clock 'yyyy-MM' of a timestamp; null stays null."""
    return F.date_format(_col(ts), "yyyy-MM")
