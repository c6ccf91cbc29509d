"""Scalar expressions shared by the reconciliation and its reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the reconciliation table.
MATCHED = "matched"
WEB_ONLY = "ga4_only"
CRM_ONLY = "sf_only"

GCLID_MATCHED = "gclid_matched"
GCLID_WEB_ONLY = "gclid_in_ga4_only"
GCLID_CRM_ONLY = "gclid_in_sf_only"
GCLID_MISMATCH = "gclid_mismatch"
NO_GCLID = "no_gclid"
GCLID_LOST_IN_CRM = "gclid_lost_in_sf"

TEST_USER = "test_user_internal"
CANCELLED_STAGE = "Cancelled"

REASON_TEST = "Test Booking"
REASON_LOW_VALUE = "Low Value (Possible Fraud)"
REASON_UNKNOWN = "Unknown - Needs Investigation"
LOW_VALUE_THRESHOLD = 100

MICROS_PER_MINUTE = 60_000_000
_EPOCH_NTZ = dt.datetime(1970, 1, 1)


def parse_compact_date(col: Column) -> Column:
    """``yyyyMMdd`` text to a date."""
    return F.to_date(col.cast("string"), "yyyyMMdd")


def from_epoch_micros(col: Column) -> Column:
    """Epoch microseconds to an instant."""
    return F.timestamp_micros(col)


def epoch_micros_of_utc_wall_time(col: Column) -> Column:
    """Microseconds since the epoch of a naive timestamp read as UTC wall time.

    Computed as a difference of naive timestamps, so the session time zone plays no part.
    """
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), col)


def utc_wall_time_of_epoch_micros(col: Column) -> Column:
    """Naive UTC wall time of an epoch-microsecond instant (inverse of the function above)."""
    return F.timestamp_add("MICROSECOND", col, F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def floor_div(numerator: Column, divisor: int) -> Column:
    """Integer division rounding toward negative infinity, exact for any long."""
    exact_multiple = numerator - F.pmod(numerator, F.lit(divisor))
    return F.call_function("div", exact_multiple, F.lit(divisor))


def minute_index_of_micros(micros: Column) -> Column:
    """Minute boundaries passed since the epoch: floor(micros / one minute)."""
    return floor_div(micros, MICROS_PER_MINUTE)


def minute_index_of_utc_wall_time(ts: Column) -> Column:
    """Minute boundaries passed since the epoch for a naive timestamp read as UTC."""
    return F.timestamp_diff(
        "MINUTE", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), F.date_trunc("minute", ts)
    )


def sync_lag_minutes(web_micros: Column, crm_created: Column) -> Column:
    """Minute boundaries crossed from the web event instant to the CRM creation time.

    Signed (negative when the CRM record is older) and NULL if either side is NULL.  Counting
    boundaries rather than whole elapsed minutes means 10:00:50 -> 10:01:10 gives 1.
    """
    return minute_index_of_utc_wall_time(crm_created) - minute_index_of_micros(web_micros)


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """numerator * 100 / denominator in double precision, rounded half away from zero to 2 places.

    The scaled value is rounded to a whole number and divided back, which rounds the double
    that was actually computed (1.005 stays 1.0) instead of its shortest decimal text.
    NULL when the denominator is NULL or zero.
    """
    pct = F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double"))
    return round_2(pct)


def round_2(value: Column) -> Column:
    """Round a double half away from zero to two places, as ``round(x * 100) / 100``."""
    return F.round(value * F.lit(100.0)) / F.lit(100.0)


def share_percent(part: Column, whole: Column) -> Column:
    """part / whole * 100 rounded to two places; NULL when the whole is NULL or zero."""
    return round_2(F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0))


def exact_money_sum(col: Column) -> Column:
    """Sum of money values exact to the cent: added as decimals, returned as a double.

    Double sums depend on the order rows arrive in; decimal sums do not.  Values of 1e20 and more
    don't fit and are added as doubles.  NULLs are skipped and the sum of no values is NULL.
    """
    fits = F.abs(col) < F.lit(1e20)
    exact = F.sum(F.when(fits, col).cast("decimal(24,2)")).cast("double")
    huge = F.sum(F.when(~fits, col))
    return F.coalesce(exact + huge, exact, huge)


def is_test_user(user: Column, test_user: str = TEST_USER) -> Column:
    """True for the internal QA browser id (exact match); false for any other id or NULL."""
    return user.eqNullSafe(F.lit(test_user))


def classify_match(web_key: Column, crm_key: Column) -> Column:
    """'matched', 'ga4_only' or 'sf_only' by which keys are present; NULL when neither is."""
    return (
        F.when(web_key.isNotNull() & crm_key.isNotNull(), F.lit(MATCHED))
        .when(web_key.isNotNull(), F.lit(WEB_ONLY))
        .when(crm_key.isNotNull(), F.lit(CRM_ONLY))
    )


def classify_click_id(web_id: Column, crm_id: Column) -> Column:
    """Fate of the ad click id between the two systems (exact comparison)."""
    return (
        F.when(web_id == crm_id, F.lit(GCLID_MATCHED))
        .when(web_id.isNotNull() & crm_id.isNull(), F.lit(GCLID_WEB_ONLY))
        .when(web_id.isNull() & crm_id.isNotNull(), F.lit(GCLID_CRM_ONLY))
        .when(web_id != crm_id, F.lit(GCLID_MISMATCH))
        .otherwise(F.lit(NO_GCLID))
    )


def classify_unmatched_reason(
    is_test: Column, value: Column, threshold: float = LOW_VALUE_THRESHOLD
) -> Column:
    """Likely reason a web purchase has no CRM record; the first rule that applies wins."""
    return (
        F.when(is_test, F.lit(REASON_TEST))
        .when(value < F.lit(threshold), F.lit(REASON_LOW_VALUE))
        .otherwise(F.lit(REASON_UNKNOWN))
    )


def _as_utc(value: dt.datetime) -> dt.datetime:
    return value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value.astimezone(dt.timezone.utc)


def instant_literal(value: dt.datetime) -> Column:
    """A timestamp (instant) literal; a naive ``value`` is read as UTC.  Independent of the session zone."""
    delta = _as_utc(value) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return from_epoch_micros(F.lit(micros))


def utc_wall_time_literal(value: dt.datetime) -> Column:
    """A naive timestamp literal holding the UTC wall time of ``value`` (naive values are taken as is)."""
    wall = _as_utc(value).replace(tzinfo=None)
    return F.to_timestamp_ntz(F.lit(wall.strftime("%Y-%m-%d %H:%M:%S.%f")))
