"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Enum domains in their declared order.
ROLES = ("ADMIN", "EVENT_PLANNER", "VENDOR", "CLIENT")
BOOKING_STATUSES = ("PENDING", "CONFIRMED", "COMPLETED", "CANCELLED")
PAYMENT_STATUSES = ("PENDING", "COMPLETED", "FAILED", "REFUNDED")
VENDOR_STATUSES = ("PENDING_APPROVAL", "APPROVED", "SUSPENDED")
TIERS = ("BRONZE", "SILVER", "GOLD", "PLATINUM")
PROFILE_KINDS = ("CLIENT", "EVENT_PLANNER")

# Collation for free-text search, grouping and equality: blind to case and accents.
CI_AI = "UNICODE_CI_AI"

DEFAULT_AS_OF = dt.datetime(2026, 11, 1, 0, 0, 0)


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first, last) -> Column:
    """First name, one space, last name; never trimmed."""
    return F.concat(col(first), F.lit(" "), col(last))


def split_name(name) -> tuple[Column, Column]:
    """Split at the first space: (first, rest); the rest is "" when there is no space."""
    parts = F.split(col(name), " ", 2)
    return parts.getItem(0), F.coalesce(F.get(parts, 1), F.lit(""))


def or_default(c, default) -> Column:
    """Falsy default: null, "" (for text) give `default`."""
    c = col(c)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(default)).otherwise(c)


def contains_ci(c, text: str) -> Column:
    """`text` occurs in `c`, ignoring case and accents; % and _ are literal."""
    return F.contains(F.collate(col(c), CI_AI), F.lit(text))


def equals_ci(c, text: str) -> Column:
    """`c` equals `text`, ignoring case and accents; spaces count."""
    return F.collate(col(c), CI_AI) == F.lit(text)


def ci_key(c) -> Column:
    """Grouping key that treats values equal ignoring case and accents as one."""
    return F.collate(col(c), CI_AI)


def to_fixed(x, digits: int) -> Column:
    """Round half away from zero on the exact binary value of a double.

    Spark's `round` works on the shortest decimal text of a double (1.005
    becomes 1.01) and `format_number` rounds ties to even (4.125 becomes
    4.12). A double is an exact decimal tie only when x * 2^(digits+1) is an
    integer; then `round` is exact. Otherwise `format_number`, which rounds
    the exact binary value, cannot meet a tie and agrees with half-up.
    Returns a double.
    """
    x = col(x)
    scaled = x * F.lit(float(2 ** (digits + 1)))
    exact_tie_safe = scaled == F.floor(scaled)
    via_text = F.regexp_replace(F.format_number(x, digits), ",", "").cast("double")
    return F.when(x.isNull(), F.lit(None).cast("double")) \
        .when(exact_tie_safe, F.round(x, digits)) \
        .otherwise(via_text)


def to_fixed_text(x, digits: int) -> Column:
    """`to_fixed` as text with exactly `digits` decimals (JS toFixed)."""
    return F.regexp_replace(F.format_number(to_fixed(x, digits), digits), ",", "")


def round_half_up(x) -> Column:
    """JS Math.round: floor(x + 0.5), as a double."""
    return F.floor(col(x) + F.lit(0.5)).cast("double")


def page_count(total, limit: int) -> Column:
    """ceil(total / limit) as a long."""
    return F.ceil(col(total) / F.lit(limit)).cast("long")


def number_text(x) -> Column:
    """A double in shortest round-trip decimal form, with no exponent and no
    trailing '.0' (900 -> '900', 950.5 -> '950.5', 1e7 -> '10000000')."""
    x = col(x)
    text = F.abs(x).cast("string")
    mantissa = F.split_part(text, F.lit("E"), F.lit(1))
    power = F.coalesce(F.split_part(text, F.lit("E"), F.lit(2)).try_cast("int"), F.lit(0))
    whole, part = (F.split_part(mantissa, F.lit("."), F.lit(i)) for i in (1, 2))
    digits = F.concat(whole, part)
    point = F.length(whole) + power  # digits before the decimal point
    left = F.when(point <= 0, F.lit("0")).otherwise(F.rpad(F.substring(digits, F.lit(1), point), point, "0"))
    right = F.when(point <= 0, F.concat(F.repeat(F.lit("0"), -point), digits)).otherwise(
        F.substring(digits, point + 1, F.length(digits)))
    shown = F.regexp_replace(F.concat(left, F.lit("."), right), "\\.?0*$", "")
    return F.when(F.isnan(x) | (F.abs(x) == float("inf")), x.cast("string")).otherwise(
        F.concat(F.when(x < 0, "-").otherwise(""), shown))


def price_range(lo, hi) -> Column:
    """'$<min> - $<max>', or 'No services' when there is no price."""
    return F.when(col(lo).isNull(), F.lit("No services")).otherwise(
        F.concat(F.lit("$"), number_text(lo), F.lit(" - $"), number_text(hi)))


def enum_rank(c, values) -> Column:
    """Sort key of an enum value in declared order (0 when outside the domain)."""
    return F.array_position(F.array(*[F.lit(v) for v in values]), col(c))


def gateway_status(c) -> Column:
    """Map a gateway status word to a payment status, ignoring case."""
    low = F.lower(col(c))
    return (F.when(low == "success", F.lit("COMPLETED"))
            .when(low.isin("failed", "fail"), F.lit("FAILED"))
            .when(low == "pending", F.lit("PENDING"))
            .otherwise(F.lit("FAILED")))


def leading_int(text) -> Column:
    """Leading integer of a text (optional sign, then digits), like parseInt: '4.7' -> 4."""
    digits = F.regexp_extract(col(text), r"^[+-]?[0-9]+", 0)
    return F.when(digits == "", None).otherwise(digits).try_cast("int")


def start_of_day(ts) -> Column:
    return F.date_trunc("day", col(ts))


def ts_lit(value: dt.datetime | str) -> Column:
    """A timestamp literal in the session zone (UTC)."""
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def months_before_clamped(ts: Column, months: int) -> Column:
    """Same day `months` earlier, clamped to the end of a shorter month; time kept."""
    return ts - F.make_interval(F.lit(0), F.lit(months))


def months_before_rolled(ts: Column, months: int) -> Column:
    """Same day `months` earlier; a day the target month lacks rolls forward
    (Feb 29 - 12 months is Mar 1), as JS Date.setMonth does. Time kept."""
    clamped = months_before_clamped(ts, months)
    overflow = F.dayofmonth(ts) - F.dayofmonth(clamped)
    return clamped + F.make_interval(F.lit(0), F.lit(0), F.lit(0), overflow)
