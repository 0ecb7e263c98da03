"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargoledger import config

# Leading or trailing Unicode whitespace (tabs, no-break spaces included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_ISO_STAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
_US_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Trim leading and trailing Unicode whitespace; ``trim`` alone leaves tabs."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def blank_to_null(c) -> Column:
    c = _col(c)
    return F.when(c != "", c)


def loose_job_key(c) -> Column:
    """True when the untrimmed key starts like a job reference (1-3 letters, a digit)."""
    c = _col(c)
    return c.isNotNull() & c.rlike(config.LOOSE_JOB_PATTERN)


def strict_job_key(c) -> Column:
    """The trimmed key when it is one letter and six or more digits, else NULL."""
    t = strip(c)
    return F.when(t.rlike(config.STRICT_JOB_PATTERN), t)


def lenient_timestamp(c) -> Column:
    """Trimmed text as yyyy-MM-dd[ HH:mm:ss], else MM/dd/yyyy, else NULL."""
    t = strip(c)
    iso = F.when(t.rlike(_ISO_STAMP), t).try_cast("timestamp_ntz")
    us = F.when(
        t.rlike(_US_DATE),
        F.concat(F.substring(t, 7, 4), F.lit("-"), F.substring(t, 1, 2), F.lit("-"), F.substring(t, 4, 2)),
    ).try_cast("timestamp_ntz")
    return F.coalesce(iso, us)


def is_unparsed_date(c) -> Column:
    """A cell that holds text but is not a usable date."""
    t = strip(c)
    return _col(c).isNotNull() & (t != "") & lenient_timestamp(c).isNull()


def plain_decimal(c, precision: int = 38, scale: int = 10) -> Column:
    """Trimmed text read as a plain decimal number, rounded half to even, else NULL ('18,250.50' is NULL)."""
    t = strip(c)
    # Casting text rounds half up, so it keeps all the places there is room for.
    exact = F.when(t.rlike(_PLAIN_NUMBER), t).try_cast(f"decimal(38,{38 - precision + scale})")
    return F.bround(exact, scale).try_cast(f"decimal({precision},{scale})")


def plain_double(c) -> Column:
    return plain_decimal(c).cast("double")


def truncated_count(c) -> Column:
    """Plain decimal truncated toward zero; bad, missing or out of range gives 0."""
    return F.coalesce(plain_decimal(c).try_cast("bigint"), F.lit(0).cast("bigint"))


def month_start(ts) -> Column:
    return F.trunc(_col(ts).cast("date"), "month")


def month_label(ts) -> Column:
    """Three-letter English month, a space, the year: 'Jan 2024'."""
    return F.date_format(_col(ts).cast("date"), "MMM yyyy")


def sum0(c) -> Column:
    """Sum where NULL values count as 0 and a sum over nothing is 0."""
    return F.coalesce(F.sum(c), F.lit(0))


def money(c, scale: int = 2) -> Column:
    return _col(c).cast(f"decimal(38,{scale})")


def round_money(c) -> Column:
    """Round half to even at 2 places, on decimals (never on binary floats)."""
    return F.bround(_col(c), 2).cast("decimal(38,2)")


def per_container(total, n) -> Column:
    """total / n rounded half-even to cents; a zero divisor gives NULL."""
    return F.bround(F.try_divide(_col(total).cast("decimal(38,10)"), _col(n)), 2).cast("decimal(38,2)")


def quotient(part, whole) -> Column:
    """part / whole, rounded half-even to 2 places from the exact quotient; a zero divisor gives NULL."""
    scaled = F.abs(_col(part)).cast("decimal(34,2)") * F.lit(100).cast("decimal(3,0)")
    divisor = F.nullif(F.abs(_col(whole)).cast("decimal(30,2)"), F.lit(0).cast("decimal(30,2)"))
    rest = scaled % divisor
    down = ((scaled - rest) / divisor).cast("decimal(30,0)")
    up = (2 * rest > divisor) | ((2 * rest == divisor) & (down % 2 == 1))
    sign = F.when((_col(part) < 0) == (_col(whole) < 0), 1).otherwise(-1)
    return (sign * (down + F.when(up, 1).otherwise(0)) / 100).cast("decimal(38,2)")


def percent(part, whole) -> Column:
    """100 * part / whole, rounded half-even to 2 places from the exact quotient; a zero divisor gives NULL."""
    return quotient(_col(part).cast("decimal(30,2)") * F.lit(100).cast("decimal(3,0)"), whole)


def unique_names(labels: list[str], taken: tuple[str, ...] = ()) -> list[str]:
    """A column name for each label, different from all others whatever their case.

    A label that differs from an earlier name only in case, or not at all, gets the
    next free number appended.
    """
    used, names = {t.casefold() for t in taken}, []
    for label in labels:
        name, n = label, 1
        while name.casefold() in used:
            n += 1
            name = f"{label}_{n}"
        used.add(name.casefold())
        names.append(name)
    return names


def cents(amount) -> Column:
    """Amount in whole cents, rounded half-even; NULL counts as 0."""
    a = F.coalesce(_col(amount).cast("decimal(38,6)"), F.lit(0).cast("decimal(38,6)"))
    return F.bround(a * 100, 0).cast("bigint")


def share_cents(total_cents, position, parts) -> Column:
    """Whole-cent share of ``total_cents`` at 1-based ``position`` of ``parts``.

    Every share gets |c| div n cents; the first |c| mod n shares get one more;
    the sign follows the amount.  Shares add back to the total exactly.
    """
    c = _col(total_cents)
    p = _col(position)
    n = _col(parts)
    mag = F.abs(c)
    base = F.floor(mag.cast("decimal(38,0)") / n.cast("decimal(10,0)")).cast("bigint")
    extra = F.when(p <= F.pmod(mag, n.cast("bigint")), F.lit(1)).otherwise(F.lit(0))
    sign = F.when(c < 0, F.lit(-1)).otherwise(F.lit(1))
    return sign * (base + extra)


def cents_to_money(c) -> Column:
    return (_col(c).cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")


def split_share(amount, position, parts) -> Column:
    """The decimal(18,2) share of ``amount`` at ``position`` of ``parts`` equal parts."""
    return cents_to_money(share_cents(cents(amount), position, parts))


def share_bounds(amount, parts) -> Column:
    """Per line, the two possible shares of ``amount`` over ``parts`` and where they switch.

    Returns struct(low, high, extra): shares at positions 1..extra are ``high``,
    the rest ``low``.  Computing this once per line leaves only a comparison for
    each (line, container) row.
    """
    c = cents(amount)
    n = _col(parts).cast("bigint")
    mag = F.abs(c)
    base = F.floor(mag.cast("decimal(38,0)") / n.cast("decimal(20,0)")).cast("bigint")
    sign = F.when(c < 0, F.lit(-1)).otherwise(F.lit(1))
    return F.struct(
        cents_to_money(sign * base).alias("low"),
        cents_to_money(sign * (base + 1)).alias("high"),
        F.pmod(mag, n).alias("extra"),
    )


def pick_share(bounds, position) -> Column:
    """The share at 1-based ``position`` from :func:`share_bounds`."""
    b = _col(bounds)
    return F.when(_col(position) <= b["extra"], b["high"]).otherwise(b["low"])


def split_shares(amount, parts) -> Column:
    """All ``parts`` shares of ``amount`` as an array, first share first."""
    c = cents(amount)
    n = _col(parts)
    return F.transform(F.sequence(F.lit(1), n), lambda p: split_share_from_cents(c, p, n))


def split_share_from_cents(c, p, n) -> Column:
    return cents_to_money(share_cents(c, p, n))


def container_pairs(container_list) -> Column:
    """Parse a hand-typed container list into an ordered array of (container, container_size).

    ';' counts as ','; tokens are trimmed; empty and 'nan' tokens drop.  The number
    is the text before the first '('; the size runs from there to the next ')' or
    the end ('' without a '(').  Tokens without a number drop; repeats stay.
    """
    tokens = F.split(F.regexp_replace(_col(container_list), ";", ","), ",")
    tokens = F.filter(
        F.transform(tokens, lambda t: strip(t)),
        lambda t: (t != "") & (F.lower(t) != "nan"),
    )
    pairs = F.transform(
        tokens,
        lambda t: F.struct(
            strip(F.substring_index(t, "(", 1)).alias("container"),
            F.when(F.instr(t, "(") > 0, strip(F.regexp_extract(t, r"\(([^)]*)", 1)))
            .otherwise(F.lit(""))
            .alias("container_size"),
        ),
    )
    return F.filter(pairs, lambda p: p["container"] != "")


def placeholder_pairs() -> Column:
    return F.array(
        F.struct(F.lit(config.NO_CONTAINER).alias("container"), F.lit("").alias("container_size"))
    )


def containers_or_placeholder(container_list) -> Column:
    """Parsed containers, or the single placeholder when none is listed."""
    pairs = container_pairs(container_list)
    return F.when(F.coalesce(F.size(pairs), F.lit(0)) > 0, pairs).otherwise(placeholder_pairs())


def normalized_code(c) -> Column:
    """Charge code trimmed and upper-cased; a missing code reads 'NAN'."""
    return F.coalesce(F.upper(strip(c)), F.lit("NAN"))


def format_money(c) -> Column:
    """Money as text with thousands separators and two places, for messages: 1,234.50."""
    return F.format_number(_col(c).cast("decimal(38,2)"), 2)


def reconcile_message(difference, balanced) -> Column:
    """A one-line reconciliation verdict for reports and logs."""
    return F.when(_col(balanced), F.lit("Balanced: allocated plus unmatched equals the source")).otherwise(
        F.concat(F.lit("Out of balance by "), format_money(difference))
    )
