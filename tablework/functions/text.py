"""Column expressions shared by the jobs.

All of them are built from Spark SQL built-ins, so they stay inside whole-stage code
generation and run on the JVM next to the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field after a separating comma: either a double-quoted field (a doubled quote
# inside stands for one quote) that ends at the next comma or the end of the line, or any
# run of non-comma characters.  The line is prefixed with a comma so that every match
# starts with one and no match is ever empty.  Nothing is tried twice, so a field may be of
# any length.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
_QUOTED = r'^"[^"]*+(?:""[^"]*+)*+"\z'
_INT_TEXT = r"^-?[0-9]+\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def drop_trailing_cr(c: Column) -> Column:
    """The line without one trailing carriage return (files written with CRLF endings)."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def unquote_field(f: Column) -> Column:
    """Remove enclosing double quotes from one CSV field and collapse doubled quotes."""
    inner = f.substr(F.lit(2), F.length(f) - 2)
    return F.when(f.startswith('"') & f.rlike(_QUOTED), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)


def csv_fields(line: Column) -> Column:
    """Split one CSV line into ``array<string>``: comma separator, optional double quotes.

    A field enclosed in double quotes may hold commas; the quotes are removed and a
    doubled quote inside becomes one.  An empty line gives one empty field.  Lines without
    any quote, which are most, are simply split at their commas.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    return F.when(line.contains('"'), F.transform(raw, unquote_field)).otherwise(F.split(line, ","))


def is_int32_text(f: Column) -> Column:
    """True when the text is empty, or an optional minus sign and ASCII digits in int range."""
    return (f == "") | (f.rlike(_INT_TEXT) & (f).try_cast("int").isNotNull())


def int_or_null(f: Column) -> Column:
    """Integer value of a field validated by :func:`is_int32_text`; NULL when empty."""
    return (F.nullif(f, F.lit(""))).try_cast("int")


def strip_space(c: Column) -> Column:
    """Remove surrounding white space of any kind (``trim`` alone keeps tabs and others)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def iso_date(c: Column) -> Column:
    """Date of a ``YYYY-MM-DD`` text naming a real calendar day, else NULL.

    Surrounding white space is ignored; the parts must be 4, 2 and 2 ASCII digits.
    """
    t = strip_space(c)
    return F.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def clean_price(c: Column) -> Column:
    """The project's lossy price cleaning rule.

    Every character except ASCII digits and '.' is deleted; what is left must be digits
    with at most one dot and at least one digit, else the result is NULL.  Signs,
    separators and currency marks are lost: '-$5' gives 5 and '1.234,56' gives 1.23456.
    """
    kept = F.regexp_replace(c, r"[^0-9.]", "")
    ok = kept.rlike(r"^[0-9]*\.?[0-9]*$") & kept.rlike(r"[0-9]")
    return F.when(ok, (kept).try_cast("double"))


def normalize_column_name(c: Column) -> Column:
    """Header name as a column name.

    Surrounding white space removed, lower-cased, each space, '/' and '-' replaced by '_'
    (runs are not collapsed); 'country_name' then becomes 'country'.
    """
    n = F.translate(F.lower(strip_space(c)), " /-", "___")
    return F.when(n == "country_name", F.lit("country")).otherwise(n)


def round_half_away(total: Column, count: Column, scale: int = 0, places: int = 2) -> Column:
    """``total / count`` rounded half away from zero to ``places`` decimals, exactly.

    ``total`` is the sum of values that carry at most ``scale`` decimals.  The rounding is
    done in integer arithmetic on the exact quotient, never on a binary double, so a mean
    that lies exactly on a half is always rounded away from zero.
    """
    unit = 10 ** scale
    scaled = (total * F.lit(unit)).cast("decimal(38,0)")
    num = F.abs(scaled) * F.lit(2 * 10 ** places) + count * F.lit(unit)
    den = count * F.lit(2 * unit)
    num = num.cast("decimal(38,0)")
    den = den.cast("decimal(38,0)")
    # floor(num / den) without a rounded decimal quotient: subtract the remainder first
    rounded = (num - num % den) / den
    value = F.signum(scaled) * rounded / F.lit(float(10 ** places))
    return F.when(count > 0, value.cast("double"))


def mean_rounded(values: Column, scale: int = 0, places: int = 2) -> Column:
    """Aggregate: mean of the non-NULL values, rounded half away from zero on the exact mean.

    Values are summed as decimals with ``scale`` places (integers use 0), so the sum is
    exact; NULL when every value is NULL.
    """
    total = F.sum(values.cast(f"decimal(38,{scale})"))
    return round_half_away(total, F.count(values), scale=scale, places=places)


def signed_percent_label(c: Column) -> Column:
    """'+' then the value with two decimals then '%'; the '+' is literal ('+-0.50%')."""
    return F.concat(F.lit("+"), F.format_string("%.2f", c), F.lit("%"))


def usd_label(c: Column) -> Column:
    """'$' then the value with two decimals and no separators, then ' USD'."""
    return F.concat(F.lit("$"), F.format_string("%.2f", c), F.lit(" USD"))


def percent_label(c: Column, places: int = 3) -> Column:
    """The value with ``places`` decimals, then '%': rounded half away from zero, exactly.

    A double is a whole number times a power of two.  The rounding is done on these, so it sees
    the value itself and not its shortest decimal form.  A negative value that rounds to zero
    keeps its sign.  NULL for NULL, NaN and infinite values, and from 2**53 on, where values
    have no decimals, the plain number.
    """
    size, unit = F.abs(c), 10 ** places
    # scaled by 2**shift, any double from 2**-22 to 2**53 is whole and below 2**56
    shift = (F.lit(54) - F.floor(F.log2(size))).cast("int")
    whole = (size * F.pow(F.lit(2.0), shift)).cast("bigint").cast("decimal(20,0)")
    one, half = F.lit(1).cast("bigint"), F.floor(shift / 2).cast("int")

    def power(n: Column) -> Column:
        return F.call_function("shiftleft", one, n).cast("decimal(18,0)")

    scale = power(half) * power(shift - half)
    rounded = F.call_function("div", whole * F.lit(2 * unit) + scale, scale * F.lit(2))
    rounded = F.when(size < 2.0**-22, F.lit(0).cast("bigint")).otherwise(rounded)
    digits = F.concat(
        F.call_function("div", rounded, F.lit(unit)).cast("string"), F.lit("."),
        F.lpad((rounded % unit).cast("string"), places, "0"),
    )
    plain = F.when(size < 2.0**53, digits).when(size < float("inf"), F.format_string(f"%.{places}f", size))
    return F.concat(F.when(c < 0, F.lit("-")).otherwise(F.lit("")), plain, F.lit("%"))
