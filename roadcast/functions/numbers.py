"""Exact rounding of means and number-to-text formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadcast.functions.common import ColumnOrName, col


def rounded_mean_1dp(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Exact ``total / count`` rounded half away from zero to one decimal.

    ``total`` is a sum of whole numbers (minutes), so the mean is the
    rational total/count and can be rounded with integer arithmetic,
    free of the double- and decimal-division error that breaks ties at .x5.
    NULL when ``count`` is 0.
    """
    s = col(total).cast("long")
    n = col(count).cast("long")
    twice_n = F.when(n > 0, n * 2)
    # round(|s| * 10 / n) half up  ==  floor((20 * |s| + n) / (2 * n))
    num = F.abs(s) * 20 + n
    exact = (num - F.pmod(num, twice_n)).cast("decimal(38,0)") / twice_n.cast("decimal(38,0)")
    q = exact.cast("long")
    return F.when(n > 0, F.signum(s) * q / F.lit(10.0))


def plain_number_text(value: ColumnOrName) -> Column:
    """Number as text: integers as plain digits, doubles in shortest form.

    Doubles print with at least one fractional digit (5.0, 0.4, 12.35).  Very
    large or small magnitudes, which the JVM prints in E-notation, are
    expanded by moving the decimal point, so no digit is lost.
    """
    text = col(value).cast("string")
    sign, lead, rest, exponent = (F.regexp_extract(text, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", part) for part in range(1, 5))
    places = exponent.try_cast("int")
    digits = F.when(rest == "0", "").otherwise(rest)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -places - 1), lead, digits)
    whole = F.substring(F.rpad(digits, F.greatest(places, F.length(digits)), "0"), F.lit(1), places)
    fraction = F.substring(digits, places + 1, F.length(digits))
    large = F.concat(sign, lead, whole, F.lit("."), F.when(fraction == "", "0").otherwise(fraction))
    return F.when(places < 0, small).when(places >= 0, large).otherwise(text)
