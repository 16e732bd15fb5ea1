"""Scalar Column expressions shared by all jobs.

Everything here is a native Spark expression, so it stays inside
whole-stage code generation and is pushed down wherever Catalyst can.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace of any Unicode kind, spelled out: the flag (?U) makes \s slow, and Spark's trim by itself only strips spaces.
_SPACES = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

_INT_LIMIT = 2_147_483_647.0
_LONG_LIMIT = 9.2e18


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A decimal number between spaces. A cast alone would also read Java literals such as 5d, 12f and 0x1p3.
_DECIMAL = rf"^{_SPACE}*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){_SPACE}*$"


def strip(c) -> Column:
    """Remove leading and trailing whitespace, Unicode spaces included.

    Most texts begin and end with a visible ASCII character. They are left as they are, since comparing their ends is
    much faster than trimming.
    """
    c = _col(c)
    visible = c.between("!", "~") & F.substring(c, -1, 1).between("!", "~")
    return F.when(visible, c).otherwise(F.trim(c, F.lit(_SPACES)))


def name_key(c) -> Column:
    """Join key for player names: stripped and lower-cased, accents kept."""
    return F.lower(strip(c))


def clean_name(c) -> Column:
    """Stripped name with every '*' removed ('Ash *' keeps its inner space)."""
    return F.replace(strip(c), F.lit("*"), F.lit(""))


def _below(number: Column, limit: float) -> Column:
    """A number whose size is below a limit, else null. As an array's element, it is worked out once for both uses."""
    return F.try_element_at(F.filter(F.array(number), lambda d: F.abs(d) < F.lit(limit)), F.lit(1))


def _number(c) -> Column:
    return F.regexp_extract(_col(c), _DECIMAL, 1).try_cast("double")


def safe_number(c) -> Column:
    """A cell as a double; text that is no decimal number, NaN and infinities become null."""
    return _below(_number(c), float("inf"))


def _truncated(c, kind: str, limit: float) -> Column:
    """A cell as a whole number; up to nine plain digits are cast at once, without the slower search for a decimal number."""
    c = _col(c)
    digits = (F.length(c) < 10) & (F.translate(c, "0123456789", "") == "")
    return F.when(digits, c.try_cast(kind)).otherwise(_below(_number(c), limit).cast(kind))


def truncated_int(c) -> Column:
    """A cell as an integer truncated toward zero; null when not a number."""
    return _truncated(c, "int", _INT_LIMIT)


def truncated_long(c) -> Column:
    """A cell as a long truncated toward zero ('123.0' -> 123)."""
    return _truncated(c, "long", _LONG_LIMIT)


def nan_to_null(c) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)


def safe_date(c) -> Column:
    """ISO yyyy-mm-dd text as a date; any other spelling or an invalid day is null."""
    c = _col(c)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def age_at(dob, year: int) -> Column:
    """Age at the season start: year - birth year, less one if born after 31 August."""
    dob = _col(dob)
    return (F.lit(year) - F.year(dob) - F.when(F.month(dob) > 8, 1).otherwise(0)).cast("int")


def season_of_label(c) -> Column:
    """Start year of a 'YY-YY' or 'YY_YY' label."""
    return (F.lit(2000) + F.regexp_extract(_col(c), r"^(\d{2})[-_]\d{2}$", 1).cast("int")).cast("int")


def prev_season(c) -> Column:
    """'25-26' -> '24-25', zero-padded ('10-11' -> '09-10')."""
    c = _col(c)
    a = F.split_part(c, F.lit("-"), F.lit(1)).cast("int") - 1
    b = F.split_part(c, F.lit("-"), F.lit(2)).cast("int") - 1
    return F.format_string("%02d-%02d", F.pmod(a, F.lit(100)), F.pmod(b, F.lit(100)))


def clip(c, lo, hi) -> Column:
    """Null-preserving clamp (Spark's least/greatest skip nulls)."""
    c = _col(c)
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def round_even(c, digits: int = 0) -> Column:
    """Half-to-even rounding as NumPy does it: rint(x * 10^d) / 10^d."""
    c = _col(c)
    if digits == 0:
        return F.rint(c)
    scale = float(10 ** digits)
    return F.rint(c * scale) / scale


def transform_index(x, kind, cap=None) -> Column:
    """Identity or square root of the market index, after an optional cap.

    ``kind`` and ``cap`` may be Python values or Columns (a null cap means no cap).
    """
    x = _col(x).cast("double")
    if cap is not None:
        cap_c = cap if isinstance(cap, Column) else F.lit(cap)
        x = F.when(cap_c.isNull(), x).otherwise(F.least(x, cap_c))
    if isinstance(kind, Column):
        return F.when(kind == "sqrt", F.sqrt(x)).otherwise(x)
    return F.sqrt(x) if kind == "sqrt" else x


def games_weight(pg, cap: int = 38) -> Column:
    """Least-squares weight of a season: clip(pg, 0, cap) squared."""
    g = clip(_col(pg).cast("double"), 0.0, float(cap))
    return g * g


def decay_weight(k, rate: float) -> Column:
    return F.exp(F.lit(-rate) * _col(k))


def poly_value(coefs: Sequence, x) -> Column:
    """c0 + c1 x + c2 x^2 + ... by Horner's rule; coefficients are Columns or numbers."""
    x = _col(x)
    acc = None
    for c in reversed(list(coefs)):
        c = c if isinstance(c, Column) else F.lit(c)
        acc = c if acc is None else acc * x + c
    return acc


def poly_step(coefs: Sequence, x) -> Column:
    """p(x) - p(x - 1)."""
    x = _col(x)
    return poly_value(coefs, x) - poly_value(coefs, x - 1)


def band(c, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bins (edges[i], edges[i+1]] labelled; null outside the edges."""
    c = _col(c)
    expr = None
    for lo, hi, lab in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    return expr


def band_deviation(price, mean, std) -> Column:
    """0 inside mean +- std; otherwise the nearer edge minus the price (overpaying < 0)."""
    price, mean, std = _col(price), _col(mean), _col(std)
    upper, lower = mean + std, mean - std
    return (
        F.when(price > upper, upper - price)
        .when(price < lower, lower - price)
        .when(price.isNotNull() & mean.isNotNull() & std.isNotNull(), F.lit(0.0))
    )


def lookup(mapping: Mapping, key) -> Column:
    """Value of a literal map for a key column; null for unknown keys."""
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*items), _col(key))


def sub_role(role_m) -> Column:
    """Primary sub-role: the first ';' token of role_m, stripped."""
    return strip(F.split_part(_col(role_m), F.lit(";"), F.lit(1)))


def hash_fraction(cols: Sequence, seed: int) -> Column:
    """A number in [0, 1) from an md5 of the key columns and a seed.

    It depends only on the key, so splits and folds do not change with the
    partitioning or the row order.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("\u0000")) for c in cols]
    digest = F.md5(F.concat_ws("\u0001", F.lit(str(seed)), *parts))
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("double") / float(16 ** 12)


def pearson(x, y) -> Column:
    """Aggregate Pearson correlation of two columns; null when either is constant or fewer than two rows.

    Spark's ``corr`` divides by zero for a constant column, which ANSI mode turns into an error.
    """
    x, y = _col(x), _col(y)
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
