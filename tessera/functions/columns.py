"""Reusable JVM-side column expressions.

Everything here builds a ``Column``; nothing runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.params import CURRENCY_ALIASES, VENDOR_TYPE_CLASSES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; NULL and ordinary values pass through."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def lenient_double(c: Column | str) -> Column:
    """A number, or a string that parses as one, as a double; anything else NULL.

    Empty strings, ``None``, ``-``, ``N/A`` and other text give NULL, and so
    do NaN, infinities, hexadecimal numbers and numbers with a type letter.  Works
    on string or numeric input.
    """
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def lenient_long(c: Column | str) -> Column:
    """Lenient integer: read as a double first, then truncated toward zero."""
    return lenient_double(c).try_cast("bigint")


def lenient_date(c: Column | str) -> Column:
    """A ``YYYY-MM-DD`` string as a date; '', '0000-00-00' and junk give NULL."""
    s = F.trim(_col(c).cast("string"))
    ok = s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(ok, F.try_to_date(s, "yyyy-MM-dd"))


def alias_currency(c: Column | str) -> Column:
    """Minor currency units to the ISO code their FX series is quoted in."""
    c = _col(c)
    expr = c
    for minor, major in CURRENCY_ALIASES.items():
        expr = F.when(c == F.lit(minor), F.lit(major)).otherwise(expr)
    return expr


def asset_class_of(vendor_type: Column | str) -> Column:
    """Exact vendor type -> asset class; unknown or NULL types are 'other'."""
    pairs = []
    for k, v in VENDOR_TYPE_CLASSES.items():
        pairs += [F.lit(k), F.lit(v)]
    lookup = F.create_map(*pairs)
    vt = _col(vendor_type)
    return F.coalesce(F.when(vt.isNotNull(), F.try_element_at(lookup, vt)), F.lit("other"))


def round_half_up(c: Column | str, places: int) -> Column:
    """``floor(x * 10^k + 0.5) / 10^k``: one rounding rule on every engine."""
    scale = float(10**places)
    return F.floor(_col(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def sql_string_list(values) -> str:
    """Render values as a SQL string list, e.g. ``'A', 'B'``."""
    return ", ".join("'" + str(v).replace("'", "''") + "'" for v in values)
