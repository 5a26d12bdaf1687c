"""Labels, periods and dictionary lookups as column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (tabs, no-break spaces, ideographic spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_label(label: Column | str) -> Column:
    """Trim Unicode white space at both ends; null stays null.

    ``trim`` only removes ASCII spaces, which misses tabs and no-break spaces
    found in exported spreadsheets.
    """
    return F.regexp_replace(_col(label), _EDGE_SPACE, "")


def year_prefix(period: Column | str) -> Column:
    """Year from the first four characters of a period such as '2021-07' or '202107'."""
    return F.substring(_col(period).cast("string"), 1, 4).cast("int")


def month_start(period: Column | str) -> Column:
    """'YYYY-MM' text as the first day of that month; null when it is not in that form."""
    c = _col(period)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}\z"), F.try_to_date(c, "yyyy-MM"))


def days_in_month(period: Column | str) -> Column:
    """Number of days of the month named by 'YYYY-MM' text."""
    return F.dayofmonth(F.last_day(month_start(period)))


def map_values(key: Column | str, mapping: Mapping[str, str],
               default: Column | str | None = None) -> Column:
    """Dictionary lookup as a literal map: exact, case-sensitive; unmapped gives ``default``.

    A literal map is evaluated inside the scan stage, so a code dictionary needs
    no join at all.
    """
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    looked_up = F.try_element_at(F.create_map(*pairs), _col(key))
    if default is None:
        return looked_up
    fallback = F.lit(default) if isinstance(default, str) else default
    return F.coalesce(looked_up, fallback)


def classify_keywords(name: Column | str, rules: Sequence[tuple[str, str]],
                      default: str) -> Column:
    """First rule whose keyword the lower-cased name contains, else ``default``."""
    lowered = F.lower(_col(name))
    expr = None
    for keyword, label in rules:
        cond = lowered.contains(keyword)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def format_percent_label(label: Column | str, pct: Column | str, decimals: int = 1) -> Column:
    """'Coal: 35.1%': the percentage rounded half away from zero, fixed decimals, no grouping.

    Spark's ``round`` works on the shortest decimal form of the double (35.05
    rounds to 35.1), which is how the number prints.
    """
    rounded = F.round(_col(pct), decimals)
    return F.format_string(f"%s: %.{decimals}f%%", _col(label), rounded)
