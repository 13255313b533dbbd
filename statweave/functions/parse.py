"""Column expressions that turn published text into typed values.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen on the executors and never round-trips through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case Russian month names, January to December, as statistics portals
# publish them in the PERIOD attribute.
MONTH_NAMES = [
    "январь", "февраль", "март", "апрель", "май", "июнь",
    "июль", "август", "сентябрь", "октябрь", "ноябрь", "декабрь",
]

# Origin prepended to site-relative links found on landing pages.
SITE_ORIGIN = "https://stat.example.test"

_DOTTED_DATE = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"
# A plain decimal number after grouping spaces are removed and ',' became '.'.
_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_dotted_date(text: Column | str) -> Column:
    """Strict ``dd.MM.yyyy``: two-digit day and month, four-digit year, a real day.

    Anything else, including ``31.02.2020``, ``05.03.25``, ``1.2.2020`` or a
    trailing space, gives NULL instead of failing the job.
    """
    t = _col(text)
    return F.when(t.rlike(_DOTTED_DATE), F.try_to_date(t, "dd.MM.yyyy"))


def normalize_number_text(text: Column | str) -> Column:
    """Drop grouping spaces (ASCII, U+00A0, U+202F) and read ',' as the decimal point."""
    t = _col(text)
    return F.replace(F.regexp_replace(t, "[ \u00a0\u202f]", ""), F.lit(","), F.lit("."))


def parse_locale_number(text: Column | str) -> Column:
    """Number written with a decimal comma and space-grouped thousands.

    ``'5 000,5000'`` gives 5000.5 whichever space groups the digits; ``'-'``,
    empty or unparsable text gives NULL, so the row survives with a NULL value.
    """
    n = normalize_number_text(text)
    return F.when(n.rlike(_PLAIN_NUMBER), n.try_cast("double"))


def month_number(name: Column | str) -> Column:
    """1-based month of an exact lower-case month name, else NULL (case and spaces count)."""
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), _col(name))
    return F.when(pos > 0, pos.cast("int"))


def year_number(text: Column | str) -> Column:
    """Integer year from a Time text, NULL unless it is an integer from 1 to 9999."""
    t = _col(text)
    y = F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))
    return F.when(y.between(1, 9999), y)


def month_first_day(year: Column, month: Column) -> Column:
    """First day of the month, NULL when year or month is NULL or out of range."""
    return F.when(
        year.between(1, 9999) & month.between(1, 12), F.make_date(year, month, F.lit(1))
    )


def month_last_day(year: Column, month: Column) -> Column:
    """Last day of the month (inclusive end), so February has 28 or 29 days."""
    return F.last_day(month_first_day(year, month))


def absolute_url(href: Column | str, origin: str = SITE_ORIGIN) -> Column:
    """Prefix site-relative links with the site origin; absolute links stay as they are."""
    h = _col(href)
    return F.when(h.startswith("/"), F.concat(F.lit(origin), h)).otherwise(h)


def is_rollup_region(region: Column | str) -> Column:
    """True for national or district totals by suffix (case-sensitive, untrimmed), or NULL names."""
    r = _col(region)
    return r.isNull() | r.endswith("ФЕДЕРАЦИЯ") | r.endswith("ОКРУГ")


def split_token(token: Column | str) -> tuple[Column, Column]:
    """Split a ``<concept>_<code>`` selection token at the first underscore."""
    t = _col(token)
    idx = F.instr(t, "_")
    concept = F.when(idx > 0, t.substr(F.lit(1), idx - 1))
    code = F.when(idx > 0, t.substr(idx + 1, F.length(t)))
    return concept, code
