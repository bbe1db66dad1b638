"""Column expressions shared by the reports and table jobs.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

# English month labels in calendar order, as the reports print them.
MONTH_LABELS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_multiply(amount: Column | str, factor: Decimal | str) -> Column:
    """Exact decimal product rounded half up to cents.

    The factor is a decimal literal, so the product stays decimal; the cast
    rounds half up and, under ANSI mode, fails on a value beyond decimal(10,2).
    """
    return (_col(amount) * F.lit(Decimal(str(factor)))).cast(MONEY)


def integer_adjust(value: Column | str, delta: Column | str | int) -> Column:
    """Integer addition; NULL on either side gives NULL."""
    d = F.lit(delta) if isinstance(delta, int) else _col(delta)
    return _col(value) + d


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(_col(value), F.lit(0))


def date_parts(date: Column | str) -> tuple[Column, Column]:
    """(year, month) of a date, as integers."""
    d = _col(date)
    return F.year(d), F.month(d)


def years_before(as_of: Column, years: int) -> Column:
    """``as_of`` moved back ``years`` calendar years; 29 February becomes the 28th."""
    return F.add_months(as_of, -12 * years)


def month_start(year: int, month: int) -> Column:
    return F.make_date(F.lit(year), F.lit(month), F.lit(1))


def month_label(month: Column | str) -> Column:
    """Month number 1-12 to its label ``Jan``..``Dec``."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_LABELS]), _col(month))


def month_number(label: Column | str) -> Column:
    """A month label to 1-12, ignoring case and edge spaces; NULL for anything else."""
    key = F.lower(F.trim(_col(label)))
    return F.element_at(
        F.create_map(*[x for i, m in enumerate(MONTH_LABELS, 1) for x in (F.lit(m.lower()), F.lit(i))]),
        key,
    )


def round_money(amount: Column | str) -> Column:
    return F.round(_col(amount), 2)


def money_text(amount: Column | str) -> Column:
    """Two-decimal text with no thousands separator; NULL reads ``0.00``."""
    return F.coalesce(_col(amount).cast(T.DecimalType(38, 2)).cast("string"), F.lit("0.00"))


def indent_label(text: Column | str, level: Column | str) -> Column:
    """Two spaces per level before the text."""
    return F.concat(F.repeat(F.lit("  "), _col(level)), _col(text))


# Patterns for spreadsheet cells read as text: an integer may carry a trailing
# point and zeros ("3.0"); a price may carry any fraction.  Exponents, commas
# and words match neither.
INTEGER_CELL = r"^[+-]?[0-9]+(\.0*)?\z"
DECIMAL_CELL = r"^[+-]?[0-9]+(\.[0-9]*)?\z"


def clean_cell(cell: Column | str) -> Column:
    """Edge spaces trimmed; an empty cell becomes NULL."""
    t = F.trim(_col(cell))
    return F.when(t != F.lit(""), t)


def parse_integer_cell(cell: Column | str, dtype: T.DataType) -> Column:
    """Integer value of a trimmed cell, NULL when it does not convert or fit."""
    t = _col(cell)
    digits = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(INTEGER_CELL), digits.try_cast(dtype))


def parse_money_cell(cell: Column | str) -> Column:
    """Decimal(10,2) value of a trimmed cell, rounded half up; NULL on failure.

    Half-up rounding to cents depends only on the third fraction digit, so the
    text is cut after it and the rounding is exact however long the fraction.
    """
    t = _col(cell)
    head = F.regexp_extract(t, r"^([+-]?[0-9]+(\.[0-9]{0,3})?)", 1)
    three = head.try_cast("decimal(38,3)")
    return F.when(t.rlike(DECIMAL_CELL), three.try_cast("decimal(10,2)"))
