"""Column expressions shared by several operators. All are built-in
Spark expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Span time text: local wall-clock time with milliseconds and no zone.
SPAN_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"

# White space that str.strip() removes: Unicode white space plus the four
# ASCII information separators.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs stay)."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def strip_all_space(col: Column | str) -> Column:
    """Remove every kind of leading and trailing white space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of (year, month); null when either is null."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return F.make_date(y, m, F.lit(1))


def parse_span_time(col: Column | str) -> Column:
    """Span time text as a timestamp; null when the text does not parse."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(c, F.lit(SPAN_TS_FORMAT))


def revenue(unit_price: Column | str = "unit_price", quantity: Column | str = "quantity",
            discount: Column | str = "discount") -> Column:
    """unit_price * quantity * (1 - discount), in the inputs' arithmetic."""
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    d = F.col(discount) if isinstance(discount, str) else discount
    return p * q * (F.lit(1) - d)


def round_half_up(col: Column, scale: int, precision: int) -> Column:
    """Round a decimal half away from zero into decimal(precision, scale)."""
    return col.cast(f"decimal({precision},{scale})")
