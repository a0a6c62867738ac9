"""Column expressions used across operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag values that mean "true" in the plant's one-character flags.
TRUE_FLAGS = ("1", "Y", "y", "T", "t")

# Shop time zone: the plant runs on UTC+8.
SHOP_TZ = "+08:00"


def as_column(c: str | Column) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def normalize_tag(c: str | Column) -> Column:
    """`PLC.a.b` -> `.a.b`; `.a` stays; `a` -> `.a`.

    '.' followed by the text after the first '.', or by the whole tag when it
    has no '.'. `instr` is 0 without a dot, so one expression covers all three.
    """
    c = as_column(c)
    return F.concat(F.lit("."), F.substr(c, F.instr(c, ".") + F.lit(1)))


def trim_spaces(c: str | Column) -> Column:
    """Trim leading and trailing spaces (only ' ', as the warehouse does)."""
    return F.trim(as_column(c))


def blank_to_null(c: str | Column) -> Column:
    """Trim spaces and turn '' into NULL."""
    t = F.trim(as_column(c))
    return F.when(t != "", t)


def first_13(c: str | Column) -> Column:
    """The 13-character PIN at the start of a body id."""
    return F.substr(as_column(c), F.lit(1), F.lit(13))


def is_true_flag(c: str | Column, true_values=TRUE_FLAGS) -> Column:
    """True iff the flag is one of the true values; never NULL."""
    return F.coalesce(as_column(c).isin(*true_values), F.lit(False))


def shop_wall_clock(instant: str | Column, tz: str = SHOP_TZ) -> Column:
    """An instant (timestamp) as the shop's wall-clock time (timestamp_ntz).

    Independent of the session time zone: the instant is first rendered in the
    session zone and then moved from that zone to the shop zone.
    """
    return F.convert_timezone(
        F.current_timezone(), F.lit(tz), as_column(instant).cast("timestamp_ntz")
    )


def shop_instant(wall_clock: str | Column, tz: str = SHOP_TZ) -> Column:
    """A shop wall-clock time (timestamp_ntz) as an instant (timestamp)."""
    return F.convert_timezone(F.lit(tz), F.current_timezone(), as_column(wall_clock)).cast(
        "timestamp"
    )
