"""Numeric text to numbers without failing on junk."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_count(c: Column | str) -> Column:
    """Whole-number text (or any number) as bigint; NULL when it is not one."""
    return (F.col(c) if isinstance(c, str) else c).try_cast("bigint")


def to_measure(c: Column | str) -> Column:
    """Numeric text as double; NULL when it is not a number."""
    return (F.col(c) if isinstance(c, str) else c).try_cast("double")
