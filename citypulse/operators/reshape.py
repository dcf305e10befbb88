"""Wide to long."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_long(
    df: DataFrame,
    ids: Sequence[str],
    values: Mapping[str, str],
    label: str,
    value: str,
    value_type: str | None = None,
) -> DataFrame:
    """One row per input row and value column, labelled; NULL values keep their rows.

    ``values`` maps a display label to the column holding it.  All value columns
    are widened to ``value_type`` (or to their common type).
    """
    renamed = df.select(
        *ids,
        *[(F.col(c).cast(value_type) if value_type else F.col(c)).alias(lbl) for lbl, c in values.items()],
    )
    return renamed.unpivot(list(ids), list(values.keys()), label, value)
