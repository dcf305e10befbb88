"""Remove lines that many sites repeat, such as licence notes and menus.

How many distinct sites a line stands on is estimated with HyperLogLog sketches,
which merge while lines are grouped.  Where the estimate lies near the threshold,
the sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.graph import materialize

MIN_SITES = 10
MIN_CHARS = 20  # shorter lines recur by chance
SKETCH_BITS = 12
NEAR = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)  # three standard errors of a sketch


def _rows_with_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.withColumn("__row", F.xxhash64(F.col(id_col), F.col(text_col)))


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Lines on at least ``min_sites`` distinct sites, with their first occurrence.

    ``lines`` has ``line``, ``site`` and ``at``; rows without a site don't add to
    the spread.  Returns ``(line, first)`` with the least ``at``.
    """
    # One pass for all lines: sketches combine within each task before the shuffle, also those of a very common line.
    sketch = F.hll_sketch_agg("site", F.lit(SKETCH_BITS))
    spread = lines.groupBy("line").agg(F.count("site").alias("n"), F.min("at").alias("first"), F.hll_sketch_estimate(sketch).alias("sites"))
    near = F.abs(F.col("sites") - min_sites) <= F.greatest(F.lit(1.0), F.lit(min_sites * NEAR))
    spread = spread.where(F.col("n") >= min_sites).withColumn("near", near)
    spread = materialize(spread.where(F.col("near") | (F.col("sites") >= min_sites)))
    exact = (
        lines.join(spread.where("near").select("line", "first"), "line").select("line", "first", "site").distinct()
        .groupBy("line", "first").agg(F.count("site").alias("sites")).where(F.col("sites") >= min_sites)
    )
    return spread.where("not near").select("line", "first").unionByName(exact.select("line", "first"))


def remove_widespread_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
    min_sites: int = MIN_SITES, min_chars: int = MIN_CHARS, count_col: str | None = None,
) -> DataFrame:
    """Take out of each text the lines that stand on at least ``min_sites`` sites.

    The first occurrence (least id, then place) of each such line stays, so no
    content is lost when whole documents are copied between sites.  Lines are
    compared without blanks at their ends; those under ``min_chars`` characters
    always stay.  Repeated rows count as one, so they all keep its first occurrences.
    All rows and columns are kept; a text may become empty, and a
    NULL text stays NULL.  ``count_col`` names an added column with the number of
    lines taken out.
    """
    keyed = _rows_with_key(docs, id_col, text_col)
    parts = keyed.select(F.col(id_col).alias("id"), F.col(site_col).alias("site"), "__row", F.posexplode(F.split(text_col, "\n")).alias("place", "text"))
    parts = parts.withColumn("text", F.trim("text")).where(F.length("text") >= min_chars)
    lines = materialize(parts.select(F.xxhash64("text").alias("line"), "site", F.struct("id", "place", "__row").alias("at")))
    repeats = lines.join(widespread_lines(lines, min_sites), "line").where("at != first")
    places = repeats.groupBy(F.col("at.__row").alias("__row")).agg(F.collect_set("at.place").alias("__places"))
    kept = F.filter(F.split(text_col, "\n"), lambda line, place: ~F.array_contains("__places", place))
    cleaned = keyed.join(places, "__row", "left").withColumn(
        text_col, F.when(F.col("__places").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    )
    if count_col:
        cleaned = cleaned.withColumn(count_col, F.coalesce(F.size("__places"), F.lit(0)))
    return cleaned.select(*docs.columns, *([count_col] if count_col else []))
