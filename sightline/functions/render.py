"""Text rendering of counts for line-oriented sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A result line starts with 14 hyphens and the literal "did"; the vid follows.
LINE_PREFIX = "-" * 14 + "did"


def composite_key(*fields: Column) -> Column:
    """Key fields joined by tab characters, in the given order."""
    return F.concat_ws("\t", *fields)


def count_line(counts: DataFrame, key: Sequence[str] = ("vid", "camera_id", "mmdd")) -> Column:
    """``--------------did<vid>\\t<camera>\\t...:<sightings>`` for a row of counts by ``key``."""
    fields = composite_key(*[counts[k] for k in key])
    return F.concat(F.lit(LINE_PREFIX), fields, F.lit(":"), counts["sightings"].cast("string"))
