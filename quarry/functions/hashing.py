"""Seeded, partitioning-independent randomness derived from row content.

Spark's ``rand(seed)`` depends on how rows are laid out in partitions; these expressions depend
only on the seed and the values, so reruns and repartitioned inputs give the same draws.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2 ** 53)


def seeded_hash(seed: int, *cols: Column) -> Column:
    """64-bit hash of the seed and the values. NULLs are tagged so that moving a NULL between
    columns changes the hash."""
    parts = [F.lit(seed)]
    for c in cols:
        parts.append(F.coalesce(c.cast("string"), F.lit("")))
        parts.append(c.isNull())
    return F.xxhash64(*parts)


def unit_uniform(h: Column) -> Column:
    """Map a 64-bit hash to a double in [0, 1) using its top 53 bits."""
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)
