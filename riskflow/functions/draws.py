"""Reproducible random draws keyed by row content.

``rand()`` and ``randn()`` depend on how rows are split into partitions, so a rerun on
a different cluster would give different claims and fleets. These draws hash a seed,
a purpose label and the row's key columns instead: the same row always gets the same
draw, whatever the partitioning, and different purposes give independent draws.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_52 = float(2**52)


def uniform(seed: int, purpose: str, *keys: str | Column) -> Column:
    """A draw in [0, 1) from the top 52 bits of xxhash64(seed, purpose, keys)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *cols)
    bits = F.shiftrightunsigned(h, 12)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_52)


def standard_normal(seed: int, purpose: str, *keys: str | Column) -> Column:
    """A standard normal draw by the Box-Muller transform of two keyed uniforms."""
    u1 = uniform(seed, purpose + "/radius", *keys)
    u2 = uniform(seed, purpose + "/angle", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
