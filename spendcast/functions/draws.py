"""Deterministic pseudo-random sampling based on a key and a seed.

`rand` and `randomSplit` depend on partitioning and row order, so task retries can change their results. Hashing the
key gives each row the same value on every run. Each caller passes a salt, so uses of the same seed are independent.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def shuffle_key(salt: str, seed: int, *keys: str) -> Column:
    """Return a 64-bit hash for sorting keys in pseudo-random order."""
    return F.expr(_hash(salt, seed, keys))


def uniform(salt: str, seed: int, *keys: str) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return F.expr(_uniform(salt, seed, keys))


def standard_normal(salt: str, seed: int, *keys: str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius, angle = (
        _uniform(f"{salt}:{component}", seed, keys) for component in ("radius", "angle")
    )
    return F.expr(f"sqrt(-2 * ln({radius})) * cos(2 * pi() * {angle})")


def uniform_to_poisson(sample: Column) -> Column:
    """Convert a uniform sample to a Poisson count with mean 1 using the inverse CDF."""
    cdf = list(accumulate(math.exp(-1) / math.factorial(count) for count in range(12)))
    count_expr = F.when(sample < cdf[0], 0)
    for count, threshold in enumerate(cdf[1:], start=1):
        count_expr = count_expr.when(sample < threshold, count)
    return count_expr.otherwise(len(cdf))


def _hash(salt: str, seed: int, keys: Sequence[str]) -> str:
    return f"xxhash64('{salt}:{seed}', {', '.join(keys)})"


def _uniform(salt: str, seed: int, keys: Sequence[str]) -> str:
    return f"((shiftrightunsigned({_hash(salt, seed, keys)}, 12) + 0.5D) / {2**52})"
