"""Deterministic pseudo-random column expressions.

``rand(seed)`` depends on partitioning, so a task retry or a different cluster size can change its output.
These values are derived from a hash of the seed, the row key and the name of the draw.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    get,
    lit,
    lower,
    lpad,
    pmod,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

_MANTISSA_BITS = 53


class Draws:
    """Per-row pseudo-random value generator. Draws with different names are independent."""

    def __init__(self, seed: int, *identity: Column):
        self._seed = seed
        self._identity = identity

    def within(self, subkey: Column) -> "Draws":
        """Return a generator scoped to part of this row, such as an array element."""
        return Draws(self._seed, *self._identity, subkey)

    def fraction(self, name: str) -> Column:
        """Sample a uniform double in ``[0, 1)``."""
        return shiftrightunsigned(self._bits(name), 64 - _MANTISSA_BITS) / float(
            2**_MANTISSA_BITS
        )

    def integer(self, name: str, low: int, high: int) -> Column:
        """Sample a uniform integer from ``low`` to ``high``, inclusive."""
        return pmod(self._bits(name), lit(high - low + 1)) + low

    def choice(self, name: str, values: Sequence[str]) -> Column:
        """Sample one of ``values`` uniformly."""
        return get(
            lit(list(values)), self.integer(name, 0, len(values) - 1).cast("int")
        )

    def weighted(self, name: str, options: Sequence[tuple[float, Column]]) -> Column:
        """Sample a value from ``(weight, value)`` pairs with probability proportional to its weight."""
        sample = self.fraction(name) * sum(weight for weight, _ in options)
        selected = options[0][1]
        cumulative_weight = options[0][0]
        for weight, value in options[1:]:
            selected = when(sample >= cumulative_weight, value).otherwise(selected)
            cumulative_weight += weight
        return selected

    def uuid(self, name: str) -> Column:
        """Generate a version 4 UUID."""
        high, low = (
            lpad(F.hex(self._bits(f"{name} {half}")), 16, "0")
            for half in ("high", "low")
        )
        groups = (
            substring(high, 1, 8),
            substring(high, 9, 4),
            concat(lit("4"), substring(high, 13, 3)),
            concat(self.choice(f"{name} variant", "89ab"), substring(low, 1, 3)),
            substring(low, 4, 12),
        )
        return lower(concat_ws("-", *groups))

    def _bits(self, name: str) -> Column:
        return xxhash64(lit(f"{self._seed} {name}"), *self._identity)
