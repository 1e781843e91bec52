"""Deterministic pseudorandom column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

DOUBLE_BITS = 53


@dataclass(frozen=True)
class DeterministicRandom:
    """Generate pseudorandom values by hashing the seed, a salt and the row's ``key`` columns.

    Unlike ``rand``, the values do not depend on partitioning, row order or other rows, so a retried
    task produces the same output. Values generated with different salts are independent.
    """

    seed: int
    key: Sequence[str]

    def bits(self, salt: str) -> Column:
        """Return 64 random bits."""
        return xxhash64(lit(f"{self.seed}:{salt}"), *self.key)

    def uniform(self, salt: str) -> Column:
        """Return a uniformly distributed double in ``[0, 1)``."""
        return shiftrightunsigned(self.bits(salt), 64 - DOUBLE_BITS) / float(
            2**DOUBLE_BITS
        )

    def chance(self, salt: str, probability: float) -> Column:
        """Return a boolean that is true with the given probability."""
        return self.uniform(salt) < probability

    def below(self, salt: str, upper_bound: Column | int) -> Column:
        """Return a random integer in ``[0, upper_bound)``."""
        return pmod(self.bits(salt), lit(upper_bound))

    def between(self, salt: str, low: Column | int, high: Column | int) -> Column:
        """Return a random integer between ``low`` and ``high``, inclusive."""
        return self.below(salt, high - low + 1) + low
