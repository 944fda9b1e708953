"""Deterministic random sampling.

Each random value is a hash of a seed and the row key. Unlike ``rand`` or ``randomSplit``, it does
not depend on partitioning or row order, so a retried task produces the same values.
"""

import math
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, when, xxhash64

from assayer.functions.columns import ColumnOrName

# Poisson(1) has less than 1e-10 of its probability mass above this count.
_MAX_POISSON_COUNT = 12
_POISSON_CDF = list(
    accumulate(math.exp(-1) / math.factorial(n) for n in range(_MAX_POISSON_COUNT))
)


def shuffle_key(salt: str, seed: int, *keys: ColumnOrName) -> Column:
    """Return a pseudorandom 64-bit sort key. Different salts give independent values."""
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def uniform_draw(salt: str, seed: int, *keys: ColumnOrName) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(shuffle_key(salt, seed, *keys), 11) / float(1 << 53)


def poisson_count(uniform: Column) -> Column:
    """Convert a uniform draw to a row's Poisson(1) count in a bootstrap sample."""
    first_bound, *remaining_bounds = _POISSON_CDF
    result = when(uniform < first_bound, 0)
    for count, bound in enumerate(remaining_bounds, start=1):
        result = result.when(uniform < bound, count)
    return result.otherwise(_MAX_POISSON_COUNT)


def resample_counts(shuffle_keys: np.ndarray, resample_id: int) -> np.ndarray:
    """Compute each row's count in the given bootstrap sample with NumPy, for use on executors.

    Equivalent to :func:`poisson_count` of a :func:`uniform_draw` with ``resample_id`` as its last
    key: the XXH64 hash of the ID's four bytes, seeded with each row's :func:`shuffle_key`.
    """
    hashes = shuffle_keys.view(np.uint64) + (0x27D4EB2F165667C5 + 4)
    hashes ^= int(resample_id) * 0x9E3779B185EBCA87 % (1 << 64)
    hashes = (hashes << 23 | hashes >> 41) * 0xC2B2AE3D27D4EB4F + 0x165667B19E3779F9
    for shift, prime in ((33, 0xC2B2AE3D27D4EB4F), (29, 0x165667B19E3779F9)):
        hashes ^= hashes >> shift
        hashes *= prime
    uniform = ((hashes ^ hashes >> 32) >> 11).view(np.int64) / float(1 << 53)
    counts = np.zeros(len(uniform), np.uint8)
    for bound in _POISSON_CDF:
        if not (tail_mask := uniform >= bound).any():
            break
        counts += tail_mask
    return counts
