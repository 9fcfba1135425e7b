"""Deterministic pseudo-random numbers that are stable across task retries."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

_MANTISSA_BITS = 53


def stable_random(row_id: Column, seed: int | str) -> Column:
    """Hash the row id and seed to a uniformly distributed value in [0, 1).

    Unlike ``rand``, the result is independent of partitioning and row order, so a task retried after
    executor loss produces the same values.
    """
    bits = shiftrightunsigned(xxhash64(lit(seed), row_id), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)
