"""Bitmasks that encode a set of minutes within an hour as a long.

Aggregating readings into one bitmask per meter and hour supports minute-level queries while
shuffling only hourly rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def minute_bit(minute: Column) -> Column:
    """Return a mask with only the bit for ``minute`` set. Aggregate these masks with ``bit_or``."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), minute)


def contains_minute(mask: Column, minute: Column) -> Column:
    """Check whether the bit for ``minute`` is set."""
    return F.bit_get(mask, minute) == 1


def mask_before_minute(mask: Column, minute: Column) -> Column:
    """Keep only the bits for minutes before ``minute``."""
    return mask.bitwiseAND(minute_bit(minute) - 1)


def run_start_mask(mask: Column) -> Column:
    """Keep only the first bit of each run of consecutive minutes."""
    return mask.bitwiseAND(F.bitwise_not(F.shiftleft(mask, 1)))


def last_minute(mask: Column) -> Column:
    """Return the latest minute set in the mask, or null if the mask is empty."""
    return F.when(mask != 0, F.length(F.bin(mask)) - 1)
