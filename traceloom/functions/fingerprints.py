"""Fixed-size fingerprints of activity sequences, for comparing traces without collecting them.

Each event is hashed with its position and the hashes are combined with XOR, which is
order-independent and supports partial aggregation. Two independent 64-bit hashes keep the collision
probability negligible, even across trillions of sequences.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_hashes() -> tuple[Column, Column]:
    """Return the two 64-bit fingerprint hashes of an event's `pos` and `activity`."""
    return F.expr("xxhash64(1L, pos, activity)"), F.expr("xxhash64(2L, activity, pos)")


def sequence_fingerprint() -> Column:
    """Aggregate `pos` and `activity` into a fingerprint that is equal for identical sequences."""
    high, low = event_hashes()
    return F.struct(F.bit_xor(high).alias("high"), F.bit_xor(low).alias("low"))
