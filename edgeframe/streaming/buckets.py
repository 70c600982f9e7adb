"""Buckets that let Python state functions handle many keys per call."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A stream keeps its buckets for life, as they are the keys of its state. At a hundred million keys each holds about 25,000.
STATE_BUCKETS = 4096


def state_bucket(*keys: str) -> Column:
    """The bucket of a row's key. A call of Python per key would take most of the time of a stream with many small keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(STATE_BUCKETS)).cast("int")
