"""Fixed-size sketches for approximate distinct counts, which can be stored and merged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, when, xxhash64

# 2^14 registers: at most 16 KB per sketch, for a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14


def build_hll_sketch(column: str) -> Column:
    """Aggregate the non-null values of `column` into a HyperLogLog sketch."""
    # Hash the values first because the sketch skips empty strings, which are valid IDs.
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, HLL_LG_CONFIG_K)
