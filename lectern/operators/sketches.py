"""Mergeable sketches and approximate aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the HLL register count: 2^16 registers give about 0.4% relative
# standard error; small sets stay in the sketch's exact list mode.
HLL_LG_K = 16


def distinct_sketch(col: str | Column, lg_k: int = HLL_LG_K) -> Column:
    """An HLL sketch (binary) of the distinct values of ``col``."""
    return F.hll_sketch_agg(col, lg_k)


def union_sketches(col: str | Column, lg_k: int = HLL_LG_K) -> Column:
    """Union of HLL sketches in a group (as a new sketch)."""
    return F.hll_union_agg(col, True)


def sketch_estimate(col: str | Column) -> Column:
    """Distinct-count estimate of an HLL sketch (double)."""
    return F.hll_sketch_estimate(col).cast("double")


def quantiles(col: str, probs: list[float], accuracy: int = 10_000) -> Column:
    """Approximate quantiles with rank error at most 1 / ``accuracy``."""
    return F.percentile_approx(col, probs, accuracy)
