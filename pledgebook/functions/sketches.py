"""Accuracy settings for approximate aggregates. Both sketches are mergeable, so skew is harmless."""

# A HyperLogLog sketch with 2^14 registers counts distinct values with a standard error below 1%.
SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
