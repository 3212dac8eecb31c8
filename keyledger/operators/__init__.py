"""Reusable DataFrame transformations.

aggregates  per-key sums, sorted value lists (whole or in bounded parts), the two-level aggregate
joins       null-safe and salted joins, semi- and anti-joins, IN-lists, cogroup (whole or in parts)
ranking     global top-k, per-key top-N, a global sort that spreads a hot key
udfs        user functions per value, per line, per group (combined per task first) and as folds
approx      HyperLogLog distinct counts, Misra-Gries heavy hitters, quantile summaries
"""
