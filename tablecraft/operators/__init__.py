"""Parameterised DataFrame operators. Each takes and returns DataFrames, stays lazy, and gives the same
answer however its input is partitioned."""
