"""Structured Streaming jobs: each reads a growing folder of Parquet files as a stream, keeps its state in
a checkpoint folder, and publishes to a table that a restart neither loses nor repeats rows of."""
