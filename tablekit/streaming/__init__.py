"""Structured Streaming jobs over feeds of Parquet files.

Each job keeps its progress and operator state in a checkpoint folder, so
a run stopped at any point resumes where it left off: the source offsets
say which files were read, the state store holds the running aggregates,
and each micro-batch writes its output to a folder named by its batch id,
which a replay of the same batch overwrites instead of duplicating.
"""
