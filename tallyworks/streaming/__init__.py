"""Structured Streaming jobs that incrementally update tables as input files arrive.

Each job reads the files not yet recorded in its checkpoint, updates its tables in `output_dir`, and
returns the result. No job uses a watermark, so late rows are never dropped and results don't depend
on arrival order or batching. Per-key aggregates are kept in Spark's state store. History that would
grow the state with every row is kept in Parquet tables next to the result.
"""
