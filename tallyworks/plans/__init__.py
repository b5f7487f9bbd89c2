"""Jobs that persist their results: report runs, loads, merges and backfills.

Each job takes an input directory and an `output_dir`, can be safely interrupted and rerun at any
point, and returns rows read back from its output. Without an `output_dir`, it uses a new temporary
directory that exists for the lifetime of the application.
"""
