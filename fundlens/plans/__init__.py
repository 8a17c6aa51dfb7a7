"""Jobs that read, merge and write whole tables: ingestion, metrics, publishing.

Each job has a pure form (DataFrames in, the resulting table out) and a runner that commits
results to a ``TableStore``. The runners are what a scheduler calls.
"""
