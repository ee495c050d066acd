"""Structured Streaming jobs: deduplication, running counts, distinct counts, rolling
state and file ingest. Each job reads a landing folder of Parquet files as a
stream, keeps its progress and state in a checkpoint inside the run's workspace,
and writes results per micro-batch under the batch id, so a batch redone after a
failure replaces its own output instead of adding to it."""
