"""Structured Streaming jobs: the turnover mart and the run status table kept
up to date as postings and run-log events arrive, and extract files loaded
as they land. Each keeps its progress in a checkpoint folder; merges into
the warehouse are idempotent per micro-batch, so a restart replays a batch
without double counting."""
