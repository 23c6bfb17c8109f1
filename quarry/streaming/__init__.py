"""Structured Streaming jobs: continuous ingest and running counts that survive restarts.

Every query keeps its progress and state in a checkpoint folder under the session's shared
checkpoint directory. Aggregations run in update mode and write each micro-batch's changed rows
to their own folder, keyed by batch id; a batch replayed after a failure overwrites its own
folder, so the sink is exactly-once. The current result is the newest row of every key.
"""
