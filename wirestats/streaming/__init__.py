"""Structured Streaming jobs over landed report files.

Reports and export lines arrive as Parquet files in a landing folder.  Each
job reads the folder as a stream, keeps its progress and state in a
checkpoint folder, and writes every micro-batch idempotently under a
``batch_id`` partition: a batch replayed after a failure overwrites its own
output, so stops and restarts neither lose nor repeat rows.
"""
