"""Structured Streaming jobs: continuous chain and bar loads and the
unusual-flow alert table.

Each job reads its source as a file stream with an explicit schema, keeps
its progress in a checkpoint folder and applies every micro-batch through
``foreachBatch`` with writes that depend only on the batch id and the data,
so a micro-batch replayed after a restart leaves the same tables.
"""
