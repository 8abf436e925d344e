"""Incremental maintenance of the profile state with Structured Streaming.

The review history and the bonus ledger arrive as file streams.  Streaming
aggregations keep one state row per user (latest review) and per grant
(claimed or not) in the state store, across micro-batches and restarts.
Each micro-batch's updated rows are upserted into a folder table, tagged with
the batch id, so a batch replayed after a failure is applied once.
"""
