"""Streaming jobs that update tables as files arrive, tolerating out-of-order and duplicate delivery.

The jobs use no watermarks, so late rows are never dropped, and keep no state on the executors: the
target table is the record of what has been processed. Batches are idempotent, so restarting from
the stream's checkpoint gives exactly-once semantics.
"""
