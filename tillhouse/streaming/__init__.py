"""Structured Streaming jobs that incrementally update lake tables.

Results must be correct for arbitrarily late messages, so state can't be expired with a watermark.
State is therefore kept in tables rather than in the executors' state stores, and each micro-batch
updates only the affected keys or dates. Applying a batch is idempotent, which together with the
stream's checkpoint gives exactly-once results.
"""
