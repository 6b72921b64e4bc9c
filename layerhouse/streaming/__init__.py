"""Incremental, restart-safe versions of the loads (Structured Streaming).

Progress lives in a checkpoint under the session's work root; every sink is either the
exactly-once file sink or a ``foreachBatch`` writer whose effect is idempotent per batch,
so a job stopped at any point and started again ends with the same tables as one
uninterrupted run.
"""
