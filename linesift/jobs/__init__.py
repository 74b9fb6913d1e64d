"""Batch jobs that write their results and are safe to rerun or restart.

Each job writes to the given output folder, or by default to scratch space that lasts for the
lifetime of the Spark application. A rerun publishes an output only once it is fully written,
and keeps the previous version in `_replaced`.
"""
