"""Structured Streaming jobs that keep published tables up to date.

Each ``start_*`` function takes streaming DataFrames, from files or any other source, and an output
folder, and returns the running query. Jobs that accept arbitrarily late data keep their state in published
tables; only the price bars use Spark's state store and a watermark. Every write is tied to its batch
id, so replaying a batch after a restart is idempotent.
"""
