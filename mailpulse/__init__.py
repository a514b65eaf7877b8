"""Spark-native e-mail event store and bounce-rate monitor.

The package ingests landed provider poll responses (JSON bodies holding an
``events`` array), flattens and upserts them into a typed event table, computes
exact bounce counts and rates over trailing windows and all time (globally or
per group), checks them against warning and critical thresholds, renders alert
reports and fans them out into an outbox table.  Every function takes and
returns DataFrames so that batch jobs and Structured Streaming micro-batches
share the same transforms.
"""

__all__ = ["config", "schema", "session"]
