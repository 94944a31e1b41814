"""Structured Streaming forms: per-micro-batch scans with carried totals, keyed state, sinks.

``batch_scan`` runs each micro-batch through the table plans (hot keys split)
and carries per-key totals from batch to batch; ``state`` keeps per-key state
in Spark's state store (``applyInPandasWithState``); ``sinks`` writes
committed files, hour buckets, Kafka records, JDBC rows and user writers.
"""
