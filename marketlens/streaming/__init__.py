"""Structured Streaming versions of the incremental jobs.

Every stream reads landed files (``readStream``), processes each micro-batch in
``foreachBatch`` and keeps its progress in a checkpoint folder. All writes of a micro-batch are
keyed by its batch id or are upserts, so a batch replayed after a failure writes the same
result again; only the partitions that a batch changes are written (see ``sources.tables``).
"""
