"""Structured Streaming jobs: incremental upkeep of the actuals, scores and metric history.

Every job reads its feed with ``readStream``, merges each micro-batch into a
stored, date-partitioned table inside ``foreachBatch`` (rewriting only the
days the batch touches) and records progress in a checkpoint. The merge of a
batch is idempotent, so a batch replayed after a failure or a restart leaves
the table unchanged. Run with ``trigger(availableNow=True)`` for a scheduled
catch-up or with a processing-time trigger for a continuous job.
"""
