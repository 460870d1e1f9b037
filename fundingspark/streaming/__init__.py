"""Structured Streaming jobs: continuous ingest, freshness, spreads and alerts.

Every job keeps its progress in a checkpoint folder, so a restart resumes
where it stopped; writes inside ``foreachBatch`` are idempotent per batch
(overwrite of a batch-labelled folder, or an anti-join on the natural key),
so a replayed micro-batch changes nothing.
"""
