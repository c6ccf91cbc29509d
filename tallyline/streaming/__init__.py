"""Structured Streaming jobs: staging, CRM upserts, running quality counts and bounded matching.

Each job reads a landing folder of arriving Parquet files with ``readStream``, keeps its
progress in a streaming checkpoint, and writes what each micro-batch produces as committed,
batch-numbered table versions.  Spark replays a micro-batch after a failure with the same batch
id, and a replayed batch writes the same content again under that id, so restarts and replays
never lose or double rows.
"""
