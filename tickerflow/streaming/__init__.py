"""Structured Streaming versions of the ingest jobs.

Each stream reads a folder of landed files with an explicit schema and a checkpoint.
Per micro-batch work runs in ``foreachBatch`` and writes under the batch id with
overwrite, and reads state only from earlier batch ids, so a replayed batch rewrites the
same output and a restarted query resumes from its checkpoint without loss or repeats.
"""
