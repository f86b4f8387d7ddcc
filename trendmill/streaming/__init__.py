"""Structured Streaming jobs: dump files arrive over time and are loaded,
counted and ranked as they come.

Every query keeps its progress in a checkpoint folder, so a restart resumes
where it stopped.  Sinks that merge by key (``foreachBatch``) are idempotent:
replaying a micro-batch after a failure rewrites the same rows.
"""
