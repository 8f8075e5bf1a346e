"""Structured Streaming versions of the ingest and training-report jobs.

All streams run from a file source with a checkpoint under the shared folder,
so a stopped job resumes from its saved offsets and state.  Sinks are
idempotent per micro-batch: a replayed batch overwrites exactly the output it
wrote before, so nothing is lost or written twice.
"""
