"""Structured Streaming versions of the jobs.

Every stream keeps its progress and operator state in a checkpoint folder, so a query
that is stopped (even mid-batch) and started again with the same checkpoint resumes
where it left off.  Sinks are exactly-once: either Spark's file sink, whose log names
the committed files, or a per-batch write that replaces the partition of its batch id,
so a replayed batch overwrites its own earlier output instead of adding to it.
"""
