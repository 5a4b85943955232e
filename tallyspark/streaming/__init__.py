"""Structured Streaming versions of the jobs.

Every aggregate runs in update mode with its state in Spark's state store and
its progress in a checkpoint folder, so a stopped job resumes where it left
off, losing and repeating no input row.  After each micro-batch the changed
result rows are written to a result table (see ``runner``).
"""

__all__ = []
