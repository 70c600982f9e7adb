"""Structured Streaming versions of the incremental jobs.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes
from its last committed micro-batch without losing or repeating rows.
"""
