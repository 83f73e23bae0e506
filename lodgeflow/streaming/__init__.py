"""Structured Streaming jobs: incremental file loads and continuously updated results.

Every job keeps its progress in a checkpoint folder, so a stopped run resumes where it
left off, and runs with ``trigger(availableNow=True)``: it drains what has arrived and
stops, which suits scheduled runs; a long-running deployment swaps in a processing-time
trigger without other changes.
"""
