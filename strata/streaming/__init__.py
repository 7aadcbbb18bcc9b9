"""Structured Streaming jobs: incremental versions of the batch loads.

Every stream keeps its progress in a checkpoint folder on shared storage and
runs with ``trigger(availableNow=True)``: a run processes what has landed since
the last one and stops, so the same job serves scheduled and continuous use.
"""
