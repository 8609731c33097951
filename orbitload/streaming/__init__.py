"""Loads and monitors as restartable Structured Streaming queries.

Every stream keeps its progress in a checkpoint and runs with
``trigger(availableNow=True)``: one invocation processes what has landed since
the previous one and stops, which is how the nightly schedule uses it.
"""
