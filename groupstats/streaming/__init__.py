"""Structured Streaming jobs that keep the study's tables current.

Each job reads raw survey files as they arrive, keeps its progress and
state in a checkpoint under the shared folder, and writes every micro-batch
to a path named by its batch id, so a batch replayed after a failure
overwrites its own output instead of adding to it.
"""
