"""Structured Streaming jobs for ratings and raw interaction files as they arrive.

Every job reads a folder that files land in, keeps its progress (and any
operator state) in a checkpoint folder, and commits results through
``foreachBatch`` into versioned or append-only tables keyed by batch id, so
a restart replays at most the last uncommitted batch and never applies a
batch twice.
"""
