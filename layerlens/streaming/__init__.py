"""Structured Streaming jobs: incremental silver, image file facts and live confusion counts.

Each job keeps its progress and state in a checkpoint folder, so a stopped job
restarts where it left off: the sources replay nothing already committed, state
stores remember seen keys, and sinks are either Spark's exactly-once file sink or
batch-keyed overwrites that a replayed batch simply rewrites.
"""
