"""Structured Streaming jobs: upserting flight versions, scoring weather, following model quality.

Every stream keeps its progress in a checkpoint folder, so a stopped job
restarts from the last committed batch. Sinks are either Spark's file sink
(exactly-once appends) or ``foreachBatch`` writers whose effect is the same
when a batch is replayed.
"""
