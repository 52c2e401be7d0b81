"""Structured Streaming jobs: replicas, queue draining, staging and counts.

Micro-batch bodies run through ``foreachBatch`` and publish versioned tables
keyed by the micro-batch id, so a micro-batch that Spark replays after a
failure finds its version complete and changes nothing.  The stream's own
checkpoint records progress; it is the acknowledgement of handled input.
"""
