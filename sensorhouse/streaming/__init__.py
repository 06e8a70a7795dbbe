"""Incremental processing with Structured Streaming.

Silver is kept by a stateful keep-first-arrival operator (one Boolean of
state per event_id, no watermark, so nothing is dropped for lateness) and
written to an exactly-once file sink.  Gold tables are streaming aggregates
over that Silver sink in complete mode, published by an idempotent
``foreachBatch`` snapshot write.  Checkpoints make every query resumable.
"""
