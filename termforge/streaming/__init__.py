"""Structured Streaming jobs: change feeds and arriving files.

Every job writes through ``foreachBatch`` into batch folders named by the
micro-batch id and published atomically.  With the query's checkpoint, a
restart replays at most the last uncommitted micro-batch, whose folder is
then found and skipped, so no row is lost or written twice.
"""
