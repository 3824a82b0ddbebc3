"""Incremental merges of the change feeds and streaming rollups.

Large state (current rentals and customers, the incremental facts, the
rentals behind the streaming counts) lives in
:class:`~marquee.streaming.tables.KeyRangeTable` folders: Parquet partitioned
by ranges of the key, where an update rewrites only the ranges it touches.
Progress (high-water marks, micro-batch ids) is appended to a small log after
each update.  Updates recompute a touched range completely, so repeating one
after a stop changes nothing.  Small results are kept as whole snapshots with
a commit log (:class:`~marquee.streaming.tables.VersionedTable`).
"""
