"""Structured Streaming jobs for incoming feed messages and archives.

Each ``start_*`` function returns a running query. With a trigger ``interval`` such as '10 seconds' it runs until
stopped; without one it processes the available data and terminates. Restarting on the same location resumes
from the checkpoint, and the output does not depend on restarts or micro-batch boundaries.

Batches must be in arrival order, but rows within a batch may be in any order. There is no watermark on bar
times, so bars are never dropped for being late. Spark's state store holds only a small entry per symbol or hour;
data that grows with the feed is stored in tables partitioned by day.
"""
