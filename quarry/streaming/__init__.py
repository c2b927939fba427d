"""Structured Streaming versions of the jobs.

Sources watch a folder for new files; the transformations are the batch
operators applied to the stream.  Every query keeps its progress and state
in a checkpoint location, so stopping and restarting it on the same
location neither loses nor repeats input.
"""
