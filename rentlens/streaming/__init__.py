"""Streaming and incremental versions of the listing and report jobs.

Inputs are folders that receive new files; Spark's file stream source
remembers which files it has read in the query's checkpoint, so a restart
continues where the last committed batch ended.  Every sink is either
Spark's exactly-once file sink or a write keyed by batch id that a replay
overwrites, so no output row is lost or written twice.
"""
