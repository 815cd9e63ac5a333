"""Incremental jobs on Structured Streaming.

Landed files and saved responses are read as streams of files, oldest
first; each job keeps its progress in a checkpoint folder so that a stopped
run resumes after the last committed micro-batch. No watermark bounds
lateness: a backfilled reading is loaded whenever it lands.
"""
