"""Structured Streaming jobs over visit lines and profile changes.

Every job keeps its progress in a checkpoint folder, so a stopped and
restarted job neither loses nor repeats input. Results land in keyed tables
published per micro-batch, or in one folder per micro-batch that a replay
rewrites whole; either way a replayed micro-batch changes nothing.
"""
