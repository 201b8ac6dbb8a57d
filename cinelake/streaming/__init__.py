"""Structured Streaming jobs over the request log, the landing notifications and markers.

Every job reads a streaming DataFrame, keeps its state in the checkpoint folder it is
given, and writes through an exactly-once sink, so a stop and restart neither loses nor
repeats input.  Runs use trigger(availableNow=True): they process what has arrived and
stop, which suits both a scheduler and a long-running loop.
"""
