"""Structured Streaming jobs over arriving archive files.

Each job reads line files as a stream with a fixed schema, decodes the JSON
lines, and keeps its progress in a checkpoint folder so that a stopped job
resumes where it left off.  ``trigger(availableNow=True)`` processes what
has arrived and stops; a long-running deployment uses a processing-time
trigger instead.  No job uses a watermark: the archive delivers events up to
days late and none may be dropped.  What was seen before lies in tables by day
instead of streaming state, and a micro-batch reads only the days it touches.
"""
