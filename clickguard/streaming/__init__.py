"""Structured Streaming jobs: the live detectors, sliding counts, the windowed
outer join, the raw-stream archive and the dump-file line stream.

Every job checkpoints its progress and state under a folder the caller names,
and writes through exactly-once file sinks, so a restart neither loses nor
repeats output.
"""
