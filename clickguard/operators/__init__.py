"""DataFrame -> DataFrame operators: counters, detectors, attribution, profiling, windows."""
