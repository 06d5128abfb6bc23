"""Structured Streaming jobs: the detector, windowed alert counters, the
raw-document index, the capture archive and running word counts."""
