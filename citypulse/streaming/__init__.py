"""Keeping daily tables current as input arrives: Structured Streaming jobs and
load-at-a-time incremental jobs, both restartable without losing or
double-counting rows."""
