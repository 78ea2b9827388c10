"""Structured Streaming forms of the reports over a landed live feed.

Feed files land in a folder, one file per arrival (rows that landed
together); ``maxFilesPerTrigger`` = 1 makes each micro-batch one arrival, in
landing order. The lateness rule: a row is late when its time is below
W - D, W being the largest report time of earlier arrivals and D the allowed
lateness (1 s by default).
"""
