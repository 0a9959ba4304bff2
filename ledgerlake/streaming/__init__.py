"""Structured Streaming jobs: live KPIs and charts, activity-log landing and ERP sync.

Every job is split into a pure transformation (works on a batch or a
streaming DataFrame, so it can be checked against a batch run) and a runner
that wires it to a file source, a checkpoint folder and a sink.
"""
