"""Structured Streaming jobs over the request log as it arrives.

Each micro-batch's partial counts are stored under its number, and the days it touched are
rebuilt from all their partial counts. A repeated micro-batch replaces its own counts, so
results are exactly once, and a row may come arbitrarily late.
"""
