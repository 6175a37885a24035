"""Structured Streaming jobs that keep stored tables up to date.

Late-arriving rows are never dropped, and results do not depend on batch boundaries, arrival order or
restarts.
"""
