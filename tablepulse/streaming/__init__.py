"""Structured Streaming jobs that keep the reports up to date.

No job sets a watermark, because late data must count toward its event-time month however late it arrives. Final
results are independent of arrival order, micro-batch boundaries and restarts.
"""
