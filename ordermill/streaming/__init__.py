"""Structured Streaming jobs that keep output tables current as feed rows and updates arrive.

Updates can arrive over a year late and must still be processed, so no job sets a watermark. Results
are independent of arrival order and batch boundaries, and jobs can be restarted at any point.
"""
