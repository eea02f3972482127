"""Structured Streaming versions of the batch jobs, which update stored tables incrementally.

No job uses a watermark, so duplicates and late rows are detected no matter how late they arrive.
"""
