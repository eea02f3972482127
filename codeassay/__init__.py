"""Collect, measure, label and classify Python source files with Spark."""

__version__ = "0.1.0"
