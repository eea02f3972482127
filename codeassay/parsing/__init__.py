"""Adapter between Python's standard parser and Spark rows.

This is the only per-file Python in the analysis. It extracts syntax elements and their locations;
all metrics and findings are computed in Spark. Source code is parsed, never compiled or executed.
"""

from codeassay.session import ship_module_to_executors

ship_module_to_executors(__name__)
