"""End-to-end jobs that chain operators, write to an output directory and report a run summary."""
