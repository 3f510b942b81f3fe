"""Streaming jobs. Each ingests input files as they land and incrementally updates the tables in `output_dir`.

A job processes all available files, returns its main table and exits, unless its `Pace` sets an interval.
When restarted with the same `output_dir`, it resumes from its checkpoint without losing or duplicating input.
"""
