"""Streaming jobs. Each processes the data that has arrived since its last run and returns its output table.

A job stores its checkpoint and output table in `output_dir`. When rerun with the same folder, on a schedule
or after a failure, it resumes from the checkpoint without losing or duplicating any input.
"""
