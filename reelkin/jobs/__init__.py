"""Batch jobs that take input and output paths.

Jobs never overwrite existing data. Single-result jobs require a new output directory; resumable or
repeatable jobs add a new version under theirs. Each job returns its main result as written.
"""
