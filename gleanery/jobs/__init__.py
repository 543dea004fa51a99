"""Jobs that combine operators with their reads and writes.

A job that modifies a warehouse writes in a single commit, rejects concurrent runs, and is safe to rerun.
"""
