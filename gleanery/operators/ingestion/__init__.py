"""Convert landed API responses, dataset archives, web pages and uploads into documents.

An invalid delivery never fails the job; the error is recorded in its ``status``.
"""
