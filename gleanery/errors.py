"""Exceptions that callers can handle."""


class GleaneryError(Exception):
    """Base class of the errors raised by this package."""


class UnusableTableError(GleaneryError, ValueError):
    """A table lacks the columns or rows that a job needs."""


class ConcurrentRunError(GleaneryError):
    """Another run is modifying the same warehouse."""
