"""Exceptions raised by scorebook jobs."""


class ScorebookError(Exception):
    """Base class for errors caused by invalid data or arguments, rather than cluster failures or bugs."""


class MissingInputError(ScorebookError):
    """A required table or column is missing."""


class CheckFailed(ScorebookError):
    """A data quality check failed, so no downstream output was published."""
