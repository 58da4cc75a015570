"""Exceptions that callers are expected to handle."""


class NoDataError(RuntimeError):
    """A job's input is empty or has too few rows. Nothing was written."""


class MissingInputError(FileNotFoundError):
    """A required file, table or saved model does not exist."""


class SourceMismatchError(ValueError):
    """A model or feature store belongs to a different source and student population. Nothing was written."""
