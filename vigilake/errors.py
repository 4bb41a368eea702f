"""Exceptions for data problems, as opposed to bugs or cluster failures."""


class DataError(Exception):
    """Base class for errors caused by a job's input data."""


class MissingInputError(DataError):
    """A required input table or directory does not exist."""


class EmptyInputError(DataError):
    """An input exists but contains no data to process."""


class MissingColumnsError(DataError):
    """An input is missing required columns."""


class RejectedRowsError(DataError):
    """Rows violate a validation rule that the job is configured to enforce."""


class ReconciliationError(DataError):
    """Output data does not reconcile with its source."""
