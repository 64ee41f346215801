"""Exceptions for job failures that the user can fix, reported as plain error messages."""


class JobError(Exception):
    """A job cannot proceed with the given input."""


class SettingError(JobError, ValueError):
    """An option has an invalid value."""


class NoInputError(JobError):
    """A job found no input data."""


class MissingColumnsError(JobError):
    """An input is missing required columns."""


class UnsafeOutputError(JobError):
    """Writing to the output path would overwrite or contaminate the job's input."""


class RowCountError(JobError):
    """A job's input and output row counts do not reconcile."""


class NoTrainingRowsError(JobError):
    """The training set is empty."""

    def __init__(self):
        super().__init__(
            "There are no training rows; check the input and the sample fraction"
        )
