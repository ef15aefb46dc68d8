"""Exceptions for expected job failures, as opposed to crashes."""


class JobError(Exception):
    """Base class for job failures. The CLI logs the message and exits with code 1."""


class CheckFailedError(JobError):
    """Raised when data or a model fails a validation check that gates the next step."""


class MissingInputError(JobError):
    """Raised when a required input, such as a model version or a baseline, does not exist."""
