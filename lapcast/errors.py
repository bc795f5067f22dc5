"""Exceptions raised when a job's input data is invalid."""


class NothingToTrainError(ValueError):
    """The input has no usable training rows."""


class DuplicateKeyError(ValueError):
    """A lookup table that requires unique keys contains duplicates."""
