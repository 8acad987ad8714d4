"""Exceptions raised when a job cannot start or continue."""


class InputError(ValueError):
    """Raised when a job's input is missing, empty or not in the expected format."""
