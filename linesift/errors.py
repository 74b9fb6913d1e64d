"""Exceptions for problems with a job's input, output or configuration."""


class LinesiftError(Exception):
    """Base class for all exceptions explicitly raised by this library."""


class MissingInputError(LinesiftError, FileNotFoundError):
    """A required folder or file is missing or contains no session data."""


class InvalidInputError(LinesiftError, ValueError):
    """An input exists but lacks the required columns or layout."""


class IncompleteWriteError(LinesiftError):
    """A written table does not match the rows passed to the writer."""


class SetupError(LinesiftError):
    """The Spark session is missing configuration required to run a job safely."""
