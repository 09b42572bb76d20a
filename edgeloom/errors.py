"""Exceptions raised for expected job failures."""


class EdgeloomError(Exception):
    """Base class of every error in this module."""


class MissingInputError(EdgeloomError):
    """A required input table has no files."""


class OutputExistsError(EdgeloomError):
    """The output already exists and overwriting was not requested."""


class MalformedInputError(EdgeloomError):
    """A job in strict mode found a row that would otherwise be quarantined."""


class VerificationError(EdgeloomError):
    """The written output does not match its source."""
