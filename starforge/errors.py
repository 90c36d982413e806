"""Exceptions that jobs raise for invalid input."""


class StarforgeError(Exception):
    """Base class of every error raised by this library."""


class SchemaError(StarforgeError):
    """A table is missing a column declared in its spec."""


class RejectedLinesError(StarforgeError):
    """A strict load encountered lines that do not match the table schema."""


class KeyViolationError(StarforgeError):
    """Rows about to be committed violate a primary or foreign key constraint."""


class ExtractError(StarforgeError):
    """A strict extract encountered failed or unreadable responses."""
