"""Exceptions that callers of the load jobs are expected to handle."""

from collections.abc import Collection

from pyspark import errors

# Errors caused by bad data in a load step or hook. Other errors are not attributed to a client.
DATA_ERRORS = (
    ArithmeticError,
    errors.ArithmeticException,
    errors.ArrayIndexOutOfBoundsException,
    errors.DateTimeException,
    errors.NumberFormatException,
    errors.PythonException,
    errors.SparkRuntimeException,
)


class MissingTableError(FileNotFoundError):
    """Raised when a required table does not exist."""


class SchemaMismatchError(ValueError):
    """Raised when rows cannot be merged into a table because the schemas do not match."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another job modifies a table while this job is writing to it."""


class ClientError(RuntimeError):
    """Raised when a load fails for specific clients. Other clients are not affected."""

    def __init__(self, clients: Collection[str], reason: str):
        self.clients = clients
        self.reason = reason
        super().__init__(f"{clients}: {reason}")


def format_error(error: BaseException) -> str:
    """Return the error type and the first line of its message, short enough for a log table."""
    first_line, _, _ = str(error).strip().partition("\n")
    return f"{type(error).__name__}: {first_line}"
