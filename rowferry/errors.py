"""Exceptions and exit codes that distinguish retryable from non-retryable job failures."""

EXIT_OK = 0
EXIT_FAILED = 1
EXIT_MISCONFIGURED = 2
EXIT_INTERRUPTED = 130


class UsageError(ValueError):
    """The job's arguments or configuration are invalid; retrying will not help."""


class LoadError(RuntimeError):
    """The job could not publish its result; the target remains in its last committed state."""


class PartialLoadError(LoadError):
    """A chunked load failed partway through; the reported rows and chunks remain committed to the table."""

    def __init__(self, table: str, rows_written: int, chunks: int, reason: object):
        super().__init__(
            f"the load of {table} stopped after {rows_written:,} row(s) in {chunks} chunk(s): {reason}"
        )
        self.table = table
        self.rows_written = rows_written
        self.chunks = chunks


def exit_code(error: BaseException) -> int:
    """Map `error` to a process exit code so that a scheduler can identify the type of failure."""
    if isinstance(error, KeyboardInterrupt):
        return EXIT_INTERRUPTED
    return (
        EXIT_MISCONFIGURED
        if isinstance(error, UsageError | FileNotFoundError)
        else EXIT_FAILED
    )


def require_positive(name: str, value: int) -> None:
    """Raise `UsageError` if a size or count is less than 1."""
    if value < 1:
        raise UsageError(f"{name} must be at least 1, not {value}")


def verify_equal(label: str, expected: object, actual: object) -> None:
    """Raise `LoadError` if a control total does not match its expected value."""
    if expected != actual:
        raise LoadError(f"{label}: expected {expected}, found {actual}")
