"""Built-in rules for classifying errors as transient (retryable) or permanent.

Rules are evaluated in order and the first match wins: programming errors, backend-specific codes, standard SQLSTATE
classes, and finally message patterns. Permanent patterns are checked before transient ones, so that a syntax error
near TIMEOUT is not retried. These rules are used by both error log triage and the database writer.
"""

import re
from collections.abc import Iterable, Mapping
from typing import NamedTuple

# Exception types that indicate a programming or configuration error.
_PROGRAMMING_ERRORS = """AttributeError ConfigurationError DriverNotInstalledError IndexError KeyError KeyboardInterrupt
    MemoryError NameError NotImplementedError NotSupportedError SecretError SyntaxError SystemExit TypeError
    UnsafeSQLError UsageError ValueError""".split()
# DB-API exception types for rejected statements and for connection failures.
_PERMANENT_DB_ERRORS = ("DataError", "IntegrityError", "ProgrammingError")
_DB_CONNECTION_ERRORS = ("InterfaceError", "OperationalError")
# OS-level exception types that may be transient.
_SYSTEM_ERRORS = """BlockingIOError BrokenPipeError ConnectionAbortedError ConnectionError ConnectionRefusedError
    ConnectionResetError InterruptedError OSError TimeoutError gaierror""".split()

# SQLSTATE classes and codes. Transient: connection, rollback, resource, lock and shutdown errors.
# Permanent: data, integrity, authorization and syntax errors.
_TRANSIENT_SQLSTATES = ("08", "40", "53", "55P03", "57P01", "57P02", "57P03")
_PERMANENT_SQLSTATES = ("22", "23", "28", "42")

# MySQL error codes; 2000 to 2099 are client-side network errors.
_MYSQL_TRANSIENT = (
    1040,
    1053,
    1152,
    1158,
    1159,
    1160,
    1161,
    1205,
    1213,
    1290,
    *range(2000, 2100),
)
_MYSQL_PERMANENT = (
    1045,
    1046,
    1049,
    1051,
    1054,
    1062,
    1064,
    1136,
    1146,
    1216,
    1217,
    1264,
    1292,
    1364,
    1406,
    1451,
    1452,
    1698,
)

# Oracle ORA error codes.
_ORACLE_TRANSIENT = (
    12,
    54,
    60,
    1033,
    1034,
    1089,
    1092,
    3113,
    3114,
    3135,
    4021,
    4068,
    12152,
    12170,
    12500,
    12514,
    12518,
    12520,
    12528,
    12537,
    12541,
    12571,
    25408,
    25409,
)
_ORACLE_PERMANENT = (
    1,
    900,
    902,
    903,
    904,
    905,
    906,
    907,
    911,
    913,
    917,
    918,
    920,
    923,
    933,
    936,
    942,
    947,
    957,
    972,
    979,
    1017,
    1031,
    1400,
    1722,
    1747,
    1858,
    2289,
    2290,
    2291,
    2292,
    12899,
)

# Snowflake error codes.
_SNOWFLAKE_TRANSIENT = (
    604,
    629,
    630,
    250001,
    250002,
    250003,
    250006,
    250007,
    390114,
    390195,
)
_SNOWFLAKE_PERMANENT = (
    1003,
    2003,
    2043,
    3001,
    3011,
    90105,
    100038,
    390100,
    390101,
    390102,
)

# Object store HTTP status codes and client exception types.
_HTTP_TRANSIENT = (408, 429, 500, 502, 503, 504)
_HTTP_PERMANENT = (400, 401, 403, 404, 409, 412)
_LAKE_TRANSIENT = ("IncompleteReadError", "ServiceRequestError", "ServiceResponseError")
_LAKE_PERMANENT = (
    "ClientAuthenticationError",
    "ResourceExistsError",
    "ResourceNotFoundError",
)

# Message substrings that indicate a permanent or a transient error.
_PERMANENT_PHRASES = (
    "syntax error",
    "does not exist",
    "no such table",
    "no such column",
    "unknown column",
    "unknown database",
    "invalid identifier",
    "invalid column",
    "duplicate key",
    "duplicate entry",
    "unique constraint",
    "integrity constraint",
    "not-null constraint",
    "foreign key constraint",
    "check constraint",
    "permission denied",
    "access denied",
    "insufficient privilege",
    "authentication failed",
    "invalid username",
    "incorrect syntax",
    "data type",
    "cannot be cast",
    "division by zero",
)
_TRANSIENT_PHRASES = (
    "connection reset",
    "connection refused",
    "connection aborted",
    "connection closed",
    "connection is closed",
    "connection already closed",
    "server closed the connection",
    "lost connection",
    "gone away",
    "broken pipe",
    "eof detected",
    "timeout",
    "timed out",
    "temporarily unavailable",
    "try again",
    "deadlock",
    "lock wait",
    "database is locked",
    "too many connections",
    "connection pool is full",
    "cannot allocate memory for",
    "could not connect",
    "no route to host",
    "name or service not known",
    "network is unreachable",
    "service unavailable",
    "503",
    "429",
    "throttl",
    "shutdown in progress",
    "is starting up",
    "in recovery",
    "terminating connection",
)


class RetryRule(NamedTuple):
    """A rule that searches for `pattern` in the lowercased `tested_field` of errors from `backend` (None for any)."""

    stage: str
    backend: str | None
    tested_field: str
    pattern: str
    retryable: bool


def _regex_alternation(tokens: Iterable[object]) -> str:
    return f"(?:{'|'.join(re.escape(str(token).lower()) for token in tokens)})"


def _error_type_matcher(names: Iterable[str]) -> tuple[str, str]:
    return "error_type", f"^{_regex_alternation(names)}$"


def _error_code_matcher(codes: Iterable[int]) -> tuple[str, str]:
    return "error_code", f"^0*{_regex_alternation(codes)}$"


def _sqlstate_matcher(prefixes: Iterable[str]) -> tuple[str, str]:
    return "sql_state", f"^{_regex_alternation(prefixes)}"


def _message_matcher(phrases: Iterable[str]) -> tuple[str, str]:
    return "text", _regex_alternation(phrases)


def _backend_rules(
    backend: str, *rule_specs: tuple[tuple[str, str], bool]
) -> list[RetryRule]:
    return [
        RetryRule("backend", backend, *matcher, retryable)
        for matcher, retryable in rule_specs
    ]


DEFAULT_RULES = (
    RetryRule("program_fault", None, *_error_type_matcher(_PROGRAMMING_ERRORS), False),
    *_backend_rules(
        "postgres",
        (_sqlstate_matcher([*_TRANSIENT_SQLSTATES, "58030"]), True),
        (_sqlstate_matcher(_PERMANENT_SQLSTATES), False),
        (_error_type_matcher([*_DB_CONNECTION_ERRORS, "AdminShutdown"]), True),
        (_error_type_matcher(_PERMANENT_DB_ERRORS), False),
    ),
    *_backend_rules(
        "mysql",
        (_error_code_matcher(_MYSQL_TRANSIENT), True),
        (_error_code_matcher(_MYSQL_PERMANENT), False),
        (_error_type_matcher([*_DB_CONNECTION_ERRORS, "PoolError"]), True),
        (_error_type_matcher(_PERMANENT_DB_ERRORS), False),
    ),
    *_backend_rules(
        "oracle",
        (_error_code_matcher(_ORACLE_TRANSIENT), True),
        (_error_code_matcher(_ORACLE_PERMANENT), False),
        (_message_matcher(f"ORA-{code:05d}" for code in _ORACLE_TRANSIENT), True),
        (_message_matcher(f"ORA-{code:05d}" for code in _ORACLE_PERMANENT), False),
        (_message_matcher(["DPY-4011", "DPY-6005"]), True),
    ),
    *_backend_rules(
        "snowflake",
        (_error_code_matcher(_SNOWFLAKE_TRANSIENT), True),
        (_error_code_matcher(_SNOWFLAKE_PERMANENT), False),
        (
            _error_type_matcher([*_DB_CONNECTION_ERRORS, "RequestExceedMaxRetryError"]),
            True,
        ),
        (
            (
                "text",
                f"(?s)^{_regex_alternation([*_PERMANENT_DB_ERRORS, 'DatabaseError'])}: (?=.*token).*expired",
            ),
            True,
        ),
        (_error_type_matcher([*_PERMANENT_DB_ERRORS, "DatabaseError"]), False),
    ),
    *_backend_rules(
        "sqlite",
        (("text", "(?s)^operationalerror: .*(?:locked|busy)"), True),
        (
            _error_type_matcher(
                ["IntegrityError", "OperationalError", "ProgrammingError"]
            ),
            False,
        ),
    ),
    *_backend_rules(
        "duckdb",
        (_message_matcher(["could not set lock"]), True),
        (("error_type", "exception$"), False),
    ),
    *_backend_rules(
        "adls",
        (_error_code_matcher(_HTTP_TRANSIENT), True),
        (_error_code_matcher(_HTTP_PERMANENT), False),
        (_error_type_matcher(_LAKE_TRANSIENT), True),
        (_error_type_matcher(_LAKE_PERMANENT), False),
    ),
    RetryRule(
        "sql_state", None, *_sqlstate_matcher([*_TRANSIENT_SQLSTATES, "HY000"]), True
    ),
    RetryRule("permanent_wording", None, *_message_matcher(_PERMANENT_PHRASES), False),
    RetryRule("system_error", None, *_error_type_matcher(_SYSTEM_ERRORS), True),
    RetryRule("passing_wording", None, *_message_matcher(_TRANSIENT_PHRASES), True),
)


def is_retryable(backend: str, error: Exception) -> bool:
    """Check whether an exception is retryable under the default rules. Unmatched errors are treated as permanent."""
    fields: Mapping[str, object] = {
        "error_type": type(error).__name__,
        "error_code": (
            None if isinstance(error, OSError) else getattr(error, "errno", None)
        ),
        "sql_state": getattr(error, "sqlstate", None),
        "text": f"{type(error).__name__}: {error}",
    }
    applicable = (rule for rule in DEFAULT_RULES if rule.backend in (None, backend))
    matches = (
        rule
        for rule in applicable
        if re.search(rule.pattern, str(fields[rule.tested_field] or "").lower())
    )
    return next((rule.retryable for rule in matches), False)
