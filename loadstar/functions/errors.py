"""Column rules that label a logged error retryable or permanent.

The log holds what a job saw: the exception's type name, its SQLSTATE, the
vendor's code and the message. The rules run in order, first match wins:

1. a type that is always a bug or a misconfiguration is permanent;
2. a type the caller lists as retryable is retryable;
3. the backend's own verdict from its codes and driver type names;
4. a transient SQLSTATE (or class 08, 40, 53) is retryable;
5. a permanent marker in ``"<type>: <message>"`` (lower-cased) is permanent;
6. connection, timeout and most OS error types are retryable;
7. a transient marker is retryable; anything else is permanent.

Code tables are small literal sets, evaluated as ``isin`` inside generated
code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exception types that retrying can never help.
NEVER_RETRY_TYPES = (
    "SyntaxError", "TypeError", "NameError", "AttributeError", "IndexError", "KeyError",
    "ValueError", "NotImplementedError", "ConfigurationError", "SecretError", "UnsafeSQLError",
    "NotSupportedError", "DriverNotInstalledError", "KeyboardInterrupt", "SystemExit", "MemoryError",
)
# Built-in subclasses of the types above, which a type name alone does not reveal.
NEVER_RETRY_SUBTYPES = (
    "IndentationError", "TabError", "UnicodeError", "UnicodeDecodeError", "UnicodeEncodeError",
    "UnicodeTranslateError", "UnboundLocalError",
)

# Substrings (lower case) that mark an error as transient.
TRANSIENT_MARKERS = (
    "connection reset", "connection refused", "connection aborted", "connection closed",
    "connection is closed", "connection already closed", "connection timed out",
    "server closed the connection", "lost connection", "gone away", "broken pipe", "eof detected",
    "timeout", "timed out", "temporarily unavailable", "try again", "deadlock", "lock wait",
    "database is locked", "too many connections", "connection pool is full",
    "cannot allocate memory for", "could not connect", "no route to host",
    "name or service not known", "network is unreachable", "service unavailable", "503", "429",
    "throttl", "shutdown in progress", "is starting up", "in recovery", "terminating connection",
)
# Substrings (lower case) that mark an error as permanent; checked before the transient ones.
PERMANENT_MARKERS = (
    "syntax error", "does not exist", "no such table", "no such column", "unknown column",
    "unknown database", "invalid identifier", "invalid column", "table or view does not exist",
    "duplicate key", "duplicate entry", "unique constraint", "integrity constraint",
    "not-null constraint", "foreign key constraint", "check constraint", "permission denied",
    "access denied", "insufficient privilege", "authentication failed",
    "password authentication failed", "invalid username", "incorrect syntax", "data type",
    "cannot be cast", "division by zero",
)
# SQLSTATE values that are transient whatever the backend.
TRANSIENT_SQLSTATES = (
    "08000", "08001", "08003", "08004", "08006", "08007", "08S01",
    "40001", "40003", "40P01",
    "53000", "53100", "53200", "53300",
    "57P01", "57P02", "57P03", "55P03",
    "HY000",
)
TRANSIENT_SQLSTATE_CLASSES = ("08", "40", "53")

# Connection, timeout and OS error types that are worth retrying.
RETRYABLE_OS_TYPES = (
    "ConnectionError", "ConnectionResetError", "ConnectionRefusedError", "ConnectionAbortedError",
    "BrokenPipeError", "TimeoutError", "OSError", "IOError", "EnvironmentError", "BlockingIOError",
    "ChildProcessError", "FileExistsError", "InterruptedError", "NotADirectoryError",
    "ProcessLookupError", "gaierror", "herror", "SSLError",
)

# Backend names as configured, and the backend each one means.
BACKEND_ALIASES = {"postgresql": "postgres", "mariadb": "mysql", "azure_blob": "adls"}

# PostgreSQL SQLSTATEs worth retrying, and those that never succeed on retry.
POSTGRES_RETRYABLE_SQLSTATES = (
    "08000", "08003", "08006", "08001", "08004", "08007", "08P01",
    "40001", "40P01",
    "53000", "53100", "53200", "53300", "55P03",
    "57P01", "57P02", "57P03", "58030",
)
POSTGRES_PERMANENT_SQLSTATES = (
    "23505", "23503", "23502", "23514", "23P01",
    "42601", "42703", "42P01", "42P07", "42883", "42501", "42804",
    "28000", "28P01",
    "22001", "22003", "22007", "22012", "22P02",
)
# MySQL error numbers worth retrying, and those that never succeed on retry.
MYSQL_RETRYABLE_ERRNOS = (
    1040, 1053, 1152, 1158, 1159, 1160, 1161, 1205, 1213, 1290,
    2002, 2003, 2005, 2006, 2013, 2055,
)
MYSQL_PERMANENT_ERRNOS = (
    1045, 1046, 1049, 1051, 1054, 1062, 1064, 1136, 1146, 1216, 1217,
    1264, 1292, 1364, 1406, 1451, 1452, 1698,
)
# Oracle ORA numbers worth retrying, and those that never succeed on retry.
ORACLE_RETRYABLE_CODES = (
    12, 54, 60, 1033, 1034, 1089, 1092, 3113, 3114, 3135, 4021, 4068,
    12152, 12170, 12500, 12514, 12518, 12520, 12528, 12537, 12541, 12571,
    25408, 25409,
)
ORACLE_PERMANENT_CODES = (
    1, 900, 902, 903, 904, 905, 906, 907, 911, 913, 917, 918, 920, 923,
    933, 936, 942, 947, 957, 972, 979, 1017, 1031, 1400, 1722, 1747,
    1858, 2289, 2290, 2291, 2292, 12899,
)
# Snowflake connector codes worth retrying, and those that never succeed on retry.
SNOWFLAKE_RETRYABLE_CODES = (
    "250001", "250002", "250003", "250006", "250007",
    "390114", "390195", "604", "000629", "000630",
)
SNOWFLAKE_PERMANENT_CODES = (
    "001003", "002003", "002043", "090105", "100038",
    "390100", "390101", "390102", "003001", "003011",
)
# Object-store HTTP statuses worth retrying, and those that mean stop.
ADLS_RETRYABLE_STATUS = (408, 429, 500, 502, 503, 504)
ADLS_PERMANENT_STATUS = (400, 401, 403, 404, 409, 412)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _any_contains(text: Column, markers: Sequence[str]) -> Column:
    """True when ``text`` contains any marker (plain substring searches)."""
    found = text.contains(markers[0])
    for m in markers[1:]:
        found = found | text.contains(m)
    return found


def _blank_to_null(c: Column) -> Column:
    return F.when(F.trim(c) != "", c)


def canonical_backend(backend) -> Column:
    """The backend a configured name means (aliases resolved)."""
    b = F.lower(_col(backend))
    expr = b
    for alias, name in BACKEND_ALIASES.items():
        expr = F.when(b == alias, F.lit(name)).otherwise(expr)
    return expr


def sqlstate_is_transient(sqlstate) -> Column:
    """True for a transient SQLSTATE or class; false for another; null when absent."""
    s = F.upper(_col(sqlstate))
    return F.when(s.isNull() | (s == ""), F.lit(None).cast("boolean")).otherwise(
        s.isin(*TRANSIENT_SQLSTATES) | F.substring(s, 1, 2).isin(*TRANSIENT_SQLSTATE_CLASSES)
    )


def _verdict(rules: Sequence[tuple[Column, bool]]) -> Column:
    """First matching (condition, verdict), else null (no opinion)."""
    expr = F.lit(None).cast("boolean")
    for cond, verdict in reversed(rules):
        expr = F.when(cond, F.lit(verdict)).otherwise(expr)
    return expr


def backend_verdict(backend, error_type, sqlstate, code, message) -> Column:
    """The backend's own opinion: true, false, or null for none."""
    msg = _col(message)
    return _backend_verdict(
        canonical_backend(backend),
        _col(error_type),
        F.upper(_blank_to_null(_col(sqlstate))),
        _blank_to_null(_col(code)),
        F.lower(msg),
        F.upper(msg),
    )


def _backend_verdict(b: Column, t: Column, state: Column, vendor: Column, lowered: Column, text: Column) -> Column:
    """The verdict from already normalised inputs: canonical backend, type,
    upper-case SQLSTATE, vendor code, and the message in lower and upper case."""
    sqlite = (
        F.when(t.isin("IntegrityError", "ProgrammingError", "NotSupportedError"), F.lit(False))
        .when(t == "OperationalError", (F.instr(lowered, "locked") > 0) | (F.instr(lowered, "busy") > 0))
    )

    pg_state = F.coalesce(state, F.upper(F.when(vendor.rlike(r"^[0-9A-Za-z]{5}$"), vendor)))
    postgres = _verdict([
        (pg_state.isin(*POSTGRES_PERMANENT_SQLSTATES), False),
        (pg_state.isin(*POSTGRES_RETRYABLE_SQLSTATES) | F.substring(pg_state, 1, 2).isin("08", "40", "53"), True),
        (F.substring(pg_state, 1, 2).isin("22", "23", "42", "28"), False),
        (t.isin("OperationalError", "InterfaceError", "AdminShutdown"), True),
        (t.isin("ProgrammingError", "IntegrityError", "DataError", "NotSupportedError"), False),
    ])

    my_code = F.coalesce(vendor, state)
    errno = F.when(my_code.rlike(r"^[0-9]+$"), my_code.try_cast("int"))
    mysql = _verdict([
        (errno.isin(*MYSQL_RETRYABLE_ERRNOS), True),
        (errno.isin(*MYSQL_PERMANENT_ERRNOS), False),
        ((errno >= 2000) & (errno < 2100), True),
        (t.isin("InterfaceError", "OperationalError", "PoolError"), True),
        (t.isin("ProgrammingError", "IntegrityError", "DataError", "NotSupportedError"), False),
    ])

    ora = F.regexp_extract(F.upper(F.coalesce(vendor, F.lit(""))), r"^(?:ORA-)?([0-9]+)$", 1)
    ora_code = F.when(ora != "", ora.try_cast("int"))
    # Every "ORA-nnnnn" in the message, found in one scan.
    mentioned = F.regexp_extract_all(text, F.lit(r"ORA-([0-9]{5})"), 1)
    oracle = _verdict([
        (ora_code.isin(*ORACLE_RETRYABLE_CODES), True),
        (ora_code.isin(*ORACLE_PERMANENT_CODES), False),
        (F.arrays_overlap(mentioned, F.array(*[F.lit(f"{n:05d}") for n in ORACLE_RETRYABLE_CODES])), True),
        (F.arrays_overlap(mentioned, F.array(*[F.lit(f"{n:05d}") for n in ORACLE_PERMANENT_CODES])), False),
        (text.contains("DPY-4011") | text.contains("DPY-6005"), True),
    ])

    sf_raw = F.coalesce(vendor, state)
    sf_code = F.when(
        sf_raw.rlike(r"^[0-9]{1,5}$"), F.lpad(sf_raw, 6, "0")
    ).otherwise(sf_raw)
    sf_stripped = F.regexp_replace(sf_code, r"^0+", "")
    sf_retry_stripped = sorted({c.lstrip("0") for c in SNOWFLAKE_RETRYABLE_CODES})
    token_expired = lowered.contains("token") & lowered.contains("expired")
    snowflake = _verdict([
        (sf_code.isin(*SNOWFLAKE_RETRYABLE_CODES) | sf_stripped.isin(*sf_retry_stripped), True),
        (sf_code.isin(*SNOWFLAKE_PERMANENT_CODES), False),
        (t.isin("OperationalError", "InterfaceError", "RequestExceedMaxRetryError"), True),
    ])
    snowflake = F.coalesce(
        snowflake,
        F.when(t.isin("ProgrammingError", "IntegrityError", "DataError", "DatabaseError"), token_expired),
    )

    status = F.when(vendor.rlike(r"^[0-9]+$"), vendor.try_cast("int"))
    adls = _verdict([
        (status.isin(*ADLS_RETRYABLE_STATUS), True),
        (status.isin(*ADLS_PERMANENT_STATUS), False),
        (t.isin("ServiceRequestError", "ServiceResponseError", "IncompleteReadError"), True),
        (t.isin("ClientAuthenticationError", "ResourceNotFoundError", "ResourceExistsError"), False),
    ])

    return (
        F.when(b == "sqlite", sqlite)
        .when(b == "postgres", postgres)
        .when(b == "mysql", mysql)
        .when(b == "oracle", oracle)
        .when(b == "snowflake", snowflake)
        .when(b == "adls", adls)
    )


def with_verdict(
    df: DataFrame,
    backend: str = "backend",
    error_type: str = "error_type",
    sqlstate: str = "sqlstate",
    code: str = "code",
    message: str = "message",
    retry_on: Sequence[str] = (),
    never_retry: Sequence[str] = (),
) -> DataFrame:
    """``df`` with ``retryable`` (boolean) and ``rule`` (the rule that decided).

    The inputs of the rules are computed once as columns of their own, so
    each rule reads them instead of re-evaluating them, which keeps the
    generated code small.
    """
    t = F.col(error_type)
    # Normalised inputs first, each computed once and read by every rule.
    inputs = df.select(
        "*",
        canonical_backend(F.col(backend)).alias("__b"),
        F.upper(_blank_to_null(F.col(sqlstate))).alias("__state"),
        _blank_to_null(F.col(code)).alias("__vendor"),
        F.lower(F.col(message)).alias("__lower"),
        F.upper(F.col(message)).alias("__upper"),
    )
    staged = inputs.withColumn(
        "__backend_verdict",
        _backend_verdict(F.col("__b"), t, F.col("__state"), F.col("__vendor"), F.col("__lower"), F.col("__upper")),
    ).withColumn("__text", F.lower(F.concat_ws(": ", t, F.col(message))))
    staged = staged.withColumn("__permanent_marker", _any_contains(F.col("__text"), PERMANENT_MARKERS)).withColumn(
        "__transient_marker", _any_contains(F.col("__text"), TRANSIENT_MARKERS)
    )
    state = F.upper(_blank_to_null(F.col(sqlstate)))
    never = tuple(NEVER_RETRY_TYPES) + tuple(NEVER_RETRY_SUBTYPES) + tuple(never_retry)
    steps = [
        (t.isin(*never), F.lit(False), "never_retry_type"),
        (t.isin(*retry_on) if retry_on else F.lit(False), F.lit(True), "retry_on_type"),
        (F.col("__backend_verdict").isNotNull(), F.col("__backend_verdict"), "backend"),
        (state.isin(*TRANSIENT_SQLSTATES) | F.substring(state, 1, 2).isin(*TRANSIENT_SQLSTATE_CLASSES),
         F.lit(True), "transient_sqlstate"),
        (F.col("__permanent_marker"), F.lit(False), "permanent_marker"),
        (t.isin(*RETRYABLE_OS_TYPES), F.lit(True), "connection_or_os_type"),
        (F.col("__transient_marker"), F.lit(True), "transient_marker"),
    ]
    rule = F.lit("unknown")
    for cond, _, name in reversed(steps):
        rule = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(rule)
    staged = staged.withColumn("rule", rule)
    retryable = F.lit(False)
    for _, value, name in reversed(steps):
        retryable = F.when(F.col("rule") == name, value).otherwise(retryable)
    return staged.withColumn("retryable", retryable.cast("boolean")).drop(
        "__b", "__state", "__vendor", "__lower", "__upper",
        "__backend_verdict", "__text", "__permanent_marker", "__transient_marker",
    )
