"""How to reach one database: what a task needs to open a connection, and when to try again."""

import importlib
import os
import random
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field, replace
from pathlib import Path
from typing import Any, Self

from rowferry.errors import UsageError
from rowferry.functions.connection_rules import POOL_DEFAULTS, RETRY_DEFAULTS
from rowferry.sources.dialects import Dialect


@dataclass(frozen=True)
class Endpoint:
    """A database's address. `secret` refers to its password, which is looked up only where a connection opens.

    `arguments` go to the client module's `connect`, and the `setup` statements run on every new connection.
    """

    dialect: Dialect
    arguments: Mapping[str, Any] = field(repr=False)
    secret: str | None = field(default=None, repr=False)
    setup: Sequence[str] = ()
    max_connections: int = POOL_DEFAULTS["max_size"]
    retry: Mapping[str, Any] = field(default_factory=dict)

    def in_schema(self, schema: str | None) -> Self:
        """This endpoint with `schema`, if one is given, as the place where table names are looked up."""
        if not schema:
            return self
        if not self.dialect.use_schema:
            raise UsageError(
                f"{self.dialect.name} has no schemas to find {schema!r} among"
            )
        return replace(
            self,
            setup=[
                *self.setup,
                self.dialect.use_schema.format(schema=self.dialect.quote(schema)),
            ],
        )

    @contextmanager
    def cursor(self, reading: bool = False) -> Iterator[Any]:
        """A cursor on a connection of its own. Both are closed however the block ends."""
        try:
            client = importlib.import_module(self.dialect.module)
        except ImportError as error:
            raise UsageError(
                f"{self.dialect.name} needs the Python module {self.dialect.module}"
            ) from error
        arguments = dict(self.arguments)
        if (
            reading
            and self.dialect.file_reader_arguments
            and Path(arguments["database"]).exists()
        ):
            arguments |= self.dialect.file_reader_arguments
        if self.secret and "password" in self.dialect.argument_names:
            arguments[self.dialect.argument_names["password"]] = look_up_secret(
                self.secret
            )
        with (
            closing(client.connect(**arguments)) as connection,
            closing(connection.cursor()) as cursor,
        ):
            for statement in self.setup:
                cursor.execute(statement)
            yield cursor

    @contextmanager
    def transaction(self, cursor: Any) -> Iterator[None]:
        """Commit what the block does on `cursor`, or roll it back if the block raises."""
        if self.dialect.begin:
            cursor.execute(self.dialect.begin)
        try:
            yield
        except BaseException:
            with suppress(Exception):
                cursor.execute("ROLLBACK")
            raise
        cursor.execute("COMMIT")

    def with_retries[T](self, attempt: Callable[[], T]) -> T:
        """Call `attempt` again after passing failures, as far as the retry policy allows. It must be repeatable."""
        policy = {**RETRY_DEFAULTS, **self.retry}
        started = time.monotonic()
        ceiling = policy["initial_backoff"]
        for _ in range(policy["max_attempts"] - 1):
            try:
                return attempt()
            except Exception as error:
                wait = ceiling * (random.random() if policy["jitter"] == "full" else 1)
                too_late = 0 < policy["max_elapsed"] < time.monotonic() - started + wait
                if too_late or not self.dialect.is_passing(error):
                    raise
            time.sleep(wait)
            ceiling = min(ceiling * policy["multiplier"], policy["max_backoff"])
        return attempt()


def look_up_secret(reference: str) -> str:
    """The value behind `env:NAME` (or a bare NAME), `file:PATH` or `literal:VALUE`."""
    scheme, _, name = (
        reference.partition(":") if ":" in reference else ("env", ":", reference)
    )
    match scheme.lower():
        case "literal":
            return name
        case "env" if name in os.environ:
            return os.environ[name]
        case "file" if Path(name).is_file():
            return Path(name).read_text().rstrip("\r\n")
    raise UsageError(f"the secret {reference} is not available on this machine")
