"""Move rows between the stores that a configuration file names.

Exit codes: 0 success, 1 the job failed and a rerun may help, 2 wrong arguments or configuration, 130 interrupted.
"""

import argparse
import inspect
import logging
import re
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, expr

from rowferry.errors import EXIT_OK, UsageError, exit_code
from rowferry.jobs.bulk_copy import copy_into_database, copy_through_stage
from rowferry.jobs.copying import (
    Cleaning,
    copy_changes,
    copy_resumably,
    copy_table,
    copy_tables,
    repair,
    synchronise,
)
from rowferry.jobs.database_changes import (
    append_atomically,
    load_in_order,
    merge_staged,
    get_resume_offset,
)
from rowferry.jobs.file_loads import FILE_SUFFIXES, load_files
from rowferry.jobs.loading import load, upsert_feed
from rowferry.jobs.statements import run_statement, parse_typed_params
from rowferry.operators.columns import define_schema
from rowferry.operators.reconcile import compare_rows
from rowferry.operators.upsert import ONE_PER_KEY
from rowferry.plans.catalog import discover_jobs
from rowferry.reporting import DEFAULT_CHUNK_SIZE, log, log_progress
from rowferry.session import start_session
from rowferry.sources.connections import Connections, Store, Target
from rowferry.sources.csv_objects import CsvOptions
from rowferry.sources.database import Database, DatabaseTable
from rowferry.sources.table import Table, TableFolder
from rowferry.sources.text_files import EXPORT_FORMATS, export_rows
from rowferry.workspace import make_temp_path

_PREVIEW_ROWS = 100
_PREVIEW_WIDTH = 60


class Commands:
    """One method per command, over the parsed arguments. A method that returns nothing has succeeded."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args
        self._connections: Connections | None = None

    def query(self) -> None:
        """Run one statement; show or export its rows, or tell how many it affected."""
        args = self.args
        sql = Path(args.file).read_text(encoding="utf-8") if args.file else args.sql
        named = dict(item.partition("=")[::2] for item in args.named)
        values = parse_typed_params(self.spark, [*named.values()] or args.param)
        params = dict(zip(named, values)) or values
        outcome = run_statement(
            self._open(args.connection), sql, params, args.returns, args.limit
        )
        if outcome.rows is None:
            print(f"{outcome.affected} row(s) affected")
        else:
            self._deliver(outcome.rows)

    def create(self) -> None:
        """Define an empty table."""
        args = self.args
        target = self._open(self.args.connection).table(self.args.table)
        if target.exists():
            raise UsageError(f"the table {args.table} already exists")
        target.create(
            define_schema(
                args.columns,
                args.key,
                dict(item.partition("=")[::2] for item in args.default),
            )
        )

    def load(self) -> None:
        """Load a CSV or JSON-lines file of any size, or a folder of them, into a table."""
        args = self.args
        target = self._open(self.args.connection).table(self.args.table)
        options = CsvOptions(
            args.encoding, args.delimiter, args.null_marker, args.column_name
        )
        how = {
            "upsert_keys": args.upsert_key,
            "truncate": args.truncate,
            "max_rejected": args.max_rejected,
        }
        print(
            load_files(
                args.files,
                args.format,
                target,
                self._quarantine(),
                options,
                **how,
                **self._chunks(),
            )
        )

    def load_lake(self) -> None:
        """Upsert a lake's JSON-lines files into a table."""
        args = self.args
        lake = self._open(self.args.source)
        if not isinstance(lake, TableFolder):
            raise UsageError(f"{args.source} is a database, not a lake")
        target = self._open(args.target).table(args.table)
        how = {
            "prefix": args.prefix,
            "upsert_keys": args.key,
            "path_column": args.path_column,
            **self._chunks(),
        }
        print(
            load_files(
                lake.root,
                "jsonl",
                target,
                self._quarantine(),
                CsvOptions(args.encoding),
                **how,
            )
        )

    def copy(self) -> None:
        """Copy a table: as a verified replacement, or else added, merged, resumably or only what changed."""
        args, (source, target) = self.args, self._source_and_target()
        cleaning = self._cleaning()
        into_folder = isinstance(target, Table)
        if args.changed_at:
            if args.select and args.changed_at not in args.select:
                source = cleaning.apply(source.snapshot())
                cleaning = Cleaning()
            copy_changes(source, target, args.key, args.changed_at, cleaning=cleaning)
            return
        if isinstance(source, DatabaseTable):
            columns = _referenced_columns(source.schema.names, args.select)
            stored = source.snapshot(
                columns,
                args.where or "1 = 1",
                on_progress=self._chunks()["on_progress"],
            )
            cleaning = replace(cleaning, keep=None)
        else:
            stored = source.snapshot()
        rows = cleaning.apply(stored)
        if args.resume_by and into_folder:
            how = {
                "chunks_per_commit": args.chunks_per_commit,
                "quarantine": self._quarantine(),
                **self._chunks(),
            }
            print(copy_resumably(rows, target, args.resume_by, **how))
        elif args.resume_by:
            position = get_resume_offset(rows, target, args.resume_by)
            print(load_in_order(rows, target, [args.resume_by], position, log_progress))
        elif args.bulk:
            print(
                (copy_through_stage if into_folder else copy_into_database)(
                    rows, target
                )
            )
        elif args.append:
            print(
                load(rows, target, **self._chunks())
                if into_folder
                else append_atomically(rows, target)
            )
        elif args.merge:
            print(
                (upsert_feed if into_folder else merge_staged)(
                    rows, target, args.key, ONE_PER_KEY
                )
            )
        else:
            print(
                copy_table(
                    stored, target, cleaning, self._quarantine(), **self._chunks()
                )
            )

    def sync(self) -> None:
        """Copy what changed since the target's latest value, then repair what drifted."""
        args, (source, target) = self.args, self._source_and_target()
        actions = synchronise(
            source,
            target,
            self._quarantine(),
            args.key,
            args.changed_at,
            self._cleaning(),
        )
        self._deliver(actions.filter("action != 'kept'"))

    def copy_tables(self) -> None:
        """Copy and verify several tables, skipping those that the journal records as finished."""
        args = self.args
        journal = TableFolder(self.spark, args.journal)
        self._deliver(
            copy_tables(
                self._open(args.source), self._open(args.target), args.tables, journal
            )
        )

    def reconcile(self) -> None:
        """List the rows in which a copy differs from its source, or repair the copy."""
        args, (source, target) = self.args, self._source_and_target()
        if args.repair:
            actions = repair(source.snapshot(), target, self._quarantine(), args.key)
            self._deliver(actions.filter("action != 'kept'"))
        else:
            differing = compare_rows(source.read(), target.read(), args.key).filter(
                "verdict != 'equal'"
            )
            changed_columns = array_join("changed_columns", ",").alias(
                "changed_columns"
            )
            self._deliver(differing.select(*args.key, "verdict", changed_columns))

    def ping(self) -> None:
        """Check that a connection answers."""
        print(
            f"{self.args.connection} answers and has {len(self._open(self.args.connection).table_names())} table(s)"
        )

    def connections(self) -> None:
        """List where the configured connections point."""
        self._deliver(self._configured().listing())

    def validate(self) -> int:
        """Check every configured connection, as a gate before a rollout."""
        gate = self._configured().validate()
        print(
            f"{gate.verdict}: {gate.valid_connections} of {gate.connections} connection(s) valid.",
            gate.problems,
        )
        return gate.exit_code

    def run(self) -> None:
        """Run a ready-made job over a folder of input tables."""
        self._deliver(discover_jobs()[self.args.job](self.spark, self.args.data_dir))

    def redact(self, text: str) -> str:
        return self._connections.redact(text) if self._connections else text

    def _configured(self) -> Connections:
        self._connections = self._connections or Connections.from_file(
            self.spark, self.args.config, self.args.profile
        )
        return self._connections

    def _open(self, name: str) -> Store:
        store = self._configured().open(name)
        return (
            replace(store, chunk_size=self.args.chunk_size)
            if isinstance(store, Database)
            else store
        )

    def _source_and_target(self) -> tuple[Target, Target]:
        args = self.args
        source = self._open(args.source)
        target = self._open(args.target)
        return source.table(args.table), target.table(args.into or args.table)

    def _cleaning(self) -> Cleaning:
        args = self.args
        return Cleaning(
            expr(args.where) if args.where else None,
            lambda rows: rows.selectExpr(*args.select or ["*"]),
        )

    def _chunks(self) -> dict:
        return {
            "chunk_size": self.args.chunk_size,
            "on_progress": log_progress if self.args.verbose else None,
        }

    def _quarantine(self) -> Table:
        quarantine = Table(
            self.spark, self.args.quarantine or make_temp_path(self.spark, "quarantine")
        )
        print(f"refused rows go to {quarantine.folder.uri}", file=sys.stderr)
        return quarantine

    def _deliver(self, rows: DataFrame) -> None:
        args = self.args
        if args.out:
            print(
                f"{export_rows(rows, args.out, args.format, args.limit)} row(s) written to {args.out}"
            )
        else:
            rows.show(args.limit or _PREVIEW_ROWS, _PREVIEW_WIDTH)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowferry", description=__doc__)
    parser.add_argument(
        "-c",
        "--config",
        default="connections.yaml",
        help="the YAML or JSON file of connections",
    )
    parser.add_argument("--profile", help="the profile to activate")
    parser.add_argument(
        "--chunk-size",
        type=int,
        default=DEFAULT_CHUNK_SIZE,
        help="rows per batch and per fetch",
    )
    parser.add_argument(
        "--quarantine", metavar="FOLDER", help="the table that takes refused rows"
    )
    parser.add_argument(
        "-v", "--verbose", action="store_true", help="log progress and reports"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        method: Callable, *positionals: str, delivers: bool = False
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            method.__name__.replace("_", "-"), help=inspect.getdoc(method)
        )
        sub.set_defaults(command=method)
        for name in positionals:
            sub.add_argument(name)
        if delivers:
            sub.add_argument(
                "--out",
                metavar="FOLDER",
                help="export all rows to this new folder; else show a preview",
            )
            sub.add_argument(
                "--format",
                choices=list(EXPORT_FORMATS),
                default="csv",
                help="the export's format",
            )
            sub.add_argument("--limit", type=int, help="keep only so many rows")
        return sub

    def repeatable(
        sub: argparse.ArgumentParser, *flags: str, **details: str | bool
    ) -> None:
        sub.add_argument(*flags, action="append", default=[], **details)

    sub = command(Commands.query, "connection", delivers=True)
    statement = sub.add_mutually_exclusive_group(required=True)
    statement.add_argument("--sql", help="the statement")
    statement.add_argument("--file", help="a file that holds the statement")
    sub.add_argument(
        "--returns",
        metavar="COLUMNS",
        help="fetch a database's rows, of these columns, side by side",
    )
    binding = sub.add_mutually_exclusive_group()
    repeatable(
        binding,
        "-p",
        "--param",
        help="a value to bind: text, null, int:7, float:1.5 or bool:yes",
    )
    repeatable(
        binding,
        "-n",
        "--named",
        metavar="NAME=VALUE",
        help="such a value to bind to :NAME",
    )

    sub = command(Commands.create, "connection", "table")
    sub.add_argument("columns", help="such as 'id bigint, name string not null'")
    repeatable(sub, "--key", help="a primary key column")
    repeatable(sub, "--default", metavar="COLUMN=VALUE")

    sub = command(Commands.load, "connection", "table", "files")
    sub.add_argument("--format", choices=list(FILE_SUFFIXES), default="csv")
    sub.add_argument("--delimiter", default=",")
    sub.add_argument("--encoding", default="utf-8")
    sub.add_argument("--null-marker", default="")
    sub.add_argument("--truncate", action="store_true", help="replace the table's rows")
    sub.add_argument(
        "--max-rejected", type=int, help="fail if more records than this are invalid"
    )
    repeatable(sub, "--column-name", help="a column of files that have no header")
    repeatable(sub, "--upsert-key", help="upsert on this column instead of inserting")

    sub = command(Commands.load_lake, "source", "target", "table")
    sub.add_argument("--encoding", default="utf-8")
    sub.add_argument("--prefix", default="", help="take only paths that start so")
    sub.add_argument("--path-column", help="the column that receives each row's file")
    repeatable(sub, "--key", required=True)

    def copying(method: Callable, delivers: bool) -> argparse.ArgumentParser:
        sub = command(method, "source", "target", "table", delivers=delivers)
        sub.add_argument("--into", help="the target table, if it has another name")
        sub.add_argument(
            "--where",
            help="keep only rows that meet this; a full copy lets its database apply it",
        )
        repeatable(sub, "--select", help="a Spark SQL expression for one target column")
        return sub

    sub = copying(Commands.sync, delivers=True)
    sub.add_argument(
        "--changed-at",
        required=True,
        metavar="COLUMN",
        help="the column that tells when a row changed",
    )
    repeatable(sub, "--key", required=True)

    sub = copying(Commands.copy, delivers=False)
    sub.add_argument(
        "--chunks-per-commit", type=int, help="for --resume-by into a folder of tables"
    )
    repeatable(sub, "--key", help="a key column, for --changed-at and --merge")
    method = sub.add_mutually_exclusive_group()
    method.add_argument(
        "--append", action="store_true", help="add all rows as one unit"
    )
    method.add_argument(
        "--merge", action="store_true", help="upsert all rows as one unit"
    )
    method.add_argument(
        "--bulk", action="store_true", help="append through the target's bulk path"
    )
    method.add_argument(
        "--resume-by",
        metavar="KEY",
        help="append in the order of this key, from the stored progress",
    )
    method.add_argument(
        "--changed-at",
        metavar="COLUMN",
        help="upsert the rows from the target's latest value on",
    )

    sub = command(Commands.copy_tables, "source", "target", delivers=True)
    sub.add_argument("tables", nargs="+")
    sub.add_argument(
        "--journal",
        required=True,
        metavar="FOLDER",
        help="where finished tables are recorded",
    )

    sub = command(Commands.reconcile, "source", "target", "table", delivers=True)
    sub.add_argument("--into", help="the target table, if it has another name")
    sub.add_argument(
        "--repair", action="store_true", help="insert, update and delete what differs"
    )
    repeatable(sub, "--key", required=True)

    command(Commands.ping, "connection")
    command(Commands.connections, delivers=True)
    command(Commands.validate)
    sub = command(Commands.run, delivers=True)
    sub.add_argument(
        "job", choices=list(discover_jobs()), metavar="job", help="one of: %(choices)s"
    )
    sub.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit code. Known secrets are masked in error messages."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO if args.verbose else logging.WARNING)
    commands = Commands(start_session(), args)
    try:
        return args.command(commands) or EXIT_OK
    except (Exception, KeyboardInterrupt) as error:
        print(commands.redact(f"{type(error).__name__}: {error}"), file=sys.stderr)
        return exit_code(error)


def _referenced_columns(
    columns: Sequence[str], expressions: Sequence[str]
) -> list[str] | None:
    """The columns that the expressions may use, or None for all."""
    if not expressions or any(
        re.search(r"(?i)(^|[.(,])\s*\*", expression) for expression in expressions
    ):
        return None
    return [name for name in columns if name.lower() in " ".join(expressions).lower()]
