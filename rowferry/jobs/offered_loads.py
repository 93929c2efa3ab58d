"""Run bulk loads from many callers together, each with its own outcome. See `rowferry.operators.offered_rows`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from rowferry.functions.numbers import integer_divide
from rowferry.operators.batches import batch_number
from rowferry.operators.offered_rows import validate_rows, find_first_failures
from rowferry.operators.ordering import with_running_totals
from rowferry.operators.skew import skew_safe_join
from rowferry.reporting import DEFAULT_CHUNK_SIZE, LoadReport, LoadTimer
from rowferry.sources.table import Table
from rowferry.workspace import materialise


def load_chunks_until_error(
    rows: DataFrame,
    target: Table,
    outcomes: Table,
    columns: Sequence[str],
    key: str,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
) -> LoadReport:
    """Write the chunks that precede each load's first invalid row, tagged with load ID and chunk number.

    For each load, `outcomes` records the input row count, the committed row count (the offset to resume from), the
    committed chunk count, and the `failed_row_no` with its `reason`.
    """
    timer = LoadTimer(target.name, "insert", chunk_size)
    numbered_df = materialise(
        with_running_totals(
            validate_rows(rows, columns), "row_no", {"position": lit(1)}, ["load_id"]
        )
    )
    rows_committed = coalesce(
        (batch_number(col("failure.position"), chunk_size) - 1) * chunk_size,
        "rows_offered",
    )
    with outcomes.transaction():
        outcomes.replace(
            find_first_failures(numbered_df, key, carry=["position"]).select(
                "load_id",
                "rows_offered",
                rows_committed.alias("rows_committed"),
                integer_divide(rows_committed + chunk_size - 1, chunk_size).alias(
                    "chunks_committed"
                ),
                col("failure.row_no").alias("failed_row_no"),
                "failure.reason",
            )
        )
        joined_df = skew_safe_join(
            numbered_df,
            outcomes.read().select("load_id", "rows_committed"),
            ["load_id"],
            "row_no",
        )
        chunk_no = batch_number(col("position"), chunk_size).alias("chunk_no")
        written_count = target.append(
            joined_df.filter("position <= rows_committed").select(
                "load_id", chunk_no, "row_no", *columns
            )
        )
    return timer.finish(written_count)


def load_whole_or_not_at_all(
    rows: DataFrame,
    target: Table,
    rejected_loads: Table,
    columns: Sequence[str],
    key: str,
) -> LoadReport:
    """Atomically commit all fully valid loads, and record the rest in `rejected_loads` with their first error."""
    timer = LoadTimer(target.name, "insert")
    validated_df = validate_rows(rows, columns)
    failed_df = find_first_failures(validated_df, key).filter(
        col("failure").isNotNull()
    )
    rejected_count = rejected_loads.replace(
        failed_df.select("load_id", "rows_offered", "failure.row_no", "failure.reason")
    )
    accepted_df = skew_safe_join(
        validated_df,
        rejected_loads.read().select("load_id"),
        ["load_id"],
        "row_no",
        "left_anti",
    )
    return timer.finish(
        target.append(accepted_df.select("load_id", "row_no", *columns)),
        refused_loads=rejected_count,
    )
