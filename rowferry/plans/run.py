"""Input table schemas and readers, and the per-run job workspace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from rowferry.functions.collections import PAIRS_SCHEMA
from rowferry.operators.columns import define_schema
from rowferry.operators.fleet import DEPLOYMENT_COLUMNS
from rowferry.sources.table import Table, TableFolder
from rowferry.storage import literal_path
from rowferry.workspace import make_temp_path

INPUT_COLUMNS = {
    "source_orders": """order_id bigint, customer string, region string, amount_cents bigint, status string,
        note string, created_at timestamp_ntz, updated_at timestamp_ntz""",
    "warehouse_orders": """order_id bigint, order_ref string, customer string, region string, amount double,
        status string, created_at timestamp_ntz, updated_at timestamp_ntz""",
    "order_changes": """change_id bigint, order_id bigint, order_ref string, customer string, region string,
        amount double, status string, changed_at timestamp_ntz, received_at timestamp_ntz""",
    "app_events": """event_id bigint, kind string, user_id bigint, value double, payload string,
        event_time timestamp_ntz, received_at timestamp_ntz""",
    "lake_objects": """path string, last_modified timestamp_ntz, content_type string, etag string, content binary,
        encoding string, delimiter string, null_marker string, column_names array<string>""",
    "load_rows": f"load_id bigint, row_no bigint, named_values {PAIRS_SCHEMA}, positional_values array<string>",
    "load_chunks": """run_id bigint, chunk_no int, connection_id bigint, target_table string, load_method string,
        chunk_rows int, elapsed_ms int, logged_at timestamp_ntz""",
    "statement_log": """statement_id bigint, connection_id bigint, sql_text string, params array<string>,
        started_at timestamp_ntz""",
    "driver_errors": """error_id bigint, statement_id bigint, connection_id bigint, attempt int, elapsed_ms int,
        backend string, error_type string, error_code string, sql_state string, message string,
        occurred_at timestamp_ntz, recovered boolean""",
    "error_rules": """rule_id bigint, stage string, backend string, tested_field string, comparison string,
        token string, retryable boolean""",
    "connection_records": f"""connection_id bigint, deployment_id bigint, connection_name string, backend string,
        host string, port int, database_name string, schema_name string, user_name string, secret string,
        options {PAIRS_SCHEMA},
        pool struct<min_size: int, max_size: int, timeout: double, recycle: double, pre_ping: boolean>,
        retry struct<max_attempts: int, initial_backoff: double, max_backoff: double, multiplier: double,
            max_elapsed: double, jitter: string>,
        sql_guard string, extra_keys array<string>""",
    "deployments": DEPLOYMENT_COLUMNS,
    "pool_leases": """lease_id bigint, connection_id bigint, requested_at timestamp_ntz, borrowed_at timestamp_ntz,
        returned_at timestamp_ntz, discarded boolean""",
    "user_statements": "statement_no bigint, sql_text string, params array<string>, sql_guard string, row_limit int",
}

# Warehouse order schemas: a nullable one, since loads may leave nulls, and one with NOT NULL constraints.
ORDER_COLUMNS = (
    "order_id bigint, customer string, region string, amount double, status string"
)
STRICT_ORDER_COLUMNS = """order_id bigint not null, customer string not null, region string not null,
    amount double not null, status string not null"""
ORDER_VALUES = ("customer", "region", "amount", "status")
ORDER_KEY = ["order_id"]
CHANGE_ORDER = ["change_id"]


class JobRun:
    """A single job run that reads tables from `data_dir` and writes to `outputs`, a new per-run directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.inputs = TableFolder(spark, str(data_dir))
        self.outputs = TableFolder(spark, make_temp_path(spark, "run"))

    def read(self, name: str) -> DataFrame:
        return read_input(self.spark, self.inputs.root, name)

    def path(self, name: str) -> str:
        return f"{self.outputs.root}/{name}"

    def table(self, name: str, columns: StructType | str | None = None) -> Table:
        """Return an output table, created empty if `columns` is given and on first write otherwise."""
        table = self.outputs.table(name)
        return table if columns is None else table.create(_to_schema(columns))

    def copy_of(self, name: str, columns: StructType | str | None = None) -> Table:
        """Create an output table seeded from an input table. `columns` may omit columns or add null-filled ones."""
        return self.outputs.table(name).create(
            _to_schema(columns or INPUT_COLUMNS[name]),
            [_input_path(self.inputs.root, name)],
        )


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a Spark job for schema inference."""
    return spark.read.schema(INPUT_COLUMNS[name]).parquet(
        literal_path(_input_path(data_dir, name))
    )


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, data_dir, name) for name in names]


def convert_cents_to_amount(orders: DataFrame) -> DataFrame:
    """Replace `amount_cents` with the warehouse's `amount` column, in major currency units."""
    return orders.withColumn(
        "amount_cents", col("amount_cents") / 100
    ).withColumnRenamed("amount_cents", "amount")


def _input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def _to_schema(columns: StructType | str) -> StructType:
    return define_schema(columns) if isinstance(columns, str) else columns
