"""Plans that read from and write to SQL databases.

File-based databases in the run directory stand in for database servers, so that directory must be mounted on every
node. The same calls work against a server when given a configured connection.
"""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from rowferry.jobs.bulk_copy import copy_into_database
from rowferry.jobs.loading import upsert_feed
from rowferry.operators.columns import define_schema
from rowferry.operators.skew import skew_safe_join
from rowferry.plans.run import (
    CHANGE_ORDER,
    ORDER_COLUMNS,
    ORDER_KEY,
    ORDER_VALUES,
    JobRun,
)
from rowferry.reporting import DEFAULT_CHUNK_SIZE
from rowferry.sources.connections import Connections
from rowferry.sources.database import Database, DatabaseTable
from rowferry.sources.dialects import DUCKDB, SQLITE, Dialect
from rowferry.sources.endpoint import Endpoint
from rowferry.sources.registry import SourceRegistry
from rowferry.sources.sqlite_files import SqliteFilesDataSource, write_sqlite_files
from rowferry.storage import to_mounted_path

_COPIED_COLUMNS = "order_id bigint, customer string, region string, amount_cents bigint"
# Use a long timeout because writers wait on SQLite's single write lock. Scratch databases don't need durable writes.
_SCRATCH_SQLITE = {"busy_timeout": 3_600_000, "synchronous": "OFF"}


def database_partitioned_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders into a database and read those with a positive amount in parallel, partitioned by key range."""
    run = JobRun(spark, data_dir)
    orders = _create_orders_table(run, SQLITE, _COPIED_COLUMNS)
    orders.append(run.read("source_orders").select(*orders.schema.names))
    return orders.read("amount_cents > ?", [0])


DATABASE_PARTITIONED_SCAN_SQL = """
SELECT order_id, customer, region, amount_cents FROM source_orders WHERE amount_cents > 0"""


def database_copy_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load orders into a database without native COPY, then read them back and aggregate by region."""
    return _copy_and_aggregate(JobRun(spark, data_dir), SQLITE)


def database_native_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load orders with native COPY in a single transaction, then read them back and aggregate by region."""
    return _copy_and_aggregate(JobRun(spark, data_dir), DUCKDB)


_REGION_TOTALS = """
SELECT region, count(*) AS row_count, count(DISTINCT customer) AS customers, sum(amount_cents)::BIGINT AS total_cents,
    '{}' AS load_method
FROM source_orders GROUP BY 1"""
DATABASE_COPY_FALLBACK_SQL = _REGION_TOTALS.format("copy-fallback")
DATABASE_NATIVE_COPY_SQL = _REGION_TOTALS.format("copy")


def database_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse orders into a database and upsert the change feed in batches."""
    run = JobRun(spark, data_dir)
    orders = _create_orders_table(run, SQLITE, ORDER_COLUMNS)
    orders.append(run.read("warehouse_orders").select("order_id", *ORDER_VALUES))
    changes_df = run.read("order_changes").select(
        "change_id", "order_id", *ORDER_VALUES
    )
    upsert_feed(
        changes_df, orders, ORDER_KEY, CHANGE_ORDER, quarantine=run.table("quarantine")
    )
    return orders.read()


DATABASE_UPSERT_SQL = """
SELECT order_id, customer, region, CASE WHEN NOT isnan(amount) THEN amount END AS amount, status
FROM (FROM warehouse_orders UNION ALL BY NAME FROM order_changes) WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC NULLS LAST) = 1"""


def registered_source_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard customers across SQLite files, read them through a registered data source, and join nation names."""
    run = JobRun(spark, data_dir)
    customers_df = (
        run.inputs.table("customer")
        .read()
        .select("c_custkey", "c_name", "c_acctbal", "c_nationkey")
    )
    shard_dir = run.path("customers")
    num_files = max(2, spark.sparkContext.defaultParallelism)
    write_sqlite_files(customers_df, shard_dir, "customer", "c_custkey", num_files)

    registry = SourceRegistry(spark)
    registry.register(SqliteFilesDataSource, aliases=["branch_files"])
    loaded_df = (
        registry.reader("BRANCH_FILES")
        .schema(customers_df.schema)
        .load(shard_dir, table="customer")
    )
    nations_df = (
        run.inputs.table("nation")
        .read()
        .select(col("n_nationkey").alias("c_nationkey"), "n_name")
    )
    return skew_safe_join(loaded_df, nations_df, ["c_nationkey"], "c_custkey").select(
        "c_custkey", "c_name", "c_acctbal", "n_name"
    )


REGISTERED_SOURCE_READ_SQL = """
SELECT c_custkey, c_name, CASE WHEN NOT isnan(c_acctbal) THEN c_acctbal END AS c_acctbal, n_name
FROM customer LEFT JOIN nation ON n_nationkey = c_nationkey"""


def create_scratch_database(
    run: JobRun, dialect: Dialect, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> Database:
    """Create a file-based database in the run directory."""
    pragmas = [
        f"PRAGMA {name} = {value}"
        for name, value in _SCRATCH_SQLITE.items()
        if dialect is SQLITE
    ]
    endpoint = Endpoint(
        dialect,
        {"database": _new_database_path(run, f"stand_in.{dialect.name}")},
        setup=pragmas,
    )
    return Database(run.spark, endpoint, chunk_size)


def create_scratch_connections(run: JobRun, *names: str) -> Connections:
    """Configure one connection per name, each to a new SQLite database in the run directory."""
    defaults = {"backend": "sqlite", "options": _SCRATCH_SQLITE}
    connection_configs = {
        name: {"database": _new_database_path(run, f"{name}.sqlite")} for name in names
    }
    return Connections(
        run.spark,
        {"defaults": defaults, "connections": connection_configs},
        environment={},
    )


def filled_table(database: Database, name: str, orders: DataFrame) -> DatabaseTable:
    """Create a table keyed by order ID and populate it with `orders`."""
    table = database.table(name).create(define_schema(orders.schema, ORDER_KEY))
    table.append(orders)
    return table


def _new_database_path(run: JobRun, name: str) -> str:
    path = Path(to_mounted_path(run.path(name)))
    path.parent.mkdir(parents=True, exist_ok=True)
    return str(path)


def _create_orders_table(run: JobRun, dialect: Dialect, columns: str) -> DatabaseTable:
    return (
        create_scratch_database(run, dialect)
        .table("orders")
        .create(define_schema(columns, ORDER_KEY))
    )


def _copy_and_aggregate(run: JobRun, dialect: Dialect) -> DataFrame:
    orders = _create_orders_table(run, dialect, _COPIED_COLUMNS)
    report = copy_into_database(
        run.read("source_orders").select(*orders.schema.names), orders
    )
    return (
        orders.read()
        .groupBy("region")
        .agg(
            count("*").alias("row_count"),
            count_distinct("customer").alias("customers"),
            F.sum("amount_cents").alias("total_cents"),
        )
        .withColumn("load_method", lit(report.method))
    )
