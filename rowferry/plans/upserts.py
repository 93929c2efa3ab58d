"""Plans that upsert the change feed into the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from rowferry.jobs.loading import (
    insert_new_keys,
    merge_via_staging,
    upsert_feed,
    upsert_feed_on_any_key,
)
from rowferry.operators.columns import define_schema
from rowferry.operators.unique_keys import find_conflict_groups, find_key_conflicts
from rowferry.plans.run import (
    CHANGE_ORDER,
    ORDER_COLUMNS,
    ORDER_KEY,
    ORDER_VALUES,
    JobRun,
    read_inputs,
)

# Union of the existing warehouse rows (null change_id) and the change feed.
_HISTORY = "(FROM warehouse_orders UNION ALL BY NAME FROM order_changes)"


def upsert_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed with row-by-row semantics: keep the latest change per order and insert rows with a null key."""
    run = JobRun(spark, data_dir)
    warehouse = run.copy_of("warehouse_orders", ORDER_COLUMNS)
    upsert_feed(_read_changes(run), warehouse, ORDER_KEY, CHANGE_ORDER)
    return warehouse.read()


UPSERT_ALL_COLUMNS_SQL = f"""
SELECT order_id, customer, region, amount, status FROM {_HISTORY}
QUALIFY order_id IS NULL OR row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC NULLS LAST) = 1"""


def upsert_preserve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed, updating only amount and status and preserving the original values of the other columns."""
    run = JobRun(spark, data_dir)
    warehouse = run.copy_of(
        "warehouse_orders",
        define_schema(f"{ORDER_COLUMNS}, created_at timestamp_ntz", ORDER_KEY),
    )
    changes_df = _read_changes(run, "changed_at").withColumnRenamed(
        "changed_at", "created_at"
    )
    upsert_feed(
        changes_df,
        warehouse,
        ORDER_KEY,
        CHANGE_ORDER,
        ["amount", "status"],
        run.table("quarantine"),
    )
    return warehouse.read()


UPSERT_PRESERVE_COLUMNS_SQL = f"""
SELECT DISTINCT order_id, first_value(customer) OVER life AS customer, first_value(region) OVER life AS region,
    last_value(amount) OVER life AS amount, last_value(status) OVER life AS status,
    first_value(coalesce(created_at, changed_at)) OVER life AS created_at
FROM {_HISTORY} WHERE order_id IS NOT NULL
WINDOW life AS (
    PARTITION BY order_id ORDER BY change_id NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""


def upsert_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest state per (user_id, kind) from the skewed event feed, preserving each key's first event ID."""
    run = JobRun(spark, data_dir)
    states_df = run.read("app_events").selectExpr(
        "user_id",
        "kind",
        "event_id AS first_event_id",
        "event_id AS last_event_id",
        "value",
        "event_time",
    )
    target = run.table("latest_state", states_df.schema)
    upsert_feed(
        states_df,
        target,
        ["user_id", "kind"],
        ["last_event_id"],
        ["last_event_id", "value", "event_time"],
    )
    return target.read()


UPSERT_COMPOSITE_KEY_SQL = """
SELECT user_id, kind, min(event_id) OVER (PARTITION BY user_id, kind) AS first_event_id, event_id AS last_event_id,
    value, event_time
FROM app_events WHERE user_id IS NOT NULL AND kind IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, kind ORDER BY event_id DESC) = 1
UNION ALL
SELECT user_id, kind, event_id, event_id, value, event_time FROM app_events WHERE user_id IS NULL OR kind IS NULL"""


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert only the orders missing from the warehouse, using the earliest change for each."""
    run = JobRun(spark, data_dir)
    warehouse = run.copy_of("warehouse_orders", f"{ORDER_COLUMNS}, inserted_by bigint")
    insert_new_keys(
        _read_changes(run).withColumnRenamed("change_id", "inserted_by"),
        warehouse,
        ORDER_KEY,
        ["inserted_by"],
    )
    return warehouse.read()


INSERT_IF_ABSENT_SQL = f"""
SELECT order_id, customer, region, amount, status, change_id AS inserted_by FROM {_HISTORY}
QUALIFY order_id IS NULL OR row_number() OVER (PARTITION BY order_id ORDER BY change_id NULLS FIRST) = 1"""


def staged_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the feed, merge it into the warehouse in one step, and return the merge action for each order."""
    run = JobRun(spark, data_dir)
    warehouse = run.copy_of("warehouse_orders", define_schema(ORDER_COLUMNS, ORDER_KEY))
    return merge_via_staging(
        _read_changes(run),
        run.table("stage"),
        warehouse,
        run.table("quarantine"),
        ORDER_KEY,
        "change_id",
    )


STAGED_MERGE_SQL = """
WITH net AS (
    SELECT *, count(DISTINCT change_id) OVER (PARTITION BY order_id) AS staged_rows
    FROM order_changes WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1)
SELECT n.order_id, n.customer, n.region, n.amount, n.status, staged_rows,
    CASE WHEN w.order_id IS NULL THEN 'inserted'
        WHEN n.customer = w.customer AND n.region = w.region AND n.amount = w.amount AND n.status = w.status
        THEN 'unchanged' ELSE 'updated' END AS action
FROM net n LEFT JOIN warehouse_orders w ON w.order_id = n.order_id"""


def upsert_unique_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes whose order reference belongs to a different order in the warehouse."""
    warehouse_df, changes_df = read_inputs(
        spark, data_dir, "warehouse_orders", "order_changes"
    )
    return find_key_conflicts(
        warehouse_df, changes_df, "order_id", "order_ref", "change_id"
    )


UPSERT_UNIQUE_KEY_CONFLICTS_SQL = """
SELECT DISTINCT change_id, c.order_id, c.order_ref, by_id.order_id AS id_match, by_ref.order_id AS ref_match,
    CASE WHEN by_id.order_id IS NULL THEN 'wrong_row' ELSE 'two_rows' END AS conflict
FROM order_changes c
JOIN warehouse_orders by_ref ON by_ref.order_ref = c.order_ref
LEFT JOIN warehouse_orders by_id ON by_id.order_id = c.order_id
WHERE by_ref.order_id IS DISTINCT FROM by_id.order_id"""


def unique_key_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders linked by shared references into connected components, so each can be repaired as a unit."""
    warehouse_df, changes_df = read_inputs(
        spark, data_dir, "warehouse_orders", "order_changes"
    )
    groups_df = find_conflict_groups(
        warehouse_df.unionByName(changes_df, allowMissingColumns=True),
        "order_id",
        "order_ref",
    )
    return groups_df.toDF("order_id", "group_id", "group_orders", "group_refs")


UNIQUE_KEY_CONFLICT_GROUPS_SQL = f"""
WITH RECURSIVE pairs AS (
    SELECT DISTINCT order_id, order_ref FROM {_HISTORY} WHERE order_id IS NOT NULL AND order_ref IS NOT NULL),
links AS (SELECT DISTINCT a.order_id, b.order_id AS other FROM pairs a JOIN pairs b USING (order_ref)),
reached(order_id, other) AS (
    FROM links UNION SELECT r.order_id, l.other FROM reached r JOIN links l ON l.order_id = r.other),
members AS (SELECT order_id, min(other) AS group_id, count(*) AS group_orders FROM reached GROUP BY 1),
refs AS (SELECT group_id, count(DISTINCT order_ref) AS group_refs FROM members JOIN pairs USING (order_id) GROUP BY 1)
SELECT order_id, group_id, group_orders, group_refs FROM members JOIN refs USING (group_id) WHERE group_orders > 1"""


def upsert_any_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emulate a database upsert on either unique key (ID or reference), where inserts affect later matches."""
    run = JobRun(spark, data_dir)
    schema_ddl = (
        "order_id bigint, order_ref string, amount double, status string, hits bigint"
    )
    warehouse = run.copy_of("warehouse_orders", define_schema(schema_ddl, ORDER_KEY))
    changes_df = run.read("order_changes").select(
        "change_id", "order_id", "order_ref", "amount", "status"
    )
    upsert_feed_on_any_key(
        changes_df,
        warehouse,
        run.table("quarantine"),
        "order_id",
        "order_ref",
        "change_id",
    )
    return warehouse.read()


def _read_changes(run: JobRun, *extra_columns: str) -> DataFrame:
    return run.read("order_changes").select(
        "change_id", "order_id", *ORDER_VALUES, *extra_columns
    )
