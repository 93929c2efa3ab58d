"""Copy objects between data lake folders, and incrementally refresh exports partitioned by day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, length, sha2

from rowferry.errors import verify_equal
from rowferry.operators.sizing import repartition_if_small
from rowferry.operators.skew import skew_safe_join
from rowferry.reporting import LoadTimer
from rowferry.sources.day_folders import DailyExport, format_day
from rowferry.sources.lake import read_objects, write_objects
from rowferry.workspace import materialise, materialise_measured


def copy_objects(objects: DataFrame, root: str, overwrite: bool = True) -> DataFrame:
    """Write objects under `root`, verify each copy's checksum, and return its `path`, `size` and `sha256`."""
    timer = LoadTimer(root, "object-copy")
    checksum = sha2("content", 256)
    written_count = write_objects(
        repartition_if_small(objects, "path"), root, overwrite
    )
    copies_df = read_objects(
        repartition_if_small(
            objects.select("path", checksum.alias("expected")), "path"
        ),
        root,
    )
    manifest_df = copies_df.select(
        "path",
        length("content").cast("bigint").alias("size"),
        checksum.alias("sha256"),
        "expected",
    )
    manifest_df, metrics = materialise_measured(
        manifest_df, intact=count_if(col("sha256") == col("expected"))
    )
    verify_equal(f"intact objects under {root}", written_count, metrics["intact"])
    timer.finish(written_count)
    return manifest_df.drop("expected")


def refresh_changed_days(
    source_df: DataFrame, export: DailyExport, day: Column, changed_at: str
) -> None:
    """Overwrite each day partition that has a source row changed after the export's latest `changed_at`."""
    watermark = export.read().agg(F.max(changed_at)).scalar()
    dated_df = source_df.withColumn("_day", format_day(day))
    last_change_df = dated_df.groupBy("_day").agg(F.max(changed_at).alias("_changed"))
    stale_days_df = materialise(
        last_change_df.filter(
            watermark.isNull() | (col("_changed") > watermark)
        ).select("_day")
    )
    export.overwrite_days(
        skew_safe_join(
            dated_df, stale_days_df, ["_day"], source_df.columns[0], "left_semi"
        ).drop("_day"),
        day,
    )
