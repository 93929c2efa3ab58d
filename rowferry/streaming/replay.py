"""Replay of a stored table through a streaming job, for backfills or testing."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod
from pyspark.sql.streaming import StreamingQuery

from rowferry.errors import require_positive
from rowferry.operators.sizing import choose_shuffle_partitions
from rowferry.storage import NO_SUCCESS_MARKER, Folder
from rowferry.streaming.runner import StreamRunner, watch_folder


def replay(
    df: DataFrame,
    path: str,
    job: Callable[[DataFrame, StreamRunner], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Write all rows, unchanged and in arbitrary order, as batches of files to an inbox under the new folder `path`.

    After each batch arrives, the job resumes from its checkpoint and stops once it has processed all available data.
    """
    require_positive("the number of deliveries", num_batches)
    spark = df.sparkSession
    folder = Folder(spark, path)
    runner = StreamRunner(
        folder.path("progress"), partitions=choose_shuffle_partitions(df)
    )
    batched_df = df.withColumn(
        "_delivery", pmod(F.hash(monotonically_increasing_id()), lit(num_batches))
    )
    batched_df.write.options(**NO_SUCCESS_MARKER).partitionBy("_delivery").parquet(
        folder.path("outbox")
    )
    for index, partition_dir in enumerate(folder.names("outbox")):
        folder.rename(f"outbox/{partition_dir}", f"inbox/delivery-{index}")
        stream = watch_folder(spark, folder.path("inbox"), df.schema)
        job(stream, runner).awaitTermination()
