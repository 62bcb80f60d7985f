"""Read file streams and apply each micro-batch to a store exactly once.

Late data must never be dropped, which rules out watermarks. Without them Spark's built-in state
store would grow without bound, so these jobs keep their state in sorted tables, where a
micro-batch reads only the pages covering its keys and writes only the rows it changes.
"""

import logging
from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollbook.schema import TableSpec
from rollbook.sources.files import SharedPath
from rollbook.sources.housekeeping import compact
from rollbook.sources.store import Store
from rollbook.sources.tables import Folder

log = logging.getLogger(__name__)

# Keyword arguments for DataStreamWriter.trigger, such as {"availableNow": True}.
Trigger = Mapping[str, object] | None

MAX_FOLDERS_PER_PARTITION = 32


def read_parquet_stream(
    spark: SparkSession, folder: Folder, spec: TableSpec, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using the spec's schema."""
    reader = spark.readStream.schema(spec.ddl).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(str(folder))


def start_stream(
    rows: DataFrame,
    store_dir: Folder,
    name: str,
    process_batch: Callable[[Store, DataFrame, int], None],
    trigger: Trigger = None,
) -> StreamingQuery:
    """Run ``process_batch(store, batch_df, batch_id)`` on each micro-batch and commit its writes.

    The checkpoint is kept in the store, so a stream restarted with the same name resumes. The batch
    id is committed with the tables, so a batch that Spark replays after a failure is skipped.
    """
    checkpoint_dir = SharedPath(rows.sparkSession, store_dir) / f"_streams/{name}"
    feed_id = f"{name}/{_get_checkpoint_id(checkpoint_dir)}"

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, store_dir)
        if store.is_applied(feed_id, batch_id):
            log.info(
                "Stream %s skips micro-batch %d, which was applied before",
                name,
                batch_id,
            )
            return
        with store.transaction(feed_id, batch_id):
            process_batch(store, batch_df, batch_id)
            for table in store:
                compact(store, table, MAX_FOLDERS_PER_PARTITION)
        log.info("Stream %s applied micro-batch %d", name, batch_id)

    writer = rows.writeStream.foreachBatch(apply_batch).option(
        "checkpointLocation", str(checkpoint_dir)
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def _get_checkpoint_id(checkpoint_dir: SharedPath) -> str:
    """Get or create a unique checkpoint id, since batch ids restart if a checkpoint is lost."""
    marker = checkpoint_dir / "feed_id"
    if not marker.exists():
        marker.publish_text(uuid4().hex)
    return marker.read_text()
