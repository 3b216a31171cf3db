"""Write a stream to a table with exactly-once semantics across restarts.

Spark's checkpoint records the input of each micro-batch. Each table commit includes the ID of the
last batch written, so a batch that is replayed after a restart can be detected and skipped.
The checkpoint is stored in the table's directory, since neither is usable without the other.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierlake.errors import CheckpointMismatchError
from tierlake.sources.literals import create_literal_df
from tierlake.sources.location import HadoopPath
from tierlake.sources.table import Table

logger = logging.getLogger(__name__)

BatchWriter = Callable[[Table, DataFrame], None]

_BATCH_ID_KEY = "batch_id"
_CHECKPOINT_DIR = "_checkpoint"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read the files under a directory recursively as a stream. Files are tracked by name."""
    HadoopPath(spark, path).make_folder()
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("recursiveFileLookup", True)
    )
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # By default Spark skips files over a week older than the newest, e.g. restored or copied files.
    return reader.option("maxFileAge", "36500d").load(path)


def write_stream_to_table(
    stream_df: DataFrame,
    path: str,
    write_batch: BatchWriter,
    output_mode: str = "append",
) -> None:
    """Pass each available micro-batch to `write_batch`, then return. Query failures propagate.

    `write_batch` must commit the table exactly once, as its last step. If no input has ever
    arrived, it is called with an empty DataFrame so that the table exists for downstream readers.
    """
    spark = stream_df.sparkSession
    checkpoint = HadoopPath(spark, path) / _CHECKPOINT_DIR
    last_batch_id = Table(spark, path).notes.get(_BATCH_ID_KEY)
    _validate_checkpoint(checkpoint, last_batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = Table(batch_df.sparkSession, path)
        if table.notes.get(_BATCH_ID_KEY, -1) < batch_id:
            table.notes[_BATCH_ID_KEY] = batch_id
            write_batch(table, batch_df)
        else:
            logger.info(
                "%s took batch %d before a stop and skips it now", path, batch_id
            )
            # Stateful operators save their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()

    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint.uri)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if last_batch_id is None and not (table := Table(spark, path)).exists:
        write_batch(table, create_literal_df(spark, [], stream_df.schema))


def _validate_checkpoint(checkpoint: HadoopPath, last_batch_id: int | None) -> None:
    """Raise if a checkpoint/table mismatch would make Spark silently reprocess or skip input."""
    checkpoint_batch_id = max(map(int, (checkpoint / "commits").names()), default=-1)
    if checkpoint_batch_id > (-1 if last_batch_id is None else last_batch_id):
        raise CheckpointMismatchError(
            f"the table has lost batch {checkpoint_batch_id} of {checkpoint.uri}"
        )
    if last_batch_id is not None:
        required_paths = (
            checkpoint / "offsets" / str(last_batch_id),
            checkpoint / "sources",
        )
        if not all(path.exists() for path in required_paths):
            raise CheckpointMismatchError(
                f"{checkpoint.uri} no longer says which input the table took"
            )
