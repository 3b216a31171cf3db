"""Replay recorded rows in batches to backfill a job or simulate incremental runs."""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame

from tierlake.sources.location import HadoopPath
from tierlake.sources.table import Table

_ROWS_PER_FILE = 250_000


def replay_to_folder(
    df: DataFrame,
    batch_col: Column,
    path: str,
    columns: Sequence[str] = ("*",),
    file_format: str = "parquet",
) -> Iterator[int]:
    """Publish `df` to a folder in order of the integer `batch_col`, yielding each batch ID.

    All batches are written to a hidden staging directory in one pass. Each is then published with
    a single rename, so a stream never reads a partial batch. Empty input still yields once.
    """
    target_dir = HadoopPath(df.sparkSession, path)
    run_id = uuid4().hex
    staging_dir = target_dir / f"_pending-{run_id}"
    batched_df = df.select(*columns, batch_col.alias("batch"))
    writer = batched_df.write.partitionBy("batch").option(
        "maxRecordsPerFile", _ROWS_PER_FILE
    )
    writer.save(staging_dir.uri, file_format)
    batch_ids = sorted(int(name.removeprefix("batch=")) for name in staging_dir.names())
    for batch_id in batch_ids:
        (staging_dir / f"batch={batch_id}").move_to(
            target_dir / f"batch-{batch_id}-{run_id}"
        )
        yield batch_id
    if not batch_ids:
        yield 0


def replay_to_table(
    df: DataFrame, batch_col: Column, path: str, batch_count: int
) -> Iterator[int]:
    """Append batches 0 to `batch_count` - 1 to a table, yielding the batch ID after each commit.

    Each batch is filtered and written separately, because a single-pass write would force every
    task to sort its input by batch.
    """
    nonempty_ids = {
        batch_id for (batch_id,) in df.select(batch_col).distinct().collect()
    }
    if invalid_ids := [
        str(batch_id) for batch_id in nonempty_ids - set(range(batch_count))
    ]:
        raise ValueError(
            f"rows belong to batches that would never be delivered: {sorted(invalid_ids)}"
        )
    for batch_id in range(batch_count):
        table = Table(df.sparkSession, path)
        batch_df = df.filter(batch_col == batch_id)
        new_parts = (
            table.stage(batch_df, maxRecordsPerFile=_ROWS_PER_FILE)
            if batch_id in nonempty_ids
            else []
        )
        table.commit([*table.parts, *new_parts], df.schema, rows_kept=True)
        yield batch_id


def replay_as_small_files(df: DataFrame, batch_col: Column, path: str) -> Table:
    """Write `df` as many small files, simulating one append per value of `batch_col`."""
    table = Table(df.sparkSession, path)
    staged_parts = table.stage(df, label=batch_col, maxRecordsPerFile=_ROWS_PER_FILE)
    new_parts = [replace(part, label="") for part in staged_parts]
    table.commit([*table.parts, *new_parts], df.schema, rows_kept=True)
    return table
