"""Table maintenance jobs that rewrite files without changing rows: compaction and clustering.

Each job stages new files and swaps them in with one atomic commit, so an interrupted run leaves
the table unchanged. Planning uses totals per part (one write), not individual files. Parts with
different labels are never merged, so jobs and streams that write to the table are unaffected.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    regexp_replace,
    shiftleft,
    substring_index,
    xxhash64,
)

from tierlake.errors import TableNotFoundError
from tierlake.operators.layout import partition_by_z_order, quantiles
from tierlake.operators.sizing import task_count
from tierlake.operators.tiering import count_writes_to_compact
from tierlake.sources.table import UPDATE, Part, Table

TARGET_FILE_BYTES = 128 * 1024**2

# Number of quantile buckets for appended rows. The top bucket may contain outliers.
_OUTLIER_DIVISOR = 50


@dataclass(frozen=True)
class RewriteResult:
    """The initial file count, number of files rewritten and output folders of a rewrite."""

    files_before: int
    files_rewritten: int
    new_folders: Sequence[str]


def compact(
    spark: SparkSession, path: str, target_bytes: int = TARGET_FILE_BYTES
) -> RewriteResult:
    """Compact parts whose files average under half of `target_bytes` into target-sized files.

    Other parts are skipped, as are clustered parts, which would lose their sort order.
    """
    job = _RewriteJob(Table(spark, path), target_bytes)
    for parts in job.groups():
        small_parts = [
            p
            for p in parts
            if not p.order and job.bytes[p] < job.files[p] * target_bytes / 2
        ]
        num_files = job.file_count(job.size_of(small_parts))
        if sum(job.files[part] for part in small_parts) > num_files:
            job.write(job.table.read(small_parts).repartition(num_files), small_parts)
    return job.publish()


def cluster(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    target_bytes: int = TARGET_FILE_BYTES,
    min_files: int = 1,
) -> RewriteResult:
    """Rewrite the table into evenly sized files, sorted by one column or Z-ordered by several.

    One task sorts each file, so files are smaller if `target_bytes` is too much for a single task.
    """
    job = _RewriteJob(Table(spark, path), target_bytes)
    for parts in job.groups():
        num_files = max(min_files, job.file_count(job.size_of(parts)))
        job.write(
            _sort_into_partitions(job.placed(parts), columns, num_files),
            parts,
            ", ".join(columns),
        )
    return job.publish()


def recluster(
    spark: SparkSession, path: str, column: str, target_bytes: int = TARGET_FILE_BYTES
) -> RewriteResult:
    """Incrementally cluster a table on `column`, at a cost proportional to the appended data.

    Appended rows that extend the sort order are sorted into new files. Outliers (late rows or
    values far ahead) would make those files' ranges overlap all others, so they are sorted
    separately. Outlier parts are merged with each other, as are small parts, only once several
    have accumulated. A lookup then reads one in-order file and a few outlier files.
    """
    job = _RewriteJob(Table(spark, path), target_bytes)
    outlier_order = f"{column} (strays)"
    for parts in job.groups():
        sorted_parts, outlier_parts = (
            [p for p in parts if p.order == order] for order in (column, outlier_order)
        )
        if not (
            new_parts := [
                part for part in parts if part.order not in (column, outlier_order)
            ]
        ):
            continue
        new_df = job.table.read(new_parts)
        in_order = _extends_sort_order(
            new_df, job.table.read(sorted_parts[-1:]), column
        )
        in_order_ratio = new_df.agg(avg(in_order.cast("int"))).first()[0] or 0.0
        small_parts = [
            part for part in sorted_parts if job.bytes[part] < target_bytes / 2
        ]
        splits = (in_order, in_order_ratio, small_parts, column), (
            ~in_order,
            1 - in_order_ratio,
            outlier_parts,
            outlier_order,
        )
        for predicate, fraction, existing_parts, order in (
            split for split in splits if split[1]
        ):
            new_bytes = fraction * job.size_of(new_parts)
            num_to_compact = count_writes_to_compact(
                [*(job.bytes[part] for part in existing_parts), new_bytes]
            )
            merge_parts = existing_parts[len(existing_parts) + 1 - num_to_compact :]
            combined_df = (
                job.placed(new_parts).filter(predicate).union(job.placed(merge_parts))
            )
            num_files = job.file_count(new_bytes + job.size_of(merge_parts))
            job.write(
                _sort_into_partitions(combined_df, [column], num_files),
                [*new_parts, *merge_parts],
                order,
            )
    return job.publish()


def read_with_file_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read the table, adding `data_file` and `file_no`, the file's index within its write."""
    file_name = col("_metadata.file_name")
    # Spark includes the partition index in the file name: part-00007-<job>.parquet.
    file_index = substring_index(substring_index(file_name, "-", 2), "-", -1).try_cast(
        "int"
    )
    relative_path = substring_index("_metadata.file_path", "/", -2)
    return Table(spark, path).read(
        extra=[relative_path.alias("data_file"), file_index.alias("file_no")]
    )


class _RewriteJob:
    """State of a table rewrite: `files` and `bytes` per part, and the staged and replaced parts."""

    def __init__(self, table: Table, target_bytes: int) -> None:
        if not table.exists:
            raise TableNotFoundError(f"no table at {table.root.uri}")
        self.table = table
        self.target_bytes = target_bytes
        self.files, self.bytes = _part_totals(table)
        self.replaced: set[Part] = set()
        self.staged: list[Part] = []

    def groups(self) -> list[list[Part]]:
        """Group parts by label. Update parts are skipped because their stream compacts them."""
        by_label = defaultdict(list)
        for part in self.table.parts:
            by_label[part.label].append(part)
        return [parts for label, parts in by_label.items() if label != UPDATE]

    def size_of(self, parts: Sequence[Part]) -> int:
        return sum(self.bytes[part] for part in parts)

    def file_count(self, size_bytes: float) -> int:
        return max(1, math.ceil(size_bytes / self.target_bytes))

    def placed(self, parts: Sequence[Part]) -> DataFrame:
        """Read `parts` with a `_place` tiebreaker for duplicate rows, stable across task retries."""
        file_hash = shiftleft(xxhash64("_metadata.file_name"), 32)
        row_id = file_hash.bitwiseOR(col("_metadata.row_index"))
        return self.table.read(parts, [row_id.alias("_place")])

    def write(
        self, df: DataFrame, source_parts: Sequence[Part], order: str = ""
    ) -> None:
        # Preserve `added_in` so incremental readers do not treat rewritten rows as new.
        metadata = {
            "label": source_parts[0].label,
            "added_in": max(part.added_in for part in source_parts),
        }
        self.staged += [
            replace(part, order=order, **metadata) for part in self.table.stage(df)
        ]
        self.replaced.update(source_parts)

    def publish(self) -> RewriteResult:
        if self.replaced:
            unchanged_parts = [
                part for part in self.table.parts if part not in self.replaced
            ]
            self.table.commit(
                [*unchanged_parts, *self.staged], self.table.schema, rows_kept=True
            )
        files_rewritten = sum(self.files[part] for part in self.replaced)
        return RewriteResult(
            sum(self.files.values()),
            files_rewritten,
            [part.folder for part in self.staged],
        )


def _part_totals(table: Table) -> tuple[dict[Part, int], dict[Part, int]]:
    """Return file counts and bytes per part from a Spark file listing, without opening files."""
    file_counts = dict.fromkeys(table.parts, 0)
    sizes = dict.fromkeys(table.parts, 0)
    managed_parts = [part for part in table.parts if not part.foreign]
    for parts in filter(
        None, [managed_parts, *([part] for part in table.parts if part.foreign)]
    ):
        part_by_path = {table.locate(part).absolute(): part for part in parts}
        folder = (
            lit(*part_by_path)
            if parts[0].foreign
            else regexp_replace("path", "/[^/]*$", "")
        )
        listing = table.spark.read.load(
            list(part_by_path), "binaryFile", recursiveFileLookup=True
        )
        part_stats = listing.groupBy(folder).agg(count("*"), F.sum("length"))
        for part_path, *totals in part_stats.collect():
            file_counts[part_by_path[part_path]], sizes[part_by_path[part_path]] = (
                totals
            )
    return file_counts, sizes


def _sort_into_partitions(
    df: DataFrame, columns: Sequence[str], min_files: int
) -> DataFrame:
    """Sort rows into `min_files` partitions, or more if the row count requires it."""
    num_partitions = max(min_files, task_count(df.sparkSession, df.count()))
    return partition_by_z_order(df, columns, "_place", num_partitions)


def _extends_sort_order(
    new_df: DataFrame, last_sorted_df: DataFrame, column: str
) -> Column:
    """Build a null-safe predicate for values between the stored maximum and the outlier cutoff."""
    stored_max = last_sorted_df.agg(F.max(column)).toArrow().column(0)[0].as_py()
    [bounds] = quantiles(new_df, [column], _OUTLIER_DIVISOR)
    value = col(column)
    within_cutoff = value <= (bounds[-1] if bounds else None)
    return (
        within_cutoff if stored_max is None else within_cutoff & (value >= stored_max)
    ).eqNullSafe(True)
