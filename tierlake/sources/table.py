"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a directory that the same job reads, and an interrupted overwrite corrupts
the table. Each write therefore goes to a new directory and is committed with a small JSON manifest
listing the directories that make up the table::

    <table>/_data/<random name>/part-*.parquet
    <table>/_versions/0000000007.json

Files are never modified or deleted, so readers never see partial writes and older versions stay
readable. Unmanaged Parquet data can be opened as a read-only table. Only one writer at a time is
supported.
"""

from __future__ import annotations

import json
import logging
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from tierlake.errors import ConcurrentWriteError, UnmanagedDataError, TableNotFoundError
from tierlake.functions.conversion import conform_to_schema, quote_column
from tierlake.sources.literals import create_literal_df
from tierlake.sources.location import HadoopPath

logger = logging.getLogger(__name__)

# Label for parts whose rows never change, so jobs can skip reading and rewriting them.
FINALIZED = "settled"
# Label for upsert parts, whose rows supersede all earlier rows with the same `keys`.
UPDATE = "update"

_DATA_DIR = "_data"
_VERSIONS_DIR = "_versions"
_STATE_DIR = "_state"
_LABEL_COLUMN = "part_label"
_LAYER_COLUMN = "_layer"


@dataclass(frozen=True)
class Part:
    """A data directory from one write, with its write schema and the version that added it."""

    folder: str
    schema_json: str
    added_in: int
    label: str = ""
    # Sort order of the part's files; empty if unsorted.
    order: str = ""

    @property
    def foreign(self) -> bool:
        """True for unmanaged Parquet data produced by an external writer."""
        return not self.folder.startswith(_DATA_DIR)


class Table:
    """A table opened at `version`, or at its latest version by default.

    `notes` is commit metadata, which lets a job record its progress atomically with its data.
    `lineage` is an ID that stays the same across appends and compactions.
    """

    def __init__(
        self, spark: SparkSession, path: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.root = HadoopPath(spark, path)
        self._versions = self.root / _VERSIONS_DIR
        self.version = version = self._newest_version() if version is None else version
        self.schema: StructType | None = None
        self.parts: list[Part] = []
        self.keys: list[str] = []
        self.notes: dict = {}
        self.lineage = uuid4().hex
        if version:
            manifest = json.loads(
                (self._versions / _manifest_name(version)).read_text()
            )
            self.schema = StructType.fromJson(manifest["schema"])
            schemas = manifest["part_schemas"]
            self.parts = [
                Part(**p | {"schema_json": schemas[p["schema_json"]]})
                for p in manifest["parts"]
            ]
            self.keys = manifest["keys"]
            self.notes = manifest["notes"]
            self.lineage = manifest["lineage"]
        elif not self._versions.exists() and self.root.names():
            self.schema = spark.read.parquet(self.root.uri).schema
            self.parts = [Part("", self.schema.json(), added_in=0)]

    @property
    def exists(self) -> bool:
        """True once a write has been committed, even an empty one."""
        return self.schema is not None

    def companion(self, name: str) -> Table:
        """Open an auxiliary state table stored under this table's directory."""
        return Table(self.spark, (self.root / _STATE_DIR / name).uri)

    def locate(self, part: Part) -> HadoopPath:
        return (
            HadoopPath(self.spark, part.folder)
            if ":" in part.folder
            else self.root / part.folder
        )

    def read(
        self, parts: Sequence[Part] | None = None, extra: Sequence[Column] = ()
    ) -> DataFrame:
        """Read the table, or only the given `parts`. `extra` columns may reference `_metadata`."""
        if not self.exists:
            raise TableNotFoundError(f"no table at {self.root.uri}")
        parts = self.parts if parts is None else parts
        base_df = self._rows([part for part in parts if part.label != UPDATE], extra)
        if not (updates := [part for part in parts if part.label == UPDATE]):
            return base_df
        unchanged_df = base_df.join(
            self._rows(updates, ()).select(*self.keys), self.keys, "left_anti"
        )
        latest_df = resolve_latest_layer(self.read_layers(updates, extra), self.keys)
        return unchanged_df.select(*map(quote_column, base_df.columns)).union(latest_df)

    def read_layers(
        self, parts: Sequence[Part], extra: Sequence[Column] = ()
    ) -> DataFrame:
        """Read `parts`, including superseded rows, with layer numbers for `resolve_latest_layer`."""
        updates = ([part] for part in parts if part.label == UPDATE)
        layers = [[part for part in parts if part.label != UPDATE], *updates]
        layer_dfs = (
            self._rows(p, extra).withColumn(_LAYER_COLUMN, lit(n))
            for n, p in enumerate(layers)
        )
        return reduce(DataFrame.union, layer_dfs)

    def read_except(self, label: str) -> DataFrame:
        """Read the table, pruning parts with `label` without listing their files."""
        return self.read([part for part in self.parts if part.label != label])

    def replace(self, df: DataFrame, label: Column | None = None) -> None:
        """Overwrite the table with `df`. See `stage` for `label`."""
        self.commit(self.stage(df, label), df.schema, rows_kept=False)

    def append(self, df: DataFrame) -> None:
        """Append `df`, creating the table if needed. Its columns must match the table's."""
        if self.exists:
            df = self.read([]).unionByName(df)
        self.commit([*self.parts, *self.stage(df)], df.schema, rows_kept=True)

    def adopt(self, path: str) -> None:
        """Register the Parquet data at `path` as the whole table, without copying or modifying it."""
        schema = self.spark.read.parquet(path).schema
        part = Part(
            HadoopPath(self.spark, path).absolute(), schema.json(), self.version + 1
        )
        self.commit([part], schema, rows_kept=False)

    def stage(
        self, df: DataFrame, label: Column | None = None, **options: object
    ) -> list[Part]:
        """Write `df` without committing it, partitioned into one part per `label` value if given.

        `options` are passed to Spark's Parquet writer.
        """
        self._refuse_foreign_folder()
        folder = f"{_DATA_DIR}/{uuid4().hex}"
        target = self.root / folder
        schema_json = df.schema.toNullable().json()
        if label is None:
            df.write.options(**options).parquet(target.uri)
            return [Part(folder, schema_json, self.version + 1)]
        labelled_df = df.withColumn(_LABEL_COLUMN, label)
        labelled_df.write.options(**options).parquet(
            target.uri, partitionBy=_LABEL_COLUMN
        )
        return [
            Part(
                f"{folder}/{name}",
                schema_json,
                self.version + 1,
                name.partition("=")[2],
            )
            for name in target.names()
        ]

    def commit(
        self, parts: Sequence[Part], schema: StructType, *, rows_kept: bool
    ) -> None:
        """Commit `parts` as the next version. Set `rows_kept` if no row was updated or deleted."""
        self._refuse_foreign_folder()
        schema = schema.toNullable()
        lineage = self.lineage if rows_kept else uuid4().hex
        schemas = list(dict.fromkeys(part.schema_json for part in parts))
        manifest = {
            "schema": schema.jsonValue(),
            "part_schemas": schemas,
            "parts": [
                asdict(p) | {"schema_json": schemas.index(p.schema_json)} for p in parts
            ],
            "keys": self.keys,
            "notes": self.notes,
            "lineage": lineage,
        }
        try:
            self._versions.add_file(
                _manifest_name(self.version + 1), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root.uri} changed after it was opened"
            ) from error
        self.version += 1
        self.schema, self.parts, self.lineage = schema, list(parts), lineage
        logger.info("published version %d of %s", self.version, self.root.uri)

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List data directories unreferenced by the last `keep_versions` versions, for cleanup.

        Includes those of companion tables. In-progress writes are also listed, so only call this
        while no job is writing to the table.
        """
        retained_versions = range(
            max(1, self.version - keep_versions + 1), self.version
        )
        snapshots = [
            self,
            *(
                Table(self.spark, self.root.uri, version)
                for version in retained_versions
            ),
        ]
        referenced = {
            p.folder.split("/")[1]
            for table in snapshots
            for p in table.parts
            if not p.foreign
        }
        data_dir = self.root / _DATA_DIR
        unreferenced = [
            (data_dir / name).uri for name in data_dir.names() if name not in referenced
        ]
        for name in (self.root / _STATE_DIR).names():
            # A job that failed before its own commit resumes from a companion's previous version.
            unreferenced += self.companion(name).unused_folders(max(keep_versions, 2))
        return unreferenced

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not (self._versions / _manifest_name(version)).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _refuse_foreign_folder(self) -> None:
        if any(part.folder == "" for part in self.parts):
            raise UnmanagedDataError(
                f"{self.root.uri} holds ordinary Parquet data; adopt it as a table elsewhere"
            )

    def _rows(self, parts: Sequence[Part], extra: Sequence[Column]) -> DataFrame:
        scan_groups = defaultdict(list)
        for part in parts:
            # Unmanaged data may use Hive-style partition directories, so scan it separately.
            scan_groups[part.schema_json, part.foreign and part.folder].append(part)
        if not scan_groups and extra:
            # `_metadata` is only available on a file scan, so scan an empty list of files.
            return self.spark.read.schema(self.schema).parquet().select("*", *extra)
        if not scan_groups:
            return create_literal_df(self.spark, [], self.schema)
        return reduce(
            DataFrame.union,
            [self._scan(group, extra) for group in scan_groups.values()],
        )

    def _scan(self, parts: Sequence[Part], extra: Sequence[Column]) -> DataFrame:
        file_schema = StructType.fromJson(json.loads(parts[0].schema_json))
        df = self.spark.read.schema(file_schema).parquet(
            *(self.locate(part).uri for part in parts)
        )
        if file_schema == self.schema and not extra:
            return df
        return df.select(*conform_to_schema(file_schema, self.schema), *extra)


def read_table(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """Read the latest committed snapshot of the table at `path`, or the given `version`."""
    return Table(spark, path, version).read()


def resolve_latest_layer(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter the output of `read_layers` to the rows in each key's latest layer."""
    if not keys:
        return df.drop(_LAYER_COLUMN)
    layer_rank = rank().over(Window.partitionBy(*keys).orderBy(desc(_LAYER_COLUMN)))
    return (
        df.withColumn(_LAYER_COLUMN, layer_rank)
        .filter(col(_LAYER_COLUMN) == 1)
        .drop(_LAYER_COLUMN)
    )


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"
