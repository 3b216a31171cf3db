"""Access to a subscription service's source tables, stored in a single directory."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Dataset:
    """A directory with one `<name>.parquet` file or subdirectory per table."""

    spark: SparkSession
    folder: str

    @property
    def events_path(self) -> str:
        return self._path("subscription_events")

    @property
    def history_path(self) -> str:
        return self._path("user_profiles")

    @cached_property
    def events(self) -> DataFrame:
        """Bronze events: one row per sign-up, renewal or tier change, with its arrival time."""
        return self.spark.read.parquet(self.events_path)

    @cached_property
    def history(self) -> DataFrame:
        """Latest silver snapshot: one row per user and tier version."""
        return self.spark.read.parquet(self.history_path)

    @cached_property
    def lines(self) -> DataFrame:
        """One row per landing file line not yet ingested into bronze."""
        return self.spark.read.parquet(self._path("landing_lines"))

    @cached_property
    def price_books(self) -> DataFrame:
        """Price books: one row per book, tier and effective date."""
        return self.spark.read.parquet(self._path("tier_prices"))

    @cached_property
    def runs(self) -> DataFrame:
        """Refresh run history, with each run's start time and status."""
        return self.spark.read.parquet(self._path("job_runs"))

    def _path(self, table_name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table_name}.parquet"
