"""Build tier history and recurring revenue from subscription events on plain Spark and Parquet."""

from tierlake.analytics.timeline import TIER_HISTORY
from tierlake.functions.dates import Period
from tierlake.functions.pricing import LIST_PRICES
from tierlake.operators.merge import MergeRule
from tierlake.operators.scd2 import Dimension
from tierlake.plans.erasure import erase_users
from tierlake.plans.gate import release_gate
from tierlake.plans.history import refresh_history
from tierlake.plans.lake import run_lake
from tierlake.plans.maintenance import cluster, compact, recluster
from tierlake.plans.revenue import published_path, refresh_report
from tierlake.plans.upsert import merge_into
from tierlake.plans.validation import validate_layers
from tierlake.session import build_session
from tierlake.sources.landing import export_events
from tierlake.sources.layers import Lake
from tierlake.sources.table import Table, read_table
from tierlake.streaming.ingest import ingest, learn_schema

__all__ = [
    "LIST_PRICES",
    "TIER_HISTORY",
    "Dimension",
    "Lake",
    "MergeRule",
    "Period",
    "Table",
    "build_session",
    "cluster",
    "compact",
    "erase_users",
    "export_events",
    "ingest",
    "learn_schema",
    "merge_into",
    "published_path",
    "read_table",
    "recluster",
    "refresh_history",
    "refresh_report",
    "release_gate",
    "run_lake",
    "validate_layers",
]
