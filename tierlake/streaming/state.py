"""Table-backed keyed state whose per-batch cost scales with the batch size.

Each batch reads the rows for its own keys and writes their new values as a merge-on-read update
layer. As update layers accumulate, they are compacted with each other and with the base layer.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

from tierlake.operators.sieve import prefilter_by_keys
from tierlake.operators.tiering import count_writes_to_compact
from tierlake.sources.table import FINALIZED, UPDATE, Part, Table, resolve_latest_layer


def held_rows(
    table: Table, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return the current state rows for the batch's keys, or None before the first write.

    The key filter is approximate, so the result may include rows for a few other keys.
    """
    if not table.exists:
        return None
    mutable_parts = [part for part in table.parts if part.label != FINALIZED]
    return resolve_latest_layer(
        prefilter_by_keys(table.read_layers(mutable_parts), batch_df, keys), table.keys
    )


def upsert_rows(
    table: Table, keys: Sequence[str], df: DataFrame, settles: Column | None = None
) -> DataFrame:
    """Upsert `df`, replacing all stored rows with matching `keys`, and return the written rows.

    Rows matching `settles` are finalized: they are appended, then never read as state or rewritten.
    """
    label = (
        lit(UPDATE) if settles is None else when(settles, FINALIZED).otherwise(UPDATE)
    )
    staged_parts = table.stage(df, label)
    table.keys, table.schema = list(keys), df.schema.toNullable()
    parts = [*table.parts, *staged_parts]
    base_parts = [part for part in parts if part.label not in (FINALIZED, UPDATE)]
    layers = [
        *filter(None, [base_parts]),
        *([part] for part in parts if part.label == UPDATE),
    ]
    if num_to_compact := count_writes_to_compact(
        [sum(table.locate(part).size() for part in layer) for layer in layers]
    ):
        compacted_parts = table.stage(
            table.read([part for layer in layers[-num_to_compact:] for part in layer])
        )
        layers[-num_to_compact:] = [
            [replace(part, label=UPDATE) for part in compacted_parts]
        ]
    finalized_parts = [part for part in parts if part.label == FINALIZED]
    table.commit(
        [*finalized_parts, *_flatten_base_layer(layers)], df.schema, rows_kept=False
    )
    return table.read([replace(part, label="") for part in staged_parts])


def get_state_table(output_table: Table, name: str) -> Table:
    """Return a companion state table at the version pinned by the last commit of `output_table`.

    The caller must update it exactly once before committing `output_table` again. Its latest
    version is unsafe to use: a failure between the two commits leaves it one batch ahead.
    """
    state_table = output_table.companion(name)
    snapshot = Table(
        state_table.spark,
        state_table.root.uri,
        output_table.notes.get(f"{name}_version", 0),
    )
    state_table.schema, state_table.parts = snapshot.schema, snapshot.parts
    output_table.notes[f"{name}_version"] = state_table.version + 1
    return state_table


def _flatten_base_layer(layers: list[list[Part]]) -> list[Part]:
    """Flatten layers into parts, marking the oldest as base data since it overrides nothing."""
    return [
        replace(part, label=UPDATE if layer_index else "")
        for layer_index, layer in enumerate(layers)
        for part in layer
    ]
