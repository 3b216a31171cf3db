"""Helpers for building small test corpora. All generated text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tierlake.sources.literals import create_literal_df

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "body bucket copies count fingerprint fold group host key label rate removed row salt salts"
    " score spans token version word"
).split()

_SYLLABLES = (
    "ba co di en fa gu ho in ja ke lo mu ne or pa qui re sa tu ve wa yo zé ñu".split()
)


def generate_text(seed: int, n_words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + "." * (i % 9 == 8)
        for i in range(n_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition (doc_id, text) DataFrame with extra columns of conflicting names."""
    return with_conflicting_columns(
        create_literal_df(spark, list(rows), "doc_id long, text string").coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Return rows with null and empty text, null IDs, a duplicate row, and an ID with two texts."""
    texts = [
        None,
        "",
        " \n\t",
        "x",
        "é🌟\x00",
        *[generate_text(901, 40)] * 2,
        generate_text(902, 40),
        generate_text(903, 40),
    ]
    ids = [first_id + offset for offset in (0, 1, 2, 3, 4, 5, 5, 6, 6)]
    return [*zip(ids, texts, strict=True), (None, generate_text(904, 40)), (None, None)]


def read_recorded_table(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a stored test table as row tuples, without using Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))
