"""Salted lookup join for skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

ROWS_PER_SALT = "spark.tierlake.rowsPerSalt"

# Caps the broadcast size. Any key outside the top 100,000 has less than 1/100,000 of the rows.
_MAX_SALTED_KEYS = 100_000


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: Column | str
) -> DataFrame:
    """Left-join `df` to `lookup_df`, which must have one row per `key`, salting hot keys.

    Keys with more than `spark.tierlake.rowsPerSalt` rows (default 20,000) are salted by the hash
    of `salt_by`, and their lookup row is replicated for each salt. Null keys never match and are
    also salted. The key column of `df` is scanned twice, so `df` should be materialized.
    """
    return join_salted(*salt_join_inputs(df, lookup_df, key, salt_by), key)


def join_salted(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join the outputs of `salt_join_inputs` on `key` and `salt`, then drop `salt`."""
    return df.join(lookup_df, [key, "salt"], how).drop("salt")


def salt_join_inputs(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Column | str,
    rows_per_salt: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a `salt` column to both join inputs, with one salt per `rows_per_salt` rows of a key."""
    rows_per_salt = rows_per_salt or int(
        df.sparkSession.conf.get(ROWS_PER_SALT, "20000")
    )
    hot_keys = broadcast(
        df.groupBy(key)
        .agg(ceil(count("*") / rows_per_salt).alias("salts"))
        .filter(col("salts") > 1)
        .orderBy(desc("salts"), key)
        .limit(_MAX_SALTED_KEYS)
    )
    n_salts = coalesce("salts", lit(1))
    row_hash = xxhash64(salt_by)
    salt = when(col(key).isNull(), row_hash).otherwise(pmod(row_hash, n_salts))
    all_salts = explode(sequence(lit(0), n_salts - 1))
    left = df.join(hot_keys, key, "left").withColumn("salt", salt).drop("salts")
    right = (
        lookup_df.join(hot_keys, key, "left")
        .withColumn("salt", all_salts)
        .drop("salts")
    )
    return left, right
