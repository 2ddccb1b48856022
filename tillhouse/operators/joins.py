"""Join and union helpers, including joins for skewed data."""

from collections.abc import Iterable, Sequence
from functools import reduce
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# Maximum Bloom filter size in 64-bit words. At ten million keys, the false positive rate is about 1 in 15.
FILTER_WORDS = 1 << 20


def skew_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join `rows`, which may have a skewed join key, to `other`.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a shuffle and
    no downstream operator relies on the join's partitioning. An aggregation or another join on the same keys prevents
    this and sends the hot key to one task. The first key is therefore XORed or hashed with a per-join seed, which
    matches the same rows but gives each join its own partitioning. A small side is still broadcast.
    """
    first_key = keys[0]
    seed = crc32(" ".join([how, *rows.columns]).encode())
    conditions = [f"{key} = _other_{key}" for key in keys]
    if isinstance(rows.schema[first_key].dataType, IntegralType):
        conditions[0] = f"({first_key} ^ {seed}L) = (_other_{first_key} ^ {seed}L)"
    else:
        conditions.append(
            f"hash({first_key}, {seed}L) = hash(_other_{first_key}, {seed}L)"
        )
    return _join(rows, other, keys, conditions, how)


def null_salted_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join like `skew_join`, for rows whose first join key is often null.

    Null keys never match, so those rows are salted by their `spread_by` column to avoid sending them all to one task.
    """
    first_key = keys[0]
    salt_condition = f"IF({first_key} IS NULL, hash({spread_by}), hash({first_key})) = hash(_other_{first_key})"
    return _join(
        rows,
        other,
        keys,
        [*(f"{key} = _other_{key}" for key in keys), salt_condition],
        "left",
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Null-safe join `rows` to a lookup `table` with one row per key, distributing hot keys across tasks.

    A table within the session's broadcast threshold is broadcast. Otherwise the rows are salted by the hash of their
    `spread_by` columns, and each lookup row is replicated only for the salts that occur with its key. Salting needs
    neither a list of hot keys nor AQE, but reads `rows` twice.
    """
    if fits_broadcast(table):
        return null_safe_join(rows, F.broadcast(table), keys, how)
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(num_salts)))
    salted_lookup = null_safe_join(
        salted.select(*keys, "_salt").distinct(), table, keys, "inner"
    )
    return null_safe_join(salted, salted_lookup, [*keys, "_salt"], how).drop("_salt")


def split_by_bloom_filter(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose keys may occur in `other` and those whose keys definitely do not.

    The comparison is null-safe. Rows are checked against a broadcast Bloom filter of bounded size, so they are not
    shuffled. The filter has no false negatives, but its false positive rate rises as it fills.
    """
    if rows.select(*keys).dtypes != other.select(*keys).dtypes:
        return rows, rows.limit(0)
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"pmod({key_hash} >> 18, {FILTER_WORDS})")
    bit_mask = " | ".join(
        f"shiftleft(1L, int(({key_hash} >> {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    joined = rows.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_match = F.expr(f"(({bit_mask}) & ~nvl(_bits, 0L)) = 0")
    return joined.filter(might_match).select(rows.columns), joined.filter(
        ~might_match
    ).select(rows.columns)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether Spark's size estimate (the file size, for a stored or materialized table) allows a broadcast."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join using null-safe equality, so null keys match each other."""
    return _join(rows, other, keys, [f"{key} <=> _other_{key}" for key in keys], how)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    conditions: Sequence[str],
    how: str,
) -> DataFrame:
    """Perform an inner or left join, keeping the key columns from `rows` only."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    return rows.join(
        other.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    ).drop(*key_aliases.values())
