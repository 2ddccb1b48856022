"""Change data capture (CDC) between two published versions of the fact tables, for consumers that replicate them."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join, split_by_bloom_filter, union_all
from tillhouse.schemas import DOUBLE, SCHEMAS, Tables
from tillhouse.session import run_concurrently
from tillhouse.sources.store import Append, Store
from tillhouse.workspace import pin

# Maps each fact table's key columns to their names in the change log.
FACT_KEYS = {
    "fact_sales": {"order_num": "order_num", "product_id": "product_id"},
    "fact_product_sales": {"id": "product_id"},
    "fact_bank_balance": {"account_num": "account_num"},
}
TOLERANCE = 1e-6


def log_changes(old: Tables, new: Store) -> tuple[Store, DataFrame]:
    """Append JSON before and after images of each changed key to `change_log`; return the store and those keys."""
    results = run_concurrently(
        new.spark,
        {fact: partial(_get_changes_and_images, old, new, fact) for fact in FACT_KEYS},
    )
    changes_df, images_df = map(union_all, zip(*results.values()))
    return (
        new.commit(
            {"change_log": Append(images_df.withColumn("version", F.lit(new.version)))}
        ),
        changes_df,
    )


def changed_keys(old: Tables, new: Tables, fact: str) -> DataFrame:
    """Return the changed keys of `fact` with `change_type` (insert/update/delete) and, for updates, `changed_columns`.

    Double columns (averages) are compared within `TOLERANCE`. Other columns are compared as multisets when a key has
    several rows. The comparison sums the values' hashes, so a key's rows never need to be collected.
    """
    fields = sorted(
        (field for field in SCHEMAS[fact] if field.name not in FACT_KEYS[fact]),
        key=lambda f: f.name,
    )
    diff_exprs = (
        f"IF({_column_changed_expr(field.name, field.dataType == DOUBLE)}, '{field.name}', NULL)"
        for field in fields
    )
    diff_df = (
        _union_versions(old, new, fact)
        .groupBy(*FACT_KEYS[fact].values())
        .agg(
            F.expr(
                "CASE WHEN bool_and(is_new) THEN 'insert' WHEN bool_or(is_new) THEN 'update' ELSE 'delete' END AS kind"
            ),
            F.expr(f"concat_ws(',', {', '.join(diff_exprs)}) AS differing"),
        )
    )
    return diff_df.filter("kind != 'update' OR differing != ''").selectExpr(
        f"'{fact}' AS table_name",
        *FACT_KEYS[fact].values(),
        "kind AS change_type",
        "IF(kind = 'update', differing, NULL) AS changed_columns",
    )


def _get_changes_and_images(
    old: Tables, new: Tables, fact: str
) -> tuple[DataFrame, DataFrame]:
    old, new = _prune_unchanged_buckets(old, new, fact)
    changes_df = pin(changed_keys(old, new, fact))
    changed_rows_df = skew_join(
        _union_versions(old, new, fact), changes_df, list(FACT_KEYS[fact].values())
    )
    return changes_df, changed_rows_df.selectExpr(
        *changes_df.columns,
        "IF(is_new, 'new', 'old') AS image",
        "to_json(row) AS row_json",
    )


def _prune_unchanged_buckets(old: Tables, new: Tables, fact: str) -> list[Tables]:
    """Return both versions of `fact`, pinned and filtered to all rows of changed keys plus a few false positives.

    Keys are hashed into buckets, in which the hashes of equal old and new rows cancel out. Only hashes are shuffled.
    """
    bucket = F.hash(*FACT_KEYS[fact])
    # Hash each column separately, since a multi-column hash does not capture which column is null.
    row_hash = F.xxhash64(*map(F.xxhash64, SCHEMAS[fact].names))
    signed_df = (
        old[fact]
        .withColumn("sign", F.lit(-1))
        .unionByName(new[fact].withColumn("sign", F.lit(1)))
    )
    # Sum the high and low 32 bits separately to avoid overflow.
    hash_halves = {
        "high": F.shiftright(row_hash, 32),
        "low": F.shiftright(F.shiftleft(row_hash, 32), 32),
    }
    checksums = (
        F.sum(half * F.col("sign")).alias(name) for name, half in hash_halves.items()
    )
    changed_buckets_df = pin(
        signed_df.groupBy(bucket.alias("bucket"))
        .agg(*checksums)
        .filter("high != 0 OR low != 0")
        .select("bucket")
    )
    candidates_df = pin(
        split_by_bloom_filter(
            signed_df.withColumn("bucket", bucket), changed_buckets_df, ["bucket"]
        )[0].drop("bucket")
    )
    return [
        {fact: candidates_df.filter(F.col("sign") == sign).drop("sign")}
        for sign in (-1, 1)
    ]


def _union_versions(old: Tables, new: Tables, fact: str) -> DataFrame:
    columns = [
        *(f"{column} AS {alias}" for column, alias in FACT_KEYS[fact].items()),
        "struct(*) AS row",
    ]
    return (
        old[fact]
        .selectExpr(*columns, "false AS is_new")
        .union(new[fact].selectExpr(*columns, "true AS is_new"))
    )


def _column_changed_expr(column: str, use_tolerance: bool) -> str:
    if use_tolerance:
        old_value = f"max(IF(is_new, NULL, row.{column}))"
        new_value = f"max(IF(is_new, row.{column}, NULL))"
        return f"coalesce(abs({new_value} - {old_value}) > {TOLERANCE}D, NOT {new_value} <=> {old_value})"
    return (
        f"sum(CAST(xxhash64(row.{column}) AS DECIMAL(20)) * IF(is_new, 1Y, -1Y)) != 0"
    )
