"""Shared load logic: validate files, skip those already loaded, and publish each load in a single commit.

The `load_log` table records each file in the same commit as its rows, so no file is lost or applied twice even if a run
fails. A CSV file is identified by its name and a digest of its lines, so copying it does not trigger a reload. A typed
feed file is identified by its name and delivery time. Rejected files are revalidated on the next run, since a missing
item or customer may have arrived by then.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.loads.rules import STORAGE_LIMIT_RULES, validate_rows
from tillhouse.operators.joins import skew_join
from tillhouse.operators.upsert import upsert
from tillhouse.plans.keys import last_id
from tillhouse.schemas import Tables
from tillhouse.sources.store import Changes, Merge, Store
from tillhouse.workspace import pin

FILE_KEY = ["feed", "file_name"]
ALL_TABLES = "all"

_LOG_KEY = [*FILE_KEY, "scope"]


@dataclass(frozen=True)
class ValidatedFeed:
    """A feed's validated `rows` and the validation results for its `files` that are not yet loaded."""

    rows: DataFrame
    files: DataFrame


@dataclass(frozen=True)
class Accepted:
    """The data `rows` of the accepted files; `folded` holds the same data aggregated to one row per key."""

    rows: DataFrame
    folded: DataFrame


ChangeBuilder = Callable[[Tables, Accepted], Changes]
"""A load step that builds table changes from the stored tables and the accepted feed."""


@dataclass(frozen=True)
class LoadResult:
    """The `store` after a load, the validation results for its `files`, and the upserted rows per table (`touched`)."""

    store: Store
    files: DataFrame
    touched: dict[str, DataFrame]

    def upserted(self, table: str, *extra_columns: str) -> DataFrame:
        """Return the inserted or matched rows of `table`, if any, with `stored_id` and numeric `extra_columns`."""
        if table not in self.touched:
            return (
                self.store[table]
                .withColumns(dict.fromkeys(("stored_id", *extra_columns), F.col("id")))
                .limit(0)
            )
        return self.touched[table]


def summarize_file_validation(
    validated_rows: DataFrame, feed: str, *extra_aggs: Column
) -> DataFrame:
    """Return each file's row counts, its first invalid row and that row's error, and whether it is accepted."""
    invalid_seq = "IF(error IS NULL, NULL, seq)"
    return (
        validated_rows.groupBy("file_name")
        .agg(
            F.expr("max(delivered_at) AS delivered_at"),
            F.expr("min(seq) AS first_seq"),
            F.expr("max(seq) AS last_seq"),
            F.expr("count_if(is_data) AS total_rows"),
            F.expr("count(error) AS bad_rows"),
            F.expr(f"min({invalid_seq}) AS first_bad_seq"),
            F.expr(f"min_by(line_no, {invalid_seq}) AS first_bad_line"),
            F.expr(f"min_by(error, {invalid_seq}) AS error"),
            *extra_aggs,
        )
        .selectExpr(f"'{feed}' AS feed", "*", "bad_rows = 0 AS accepted")
    )


def select_rows_from_valid_files(validated_rows: DataFrame) -> DataFrame:
    """Return the data rows of all files with no invalid rows, including files that are already loaded."""
    rejected_files = (
        validated_rows.filter("error IS NOT NULL").select("file_name").distinct()
    )
    return skew_join(
        validated_rows.filter("is_data"), rejected_files, ["file_name"], "left_anti"
    )


def validate_feed(
    store: Store, feed: str, rows: DataFrame, scope: str = ALL_TABLES
) -> ValidatedFeed:
    """Validate every row and file of `feed` against the stored tables, without committing anything.

    A load that writes only some tables identifies them with `scope`. Loads with other scopes do not skip its files.
    """
    line_hash = F.expr(
        "xxhash64(line_no, line_text)"
        if "line_text" in rows.columns
        else "bigint(NULL)"
    )
    validated_rows = validate_rows(
        store,
        feed,
        rows.withColumn("line_hash", line_hash),
        STORAGE_LIMIT_RULES.get(feed, ()),
    )
    validated_rows = pin(validated_rows.drop("feed", "line_text"))
    digest = F.expr(
        "coalesce(bit_xor(line_hash), xxhash64(max(delivered_at))) AS digest"
    )
    file_results = summarize_file_validation(validated_rows, feed, digest).withColumn(
        "scope", F.lit(scope)
    )
    loaded_files = store["load_log"].filter(
        F.col("accepted") & F.col("scope").isin(scope, ALL_TABLES)
    )
    return ValidatedFeed(
        validated_rows,
        pin(file_results.join(loaded_files, [*FILE_KEY, "digest"], "left_anti")),
    )


def publish(
    store: Store,
    feed: ValidatedFeed,
    aggregate: Callable[[DataFrame], DataFrame],
    builders: Sequence[ChangeBuilder],
) -> LoadResult:
    """Aggregate the accepted rows, run `builders` on them, and commit the changes with the file validation results."""
    if feed.files.isEmpty():
        return LoadResult(store, feed.files, {})
    rows = skew_join(
        feed.rows.filter("is_data"),
        feed.files.filter("accepted"),
        ["file_name"],
        "left_semi",
    )
    accepted_feed = Accepted(rows, aggregate(rows))
    tasks = [partial(builder, store, accepted_feed) for builder in builders]
    updated_store, upserted_rows = store.commit_parts(
        [*tasks, lambda: {"load_log": Merge(feed.files, _LOG_KEY)}]
    )
    del upserted_rows["load_log"]
    return LoadResult(updated_store, feed.files, upserted_rows)


def upserted(
    tables: Tables,
    table: str,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    one_match: bool = False,
) -> Merge:
    """Build the `Merge` that upserts the aggregated feed `source` into `table`."""
    upserted_rows = upsert(
        tables[table], source, keys, update_columns, last_id(tables, table), one_match
    )
    return Merge(
        upserted_rows,
        changed=upserted_rows.filter("stored_id IS NOT NULL").select("id"),
    )
