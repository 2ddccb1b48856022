"""Audits for duplicate file deliveries and late-arriving data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import days_between, month_of
from tillhouse.operators.joins import skew_join, union_all
from tillhouse.operators.ordered import POSITION, number_rows
from tillhouse.schemas import FEED_LAYOUTS, LEDGERS, TYPED_FEEDS, Tables

CLOCK_POSTINGS = 9
_POSTINGS_PER_BLOCK = 4096


def redelivered_files(tables: Tables) -> DataFrame:
    """Find purchase and sales files with the same rows as an earlier file (`original`) but a different name.

    Loading a duplicate file reverts later corrections and double-posts purchases that have no purchase number. Each
    file is fingerprinted by the sums of two 64-bit row hashes, so its rows are never collected or compared directly.
    """
    feed_rows = union_all(
        tables[table].selectExpr(
            f"'{feed}' AS feed",
            "file_name",
            "seq",
            f"to_json(struct({', '.join(FEED_LAYOUTS[feed].names)})) AS text",
        )
        for feed, table in TYPED_FEEDS.items()
    )
    fingerprint_columns = ["feed", "row_count", "digest_1", "digest_2"]
    files = feed_rows.groupBy("feed", "file_name").agg(
        F.expr("min(seq) AS first_seq"),
        F.expr("count(*) AS row_count"),
        *(
            F.expr(f"sum(CAST(xxhash64({seed}, text) AS DECIMAL(28))) AS digest_{seed}")
            for seed in (1, 2)
        ),
    )
    originals = files.groupBy(*fingerprint_columns).agg(
        F.expr("min_by(file_name, first_seq) AS original")
    )
    duplicates = skew_join(files, originals, fingerprint_columns).filter(
        "file_name != original"
    )
    return duplicates.select("feed", "file_name", "original", "row_count")


def late_postings(tables: Tables) -> DataFrame:
    """Summarise late-arriving postings per ledger and month, showing how long a month-end close has to wait.

    Ids define the posting order. A row's posting date is estimated as the rolling median date of the last nine
    postings, which is robust to a few misdated rows. Lateness is the number of days from the row's `created_date` to
    that estimate. The row counts as `after_month_end` if the estimate falls in a later month.
    """
    postings = union_all(
        tables[table].selectExpr(f"'{ledger}' AS ledger", "id", "created_date")
        for ledger, table in LEDGERS.items()
    )
    days_late = days_between("created_date", "posted")
    return (
        _with_posting_day(postings)
        .groupBy("ledger", F.expr(f"{month_of('created_date')} AS posting_month"))
        .agg(
            F.expr("count(*) AS postings"),
            F.expr(f"count_if({days_late} > 0) AS late"),
            F.expr(
                f"count_if({month_of('posted')} > {month_of('created_date')}) AS after_month_end"
            ),
            F.expr(f"max(greatest({days_late}, 0)) AS most_days_late"),
        )
    )


def _with_posting_day(postings: DataFrame) -> DataFrame:
    """Add `posted`, the rolling median of `created_date`.

    Each ledger is partitioned into blocks. The last rows of a block are replicated into the next one so that window
    frames are complete at block boundaries.
    """
    current_block, next_block = (
        f"({POSITION} + {offset}) div {_POSTINGS_PER_BLOCK}"
        for offset in (0, CLOCK_POSTINGS - 1)
    )
    window_spec = f"PARTITION BY ledger, block ORDER BY {POSITION} ROWS {CLOCK_POSTINGS - 1} PRECEDING"
    return (
        number_rows(postings, ["ledger", "id"])
        .selectExpr("*", f"explode(sequence({current_block}, {next_block})) AS block")
        .selectExpr(
            "*", f"sort_array(collect_list(created_date) OVER ({window_spec})) AS dates"
        )
        .filter(f"block = {current_block}")
        .selectExpr(*postings.columns, "dates[(size(dates) - 1) div 2] AS posted")
    )
