"""Streaming jobs process each record exactly once, regardless of where they are interrupted."""

from collections import Counter
from itertools import pairwise
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, duckdb_over
from tests.shops import day, make_rows, write_shop
from tillhouse import Store
from tillhouse.cli import STREAM_JOBS
from tillhouse.loads.duckdb_sql import VALIDATED_CUSTOMERS, VALIDATED_SALES
from tillhouse.schemas import LIVE
from tillhouse.sources.store import Replace
from tillhouse.streaming import duckdb_sql, feeds
from tillhouse.streaming.duckdb_sql import STREAM_ON_HAND
from tillhouse.streaming.ledgers import STOCK_ON_HAND, live_bank_balance
from tillhouse.streaming.orders import ORDER_STATUS, live_statuses
from tillhouse.streaming.replay import replay
from tillhouse.streaming.runner import read_stream, start

RESULTS = {
    "stock_on_hand": (itemgetter("live_stock"), STREAM_ON_HAND),
    "bank_balance": (live_bank_balance, duckdb_sql.STREAM_BANK_BALANCE),
    "daily_takings": (itemgetter("live_takings"), duckdb_sql.STREAM_DAILY_TAKINGS),
    "purchase_matches": (
        itemgetter("live_purchase_matches"),
        duckdb_sql.STREAM_MATCH_PURCHASES,
    ),
    "customers": (itemgetter("live_customers"), duckdb_sql.STREAM_LOAD_CUSTOMERS),
    "sales": (feeds.live_sales_lines, duckdb_sql.STREAM_LOAD_SALES),
    "order_status": (live_statuses, duckdb_sql.STREAM_ORDER_STATUS),
}


def run_until_caught_up(spark, job, location, *landing_dirs) -> Store:
    streams = [
        read_stream(spark, path, table, files_per_batch=1)
        for path, table in zip(landing_dirs, job.sources)
    ]
    start(job, Store.open(spark, location), streams).awaitTermination()
    return Store.open(spark, location)


def write_landing_files(folder, table, rows, boundaries):
    """Sort `rows` by their first column and write one file per slice between consecutive `boundaries`."""
    rows = sorted(rows, key=lambda row: next(iter(row.values())))
    for part, (start_index, end_index) in enumerate(pairwise(boundaries)):
        write_shop(
            folder / table / f"{start_index}-{part}",
            **{table: rows[start_index:end_index]},
        )
    return folder / table


@pytest.mark.parametrize(
    ("name", "published"),
    [("stock_on_hand", False), *((name, True) for name in STREAM_JOBS)],
)
def test_recovers_from_crash_in_second_batch(
    spark, store, messy, messy_folder, tmp_path, monkeypatch, name, published
):
    job, (get_result, sql) = STREAM_JOBS[name], RESULTS[name]
    batch_bounds = {
        table: [len(messy[table]) * n // 3 for n in range(4)] for table in job.sources
    }
    landing_dirs = [
        write_landing_files(tmp_path, table, messy[table], bounds)
        for table, bounds in batch_bounds.items()
    ]
    original_publish = Store._publish

    def failing_publish(self, staged, progress):
        if progress[name] != 1:
            return original_publish(self, staged, progress)
        if published:
            original_publish(self, staged, progress)
        raise OSError("machine lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="machine lost"
    ):
        patch.setattr(Store, "_publish", failing_publish)
        run_until_caught_up(spark, job, store.location, *landing_dirs)
    resumed = run_until_caught_up(spark, job, store.location, *landing_dirs)
    assert resumed.progress == {name: 2}
    assert_matches_sql(get_result(resumed), sql, messy_folder)


@pytest.mark.parametrize(
    "name", ["stock_on_hand", "bank_balance", "customers", "sales"]
)
def test_single_row_batch_writes_at_most_two_rows_regardless_of_state(
    spark, store, messy, tmp_path, name
):
    job, (table,) = STREAM_JOBS[name], STREAM_JOBS[name].sources
    before = run_until_caught_up(
        spark,
        job,
        store.location,
        write_landing_files(tmp_path, table, messy[table], [0, -1]),
    )
    after = run_until_caught_up(
        spark,
        job,
        store.location,
        write_landing_files(tmp_path, table, messy[table], [-1, None]),
    )
    new_paths = [
        path
        for live_table in LIVE
        for path in after.paths(live_table)
        if path not in before.paths(live_table)
    ]
    assert (
        new_paths and sum(spark.read.parquet(path).count() for path in new_paths) <= 2
    )


def test_in_order_call_resumes_from_saved_state(spark, store, tmp_path):
    calls = make_rows(
        "shop_calls", (1, day(1), "create", "NEW", "C1"), (2, day(2), "confirm", "NEW")
    )
    live = run_until_caught_up(
        spark,
        ORDER_STATUS,
        store.location,
        write_landing_files(tmp_path, "shop_calls", calls, [0, 1]),
    )
    live.commit({"live_order_calls": Replace(live["live_order_calls"].limit(0))})
    live = run_until_caught_up(
        spark,
        ORDER_STATUS,
        store.location,
        write_landing_files(tmp_path, "shop_calls", calls, [1, 2]),
    )
    assert live_statuses(live).collect() == [("NEW", "CONFIRMED", 2, 0, day(2))]


def test_backfilled_job_processes_new_files_and_requires_checkpoint_to_resume(
    spark, messy, messy_folder, tmp_path
):
    ledger = messy["inventory_transaction"]
    history = Store.open(
        spark, write_shop(tmp_path / "store", inventory_transaction=ledger[:100])
    )
    landing_dir = write_shop(tmp_path / "landing", inventory_transaction=ledger[100:])
    live = run_until_caught_up(
        spark,
        STOCK_ON_HAND,
        replay(STOCK_ON_HAND, history, parts=1).location,
        landing_dir,
    )
    assert_matches_sql(live["live_stock"], STREAM_ON_HAND, messy_folder)
    with pytest.raises(RuntimeError, match="cannot resume"):
        run_until_caught_up(spark, STOCK_ON_HAND, live.branch().location, landing_dir)


def test_late_call_corrects_earlier_results_and_duplicate_counts_once(
    spark, store, tmp_path
):
    create, confirm = make_rows(
        "shop_calls", (1, day(1), "create", "NEW", "C1"), (2, day(2), "confirm", "NEW")
    )
    batches = [
        ([confirm], ("NEW", None, 0, 1, None)),
        ([create, confirm], ("NEW", "CONFIRMED", 2, 0, day(2))),
    ]
    for part, (calls, expected) in enumerate(batches):
        write_shop(tmp_path / "landing" / str(part), shop_calls=calls)
        live = run_until_caught_up(
            spark, ORDER_STATUS, store.location, tmp_path / "landing"
        )
        assert live_statuses(live).collect() == [expected]


@pytest.mark.parametrize(
    ("job", "quarantine", "judged"),
    [
        (feeds.CUSTOMERS, "line_quarantine", VALIDATED_CUSTOMERS),
        (feeds.SALES, "sales_quarantine", VALIDATED_SALES),
    ],
    ids=["customers", "sales"],
)
def test_each_invalid_row_is_quarantined_once(
    store, messy_folder, job, quarantine, judged
):
    live = replay(job, store, parts=2)
    with duckdb_over(messy_folder) as connection:
        invalid_rows = connection.sql(
            f"SELECT seq FROM ({judged}) WHERE bad"
        ).fetchall()
    assert invalid_rows
    assert Counter(live[quarantine].select("seq").collect()) == Counter(invalid_rows)
    with pytest.raises(ValueError, match="already run"):
        replay(job, live)
