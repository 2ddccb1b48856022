"""Scalability tests: balanced partitions, linear complexity and pruned scans."""

import re

import pytest
from pyspark.sql import functions as F

from tests.metrics import measure_rows_read, measure_shuffle_write
from tests.shops import day, make_rows, write_shop
from tillhouse import Store
from tillhouse.loads.intake import Accepted, validate_feed
from tillhouse.loads.sales import fold_sales, post_documents
from tillhouse.operators import joins
from tillhouse.operators.itemsets import find_frequent_pairs, find_frequent_itemsets
from tillhouse.operators.joins import (
    lookup_join,
    null_salted_join,
    skew_join,
    split_by_bloom_filter,
)
from tillhouse.operators.ordered import with_running_aggregates, sum_before
from tillhouse.orders.queries import invoice_orders
from tillhouse.orders.timeline import replay_status_transitions
from tillhouse.plans.catalog import VIEWS, register_lookup
from tillhouse.plans.lines import with_amount
from tillhouse.plans.pricing import avg_purchase_price
from tillhouse.sources.store import Replace
from tillhouse.warehouse.changes import log_changes

ROWS = 240_000


@pytest.fixture
def cluster_in_miniature(configure):
    """Lower Spark's size thresholds so that small inputs get the same plans as large ones."""
    configure(
        {
            "spark.sql.shuffle.partitions": "48",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(ROWS, numPartitions=16).selectExpr(
        "id", "IF(id % 3 = 0, 0, 1 + id % 1000) AS key"
    )


def measure_max_task_share(df) -> float:
    """Return the fraction of rows in the largest partition.

    The last column is also aggregated so that Spark does not prune the computation being measured.
    """
    by_partition = df.withColumn("task", F.spark_partition_id()).groupBy("task")
    sizes = [
        size
        for _, size, _ in by_partition.agg(
            F.count("*"), F.max(df.columns[-1])
        ).collect()
    ]
    return max(sizes) / sum(sizes)


def capture_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_skew_join_splits_hot_key_when_joined_to_aggregate(
    skewed, cluster_in_miniature
):
    totals = skewed.groupBy("key").agg(F.sum("id").alias("total"))
    assert (
        measure_max_task_share(
            skewed.join(totals, "key").selectExpr("id + total AS result")
        )
        > 0.33
    )
    assert (
        measure_max_task_share(
            skew_join(skewed, totals, ["key"]).selectExpr("id + total AS result")
        )
        < 0.1
    )


def test_skew_join_splits_hot_key_in_chained_joins(spark, skewed, cluster_in_miniature):
    joined = skewed
    for name in ("price", "cost"):
        joined = skew_join(
            joined, spark.range(1001).selectExpr("id AS key", f"id AS {name}"), ["key"]
        )
    assert (
        measure_max_task_share(joined.selectExpr("id + price - cost AS result")) < 0.1
    )


def test_salted_lookup_avoids_skew_without_aqe(skewed, cluster_in_miniature, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = skewed.selectExpr("id", "nullif(key, 0) AS key")
    joined = lookup_join(df, df.groupBy("key").count(), ["key"], ["id"])
    assert measure_max_task_share(joined) < 0.1
    assert joined.filter("key IS NULL").groupBy("count").count().collect() == [
        (ROWS // 3, ROWS // 3)
    ]


def test_null_join_keys_are_spread_across_partitions(
    spark, skewed, cluster_in_miniature, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    prices = spark.range(1001).selectExpr("nullif(id, 0) AS key", "id AS price")
    joined = null_salted_join(
        skewed.selectExpr("id", "nullif(key, 0) AS key"),
        prices,
        ["key"],
        spread_by="id",
    )
    assert measure_max_task_share(joined) < 0.1
    assert joined.filter("key <=> price").count() == ROWS


def test_invoicing_large_order_avoids_skew(
    spark, skewed, messy, tmp_path, cluster_in_miniature
):
    orders = make_rows(
        "sales_order", *((n, day(0), 1, "CONFIRMED", f"O{n}") for n in range(1001))
    )
    calls = make_rows(
        "shop_calls",
        *(
            (n, day(1), "invoice", f"O{n}", None, None, None, "7", "8")
            for n in range(1001)
        ),
    )
    tables = messy | {"sales_order": orders, "shop_calls": calls}
    folder = write_shop(
        tmp_path,
        **{name: rows for name, rows in tables.items() if name != "sales_line"},
    )
    lines = skewed.selectExpr(
        "id",
        "key AS sales_id",
        "1L AS product_id",
        "id AS quantity",
        "'O' AS order_num",
    )
    lines.write.parquet(f"{folder}/sales_line.parquet")
    assert (
        measure_max_task_share(
            invoice_orders(spark, folder).select("order_num", "amount")
        )
        < 0.1
    )


def test_running_totals_avoid_skew_on_hot_key(skewed, cluster_in_miniature):
    assert (
        measure_max_task_share(
            with_running_aggregates(skewed, ["key"], ["id"], total=sum_before("id"))
        )
        < 0.15
    )


def test_status_replay_avoids_skew_on_hot_order(
    spark, skewed, messy_folder, cluster_in_miniature
):
    calls = skewed.selectExpr(
        "id AS position",
        "'N' || key AS order_num",
        "elt(int(1 + id div 3 % 4), 'deliver', 'invoice', 'confirm', 'create') AS call_type",
        "1 AS customer_id",
        "'777' AS bank_account",
        "'123' AS customer_bank_account",
    )
    replayed = replay_status_transitions(Store.open(spark, messy_folder), calls)
    assert measure_max_task_share(replayed) < 0.1
    transitions = (
        replayed.filter("order_num = 'N0' AND moved")
        .select("position", "status_after")
        .collect()
    )
    assert sorted(transitions) == [
        (9, "CREATED"),
        (18, "CONFIRMED"),
        (27, "INVOICED"),
        (36, "DELIVERED"),
    ]


def test_duplicate_postings_do_not_cause_join_explosion(spark):
    duplicates = spark.range(1_000_000).selectExpr(
        "'P1' AS purch_num",
        "1L AS product_id",
        "2 + id % 2 AS quantity",
        "60 AS amount",
    )
    prices = avg_purchase_price(
        {"inventory_transaction": duplicates, "finance_transaction": duplicates}
    )
    assert prices.collect() == [(1, 25.0)]


def test_duplicate_invoice_lines_do_not_fan_out_order_lines(spark):
    duplicates = spark.range(ROWS).selectExpr(
        "id", "1L AS invoice_id", "1L AS product_id", "id AS amount"
    )
    amounts = (
        with_amount(duplicates.drop("amount"), {"invoice_line": duplicates})
        .groupBy("amount")
        .count()
    )
    assert amounts.collect() == [(ROWS - 1, ROWS)]


def test_frequent_pairs_count_large_baskets_without_enumerating_pairs(spark):
    """Enumerating the pairs in two baskets of 100,000 items would produce ten billion rows."""
    large_baskets = spark.range(200_000).selectExpr(
        "-1 - id % 2 AS basket", "id div 2 AS item"
    )
    small_baskets = spark.range(100_000).selectExpr("id div 2 AS basket", "id AS item")
    pairs = find_frequent_pairs(large_baskets.union(small_baskets), min_baskets=3)
    assert pairs.groupBy(F.expr("b - a"), "baskets").count().collect() == [
        (1, 3, 50_000)
    ]


def test_frequent_itemsets_count_large_basket_without_enumerating_pairs(spark):
    large_basket = spark.range(-1, 60_000).selectExpr("-1L AS basket", "id AS item")
    small_baskets = spark.range(30_000).selectExpr(
        "id AS basket", "explode(array(-1, 2 * id, 2 * id + 1)) AS item"
    )
    itemsets = find_frequent_itemsets(large_basket.union(small_baskets), min_baskets=2)
    assert dict(itemsets.groupBy(F.size("items")).count().collect()) == {
        2: 90_000,
        3: 30_000,
    }


@pytest.mark.parametrize("words", [1, joins.FILTER_WORDS])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = spark.range(2000).selectExpr("id", "nullif(id % 1000, 0) AS key")
    splits = split_by_bloom_filter(df, df.filter("id < 30"), ["key"])
    candidate_ids, unmatched_ids = (
        [row.id for row in split.collect()] for split in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(2000))
    assert min(row_id % 1000 for row_id in unmatched_ids) >= 30


def test_change_log_shuffles_only_hashes_of_unchanged_facts(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    old_df = spark.range(ROWS).selectExpr(
        "'O' || id AS order_num",
        "id AS product_id",
        "5 AS quantity",
        "NULL AS customer_id",
        "1 AS amount",
    )
    old_df = old_df.withColumn("created_date", F.lit(day(0)))
    updates = {
        "quantity": F.expr("IF(product_id = 1, NULL, 5)"),
        "customer_id": F.expr("IF(product_id = 1, 5, NULL)"),
    }
    new_df = (
        old_df.union(old_df.filter("product_id = 2"))
        .union(old_df.filter("product_id = 2"))
        .withColumns(updates)
    )
    before = Store.open(spark, tmp_path, create=True).commit(
        {"fact_sales": Replace(old_df.filter("product_id != 3"))}
    )
    after = before.commit({"fact_sales": Replace(new_df.filter("product_id != 4"))})

    assert (
        measure_shuffle_write(spark, lambda: log_changes(before, after))[0] < 2.1 * ROWS
    )
    logged = (
        Store.open(spark, tmp_path)["change_log"]
        .groupBy("product_id", "change_type", "changed_columns")
        .count()
    )
    assert sorted(logged.collect()) == [
        (1, "update", "customer_id,quantity", 2),
        (2, "update", "amount,created_date,customer_id,quantity", 4),
        (3, "insert", None, 1),
        (4, "delete", None, 1),
    ]


def test_change_log_reads_each_version_twice(spark, tmp_path):
    old_df = spark.range(ROWS).selectExpr(
        "id", "'Bank' AS name", "string(id) AS account_num", "1 AS debit", "0 AS credit"
    )
    before = Store.open(spark, tmp_path, create=True).commit(
        {"fact_bank_balance": Replace(old_df)}
    )
    after = before.commit(
        {
            "fact_bank_balance": Replace(
                old_df.withColumn("debit", F.expr("IF(id = 7, 2, 1)"))
            )
        }
    )
    assert measure_rows_read(spark, lambda: log_changes(before, after)) < 4.1 * ROWS
    logged = Store.open(spark, tmp_path)["change_log"].select(
        "account_num", "changed_columns", "image"
    )
    assert sorted(logged.collect()) == [("7", "debit", "new"), ("7", "debit", "old")]


def test_writing_lines_does_not_recompute_feed_to_order_join(store):
    valid_df = validate_feed(store, "sales", store["sales_feed"]).rows.filter(
        "error IS NULL"
    )
    aggregated_df = fold_sales(valid_df)
    changes = post_documents(store, Accepted(valid_df, aggregated_df))
    join_input_files = {
        *aggregated_df.inputFiles(),
        *changes["sales_order"].rows.inputFiles(),
    }
    for table in ("sales_line", "invoice_line"):
        assert (
            join_input_files.isdisjoint(changes[table].rows.inputFiles())
            and not changes[table].rows.isEmpty()
        )


def test_views_avoid_single_partition_and_forced_broadcast(
    spark, messy_folder, cluster_in_miniature, capsys
):
    for view in VIEWS.values():
        plan = capture_plan(view(Store.open(spark, messy_folder)), capsys)
        assert not re.search("Cartesian|Broadcast|SinglePartition|Python", plan)


@pytest.mark.parametrize(
    "view, shuffles",
    [("avg_purchase_price", 5), ("avg_sales_price", 7), ("product_sales", 8)],
)
def test_price_view_shuffle_counts(
    spark, messy_folder, cluster_in_miniature, capsys, view, shuffles
):
    assert (
        capture_plan(VIEWS[view](Store.open(spark, messy_folder)), capsys).count(
            ") Exchange"
        )
        == shuffles
    )


def test_stock_lookup_pushes_down_filter_and_prunes_columns(
    spark, messy_folder, capsys
):
    register_lookup(Store.open(spark, messy_folder), "find_product_on_hand")
    plan = capture_plan(spark.sql("SELECT * FROM find_product_on_hand(7)"), capsys)
    assert "EqualTo(product_id,7)" in plan
    assert "struct<quantity:bigint,product_id:bigint>" in plan
