"""Tests that evaluate the models on held-out data."""

import math
import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_over
from tests.metrics import measure_shuffle_write
from tests.shops import day, make_rows, write_shop
from tillhouse import Store
from tillhouse.models import queries, recommendations
from tillhouse.models.demand import forecast_demand
from tillhouse.models.recommendations import (
    DAMPING_LINKS,
    DOUBTFUL_LINKS,
    NEIGHBOURS,
    recommend,
)
from tillhouse.models.repeat_purchase import predict_repeat_probabilities
from tillhouse.reports.duckdb_sql import RFM_METRICS, PRODUCT_LINES

ORDER_DAYS = "SELECT *, created_date::DATE - max(created_date::DATE) OVER () + 89 AS day FROM sales_order"


@pytest.fixture(params=["sample", "messy"])
def folder(request, samples, messy_folder):
    return str(samples / "sf0.01") if request.param == "sample" else messy_folder


def run_duckdb_query(folder, sql):
    with duckdb_over(folder) as connection:
        return connection.sql(sql).fetchall()


def compute_roc_auc(scores, labels):
    positive = np.array(scores)[labels]
    negative = np.array(scores)[~labels]
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def test_forecast_reports_actual_demand_and_baseline(spark, folder):
    sql = f"""
        WITH origin AS (SELECT date_trunc('week', max(created_date))::DATE - 56 AS monday FROM sales_order),
        sold AS (
            SELECT category_name, monday, quantity, floor((created_date::DATE - monday) / 7) AS week
            FROM ({PRODUCT_LINES}), origin WHERE quantity > 0)
        SELECT category_name, monday + 7 * ahead::INT, sum(IF(week = ahead, quantity, 0)),
               sum(IF(week BETWEEN -8 AND -1, quantity, 0)) / 8
        FROM sold, range(8) weeks(ahead) GROUP BY ALL HAVING min(week) < 0"""
    rows = queries.forecast_weekly_demand(spark, folder).collect()
    assert_same_rows([row[:4] for row in rows], run_duckdb_query(folder, sql))
    assert all(0 <= row.forecast < math.inf for row in rows)


def test_forecast_beats_baseline_without_data_leakage(spark, samples):
    store = Store.open(spark, samples / "sf0.1")
    rows = forecast_demand(store).collect()
    baseline_error = sum(abs(row.baseline - row.actual) for row in rows)
    assert sum(abs(row.forecast - row.actual) for row in rows) < 0.85 * baseline_error

    train_orders_df = store["sales_order"].filter(
        f"created_date < '{min(row.week_start for row in rows)}'"
    )
    train_lines_df = store["sales_line"].join(
        train_orders_df.selectExpr("id AS sales_id"), "sales_id"
    )
    train_only_rows = forecast_demand({**store, "sales_line": train_lines_df}).collect()
    assert {row[:2]: row.forecast for row in train_only_rows} == pytest.approx(
        {row[:2]: row.forecast for row in rows}
    )


@pytest.mark.parametrize("weeks, step", [(12, 300), (18, 300), (18, -150), (60, 100)])
def test_forecast_follows_linear_trend_across_history_lengths(
    spark, tmp_path, weeks, step
):
    folder = write_shop(
        tmp_path,
        product=make_rows("product", (1, "Hay", "I1", 5, "Food", "Dog")),
        sales_order=make_rows(
            "sales_order",
            *((n, day(7 * n), 1, "CREATED", f"O{n}") for n in range(weeks + 1)),
        ),
        sales_line=make_rows(
            "sales_line", *((n, n, 1, 4000 + step * n, f"O{n}") for n in range(weeks))
        ),
    )
    rows = queries.forecast_weekly_demand(spark, folder).collect()
    errors = [
        sum(abs(row[column] - row.actual) for row in rows)
        for column in ("forecast", "baseline")
    ]
    assert errors[0] < (0.5 if weeks > 12 else 0.9) * errors[1]


def test_forecast_is_robust_to_outlier_order_date(spark, samples):
    store = Store.open(spark, samples / "sf0.01")
    first_id = store["sales_line"].selectExpr("min(sales_id)").first()[0]
    corrupted_date = F.expr(
        f"IF(id = {first_id}, TIMESTAMP_NTZ '1970-01-01', created_date)"
    )
    corrupted = {
        **store,
        "sales_order": store["sales_order"].withColumn("created_date", corrupted_date),
    }
    expected, actual = (
        {row[:2]: row.forecast for row in forecast_demand(tables).collect()}
        for tables in (store, corrupted)
    )
    assert actual == pytest.approx(expected, rel=0.05)


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, folder
):
    purchased = defaultdict(set)
    held_out = defaultdict(set)
    recommended = defaultdict(list)
    sql = f"""SELECT customer_id, product_id, day
              FROM sales_line JOIN ({ORDER_DAYS}) o ON o.id = sales_id WHERE quantity > 0"""
    for customer, product, order_day in run_duckdb_query(folder, sql):
        (purchased if order_day < 0 else held_out)[customer].add(product)
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    for row in sorted(queries.recommend_products(spark, folder).collect()):
        recommended[row.customer_id].append(row)

    assert set(recommended) <= set(purchased)
    hits = baseline_hits = 0
    for customer, products in purchased.items():
        candidates = [product for product in popular if product not in products]
        rows = recommended[customer]
        assert [row.place for row in rows] == list(range(1, len(candidates[:10]) + 1))
        assert len({row.product_id for row in rows} & set(candidates)) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        hits += sum(row.product_id in held_out[customer] for row in rows)
        baseline_hits += len(held_out[customer].intersection(candidates[:10]))
    assert len(purchased) < 500 or hits > 1.5 * baseline_hits


@pytest.mark.parametrize("shop", ["long histories", "always third"])
def test_recommendations_match_brute_force_scoring(spark, tmp_path, shop):
    rng = random.Random(3)
    histories = [rng.sample(range(150), size) for size in [1, 2, 5, 12, 40, 90] * 4]
    if shop == "always third":
        # Product 99 scores highest for the first customer, but is neither popular nor in any purchase's top two rules.
        competing_pairs = [
            [n, 10 * n + offset] for n in range(1, 5) for offset in (0, 1)
        ]
        histories = [
            [1, 2, 3, 4],
            *competing_pairs * 4,
            *[[n, 99] for n in range(1, 5)] * 3,
        ]
        histories += [[product] for product in range(100, 110)] * 14
    orders = make_rows(
        "sales_order",
        *((n, day(1), n, "CREATED", f"O{n}") for n in range(len(histories))),
    )
    purchases = [
        (customer, product)
        for customer, history in enumerate(histories)
        for product in history
    ]
    lines = make_rows(
        "sales_line", *((n, *purchase, 1) for n, purchase in enumerate(purchases))
    )

    cooccurrences = defaultdict(Counter)
    buyer_counts = Counter(product for _, product in purchases)
    for history in histories:
        for (i, a), (j, b) in permutations(enumerate(history), 2):
            cooccurrences[a][b] += (
                1
                if abs(i - j) <= NEIGHBOURS
                else 2 / 2 ** math.ceil(math.log2(abs(i - j)))
            )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    store = Store.open(
        spark, write_shop(tmp_path, sales_order=orders, sales_line=lines)
    )
    rows = sorted(recommend(store, places=1, held_out_days=0).collect())
    for history, row in zip(histories, rows, strict=True):
        scores = Counter(
            {
                product: buyer_counts[product] / len(purchases)
                for product in popular[: len(history) + 1]
            }
        )
        for a in history:
            total = cooccurrences[a].total() + DAMPING_LINKS
            scores.update(
                {
                    b: count / total / (1 + (DOUBTFUL_LINKS / count) ** 2)
                    for b, count in cooccurrences[a].items()
                }
            )
        best_score = max(
            score for product, score in scores.items() if product not in history
        )
        assert row.product_id not in history
        assert [row.score, scores[row.product_id]] == pytest.approx(
            [best_score, best_score], abs=1e-7
        )


def make_shop_with_histories(spark, folder, histories):
    orders = make_rows(
        "sales_order",
        *((n, day(1), n, "CREATED", f"O{n}") for n in range(len(histories))),
    )
    purchases = [
        (customer, product)
        for customer, history in enumerate(histories)
        for product in history
    ]
    lines = make_rows(
        "sales_line", *((n, *purchase, 1) for n, purchase in enumerate(purchases))
    )
    return Store.open(spark, write_shop(folder, sales_order=orders, sales_line=lines))


def test_long_history_does_not_shuffle_all_product_pairs(spark, tmp_path):
    store = make_shop_with_histories(
        spark, tmp_path, [range(1500), *([n, 1500 + n % 20] for n in range(100))]
    )
    shuffled_rows, _ = measure_shuffle_write(
        spark, lambda: recommend(store, held_out_days=0).collect()
    )
    assert shuffled_rows < 50 * 1700


@pytest.mark.parametrize("shop", ["mixed", "only distant links"])
def test_skew_handling_preserves_recommendation_scores(
    spark, tmp_path, monkeypatch, shop
):
    for name, value in {
        "LONG_HISTORY": 16,
        "REACH": NEIGHBOURS,
        "BUYERS_PER_SHARE": 10,
    }.items():
        monkeypatch.setattr(recommendations, name, value)
    rng = random.Random(4)
    histories = [
        [0, *rng.sample(range(1, 400), size)] for size in [1, 2, 5, 12, 40, 250] * 4
    ]
    if shop == "only distant links":
        histories = [list(range(300)), *[list(range(303))] * 6]

    cooccurrences = defaultdict(Counter)
    buyer_counts = Counter(product for history in histories for product in history)
    for history in histories:
        for (i, a), (j, b) in permutations(enumerate(history), 2):
            cooccurrences[a][b] += (
                1
                if abs(i - j) <= NEIGHBOURS
                else 2 / 2 ** math.ceil(math.log2(abs(i - j)))
            )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    expected = []
    for customer, history in enumerate(histories):
        scores = Counter(
            {
                b: math.ceil(buyer_counts[b] / buyer_counts.total() / 1e-9)
                for b in popular[: len(history) + 10]
            }
        )
        for a in history:
            total = cooccurrences[a].total() + DAMPING_LINKS
            for b, count in cooccurrences[a].items():
                scores[b] += math.ceil(
                    count / total / (1 + (DOUBTFUL_LINKS / count) ** 2) / 1e-9
                )
        top_k = sorted(
            (-scores[product], product) for product in scores.keys() - history
        )[:10]
        expected += [
            (customer, rank, product, -score * 1e-9)
            for rank, (score, product) in enumerate(top_k, 1)
        ]
    assert (
        sorted(
            recommend(
                make_shop_with_histories(spark, tmp_path, histories), held_out_days=0
            ).collect()
        )
        == expected
    )


def test_customer_segments_form_compact_clusters(spark, folder):
    rows = queries.customer_segments(spark, folder).collect()
    expected_rfm = run_duckdb_query(
        folder,
        f"SELECT customer_id, recency_days, order_count, spend FROM ({RFM_METRICS})",
    )
    assert_same_rows([row[:4] for row in rows], expected_rfm)

    features = np.log(
        [(1 + row.recency_days, row.order_count, 1 + max(row.spend, 0)) for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    distances = np.array(
        [
            ((features - features[segments == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == segments).mean() >= 0.97
    assert distances[segments, range(len(rows))].sum() <= 0.4 * (features**2).sum()


@pytest.mark.parametrize("days", [[], [5, 5], [5, 5, 9]])
def test_segment_count_is_limited_by_distinct_feature_vectors(spark, tmp_path, days):
    orders = make_rows(
        "sales_order",
        *((n, day(offset), n, "CREATED", f"O{n}") for n, offset in enumerate(days)),
    )
    rows = queries.customer_segments(
        spark, write_shop(tmp_path, sales_order=orders, invoice_line=[])
    ).collect()
    assert len(rows) == len(days)
    assert len({row.segment for row in rows}) == len(set(days))


def test_repeat_purchase_model_beats_recency_baseline_and_is_calibrated(spark, folder):
    rows = queries.repeat_purchase_model(spark, folder).collect()
    sql = f"""SELECT customer_id, count(*) FILTER (day < 0) AS earlier, -max(day) FILTER (day < 0), max(day) >= 0
              FROM ({ORDER_DAYS}) GROUP BY 1 HAVING earlier > 0"""
    assert_same_rows([row[:4] for row in rows], run_duckdb_query(folder, sql))
    probabilities = [row.probability for row in rows]
    labels = np.array([row.reordered for row in rows])
    assert all(0 <= probability <= 1 for probability in probabilities)
    if len(rows) >= 500:
        assert compute_roc_auc(probabilities, labels) > compute_roc_auc(
            [-row.recency_days for row in rows], labels
        )
        assert np.mean(probabilities) == pytest.approx(labels.mean(), abs=0.07)


def test_repeat_purchase_model_ignores_held_out_orders(spark, samples):
    orders_df = Store.open(spark, samples / "sf0.01")["sales_order"]
    latest = orders_df.selectExpr("max(created_date)").first()[0]
    filtered_df = orders_df.filter(
        f"created_date = '{latest}' OR datediff('{latest.date()}', created_date) >= 90"
    )
    expected, actual = (
        dict(
            predict_repeat_probabilities({"sales_order": df})
            .select("customer_id", "probability")
            .collect()
        )
        for df in (orders_df, filtered_df)
    )
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize("days", [[0, 100], [0, 50, 100, 200], [0, 95, 96, 200]])
def test_repeat_purchase_model_stays_near_prior_with_few_samples(spark, days):
    orders_df = spark.createDataFrame(
        [(1, day(n)) for n in days], "customer_id long, created_date timestamp_ntz"
    )
    (row,) = predict_repeat_probabilities({"sales_order": orders_df}).collect()
    assert 0.3 < row.probability < 0.95


def test_anomaly_detection_flags_exactly_the_injected_data_entry_errors(
    spark, tmp_path
):
    rng = random.Random(5)
    prices = {1: 200, 2: 9000, 3: 40_000}
    products = [1] * 60 + [2] * 60 + [3] * 2
    purchases = {
        n: [product, rng.randint(8, 14), int(prices[product] * rng.uniform(0.4, 0.6))]
        for n, product in enumerate(products)
    }
    # Inject synthetic errors: extra zeros, a dropped digit, a reversed sign and a zero; one is on a rare product.
    purchases[5][1] *= 100
    purchases[20][2] *= 10
    purchases[70][2] //= 10
    purchases[90][2] *= -1
    purchases[100][1] = 0
    purchases[121][2] *= 10
    folder = write_shop(
        tmp_path,
        product=make_rows(
            "product",
            *((n, "Hay", f"I{n}", price, "Food", "Dog") for n, price in prices.items()),
        ),
        inventory_transaction=make_rows(
            "inventory_transaction",
            *(
                (n, units, product, day(n), "RECEIPT", None, f"P{n}")
                for n, (product, units, _) in purchases.items()
            ),
        ),
        finance_transaction=make_rows(
            "finance_transaction",
            *(
                (
                    n,
                    "own",
                    "vendor",
                    units * cost,
                    day(n),
                    "ISSUED",
                    None,
                    f"P{n}",
                    product,
                )
                for n, (product, units, cost) in purchases.items()
            ),
        ),
    )
    assert sorted(
        queries.flag_unusual_postings(spark, folder)
        .select("id", "measure", "reason")
        .collect()
    ) == [
        (5, "quantity", "too_high"),
        (20, "unit_price", "too_high"),
        (70, "unit_price", "too_low"),
        (90, "unit_price", "reversed_sign"),
        (100, "amount", "zero"),
        (100, "quantity", "zero"),
        (121, "unit_price", "too_high"),
    ]
