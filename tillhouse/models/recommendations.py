"""Top-k product recommendations from association rules, with a popularity fallback.

Two products are linked when a customer bought both, and closer purchases get a higher link weight. The confidence of
rule A -> B is B's share of A's total link weight. Low-support rules are damped rather than discarded. The strongest
rules and the popular products generate a shortlist per customer, whose scores set a pruning threshold. Every product
that could reach the threshold is then scored with all rules, so the result matches exhaustively scoring all products
for all customers.

Product pairs are kept as one adjacency list per product rather than as rows. Each list stays in its block; purchases
are shuffled to that block, which emits only the rules relevant to their customer. A purchase history longer than all of
a product's other links combined is probed on demand instead of expanded into the list, which avoids quadratic cost for
customers who buy much of the catalogue.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.models.holdout import HELD_OUT_DAYS, with_holdout_day
from tillhouse.models.sparse import Group, iter_groups, lookup_values, to_arrow_table
from tillhouse.operators.joins import skew_join, union_all
from tillhouse.operators.ordered import (
    POSITION,
    number_rows,
    with_running_aggregates,
    sum_before,
)
from tillhouse.plans.lines import order_lines
from tillhouse.schemas import Tables
from tillhouse.workspace import pin, checkpoint_bucketed, short_lived_shuffles

NEIGHBOURS = 8
SHORTLIST_PER_PLACE = 2
# Link count at which a rule's confidence is halved, to down-weight chance co-occurrences.
DOUBTFUL_LINKS = 2
# Smoothing term added to each product's link total, to down-weight rules from rarely bought products.
DAMPING_LINKS = 50
# Weights are fixed-point multiples of this unit, so sums and rankings do not depend on summation order.
WEIGHT_UNIT = 1e-9

# The next four settings only affect how work is distributed, never the result.
ENTRIES_PER_BLOCK = 4_000_000
# Products with more buyers than this are salted across several blocks.
BUYERS_PER_SHARE = 50_000
# Longer histories may be probed, and their customers' candidate scores are aggregated in several partitions.
LONG_HISTORY = 512
# Search radius around a purchase in a probed history, exceeded only if more distant links could affect the result.
REACH = 8 * NEIGHBOURS

# Item indices start at 1, in product ID order. Lines with a null product use this sentinel and have no rules.
_NO_PRODUCT = 0
# Sentinel weight for an item the customer has already bought.
_OWNED = -1
_NOTHING = np.empty(0, np.int32)

_INTS = pa.list_(pa.int32())
# The adjacency list (`items`, `counts`) of an `item`; or, if `item` is null, a history to probe at positions `nths`.
_LINKS = pa.schema(
    dict(
        block=pa.int32(),
        item=pa.int32(),
        items=_INTS,
        counts=pa.list_(pa.float64()),
        nths=_INTS,
    )
)
# One purchase's partial scores for `items`. `rest` is an upper bound on its contribution to any other candidate.
_OFFERS = pa.schema(
    dict(
        customer_id=pa.int64(),
        part=pa.int32(),
        items=_INTS,
        weights=_INTS,
        rest=pa.int64(),
    )
)
_BOUNDS = pa.schema(
    dict(
        customer_id=pa.int64(),
        item=_INTS,
        weight=pa.list_(pa.int64()),
        most=pa.list_(pa.int64()),
    )
)

_CandidateScores = Iterable[tuple[np.ndarray, np.ndarray, int]]


def recommend(
    tables: Tables, places: int = 10, held_out_days: int = HELD_OUT_DAYS
) -> DataFrame:
    """Return each customer's top `places` products among those bought only by other customers.

    A product's `score` sums the confidences of the rules from the customer's purchases to that product. The most
    popular products also score their share of all purchases, so they act as a fallback when rules are sparse. Pass
    `held_out_days=0` to train on all orders.
    """
    with short_lived_shuffles(tables["sales_line"].sparkSession):
        products, all_purchases = _index_items(
            _get_first_purchases(tables, held_out_days)
        )
        num_blocks = _choose_block_count(all_purchases, places)
        block_expr = f"int(pmod(item + pmod(xxhash64(customer_id), shares), {num_blocks})) AS block"
        purchases = all_purchases.where(
            f"customer_id IS NOT NULL AND item != {_NO_PRODUCT}"
        ).selectExpr("*", block_expr)
        links = _build_item_links(all_purchases, purchases)
        owned_and_popular = pin(_get_owned_and_popular_items(all_purchases, places))

        def find_candidates(
            queries: DataFrame,
            score_fn: Callable[[_AssociationRules, Group], _CandidateScores],
            base_scores: DataFrame,
        ) -> DataFrame:
            cogrouped = (
                queries.drop("nth", "length", "shares")
                .groupBy("block")
                .cogroup(links.groupBy("block"))
            )
            partial_scores = cogrouped.applyInArrow(
                lambda block_queries, block_links: _score_block_candidates(
                    block_queries, block_links, score_fn
                ),
                from_arrow_schema(_OFFERS),
            )
            return _select_top_candidates(
                union_all([partial_scores, base_scores]), places, num_blocks
            )

        unthresholded = owned_and_popular.withColumn("bar", F.lit(0))
        shortlist = find_candidates(
            purchases,
            partial(_AssociationRules.best, count=SHORTLIST_PER_PLACE * places),
            unthresholded,
        )
        thresholds = pin(
            shortlist.groupBy("customer_id").agg(F.min("weight").alias("bar"))
        )

        # A customer's allowances sum to less than the threshold, so reaching it takes popularity or a stronger rule.
        with_allowance = skew_join(purchases, thresholds, ["customer_id"]).selectExpr(
            "*", "3 * bar div (4 * length) AS allowance"
        )
        candidates = find_candidates(
            with_allowance.drop("bar"),
            _AssociationRules.above_allowance,
            skew_join(owned_and_popular, thresholds, ["customer_id"]),
        )
        candidate_lists = pin(
            candidates.groupBy("customer_id").agg(
                F.collect_list("item").alias("wanted")
            )
        )

        scored = find_candidates(
            skew_join(purchases, candidate_lists, ["customer_id"]),
            _AssociationRules.to_wanted,
            unthresholded,
        )
        rank = F.row_number().over(
            Window.partitionBy("customer_id").orderBy(F.desc("weight"), "item")
        )
        top_items = pin(
            scored.select("customer_id", "item", "weight", rank.alias("place")).where(
                f"place <= {places}"
            )
        )
    return skew_join(top_items, products, ["item"]).selectExpr(
        "customer_id", "place", "product_id", f"weight * {WEIGHT_UNIT}D AS score"
    )


def _get_first_purchases(tables: Tables, held_out_days: int) -> DataFrame:
    """Return each customer's distinct products before the holdout period, with a 0-based chronological index `nth`."""
    first_purchases = (
        with_holdout_day(order_lines(tables), tables, held_out_days)
        .where("quantity > 0 AND day < 0")
        .groupBy("customer_id", "product_id")
        .agg(
            F.expr("min(created_date) AS first_date"),
            F.expr("min(line_id) AS first_line"),
            F.expr("1 AS one"),
        )
    )
    numbered = with_running_aggregates(
        first_purchases,
        ["customer_id"],
        ["first_date", "first_line"],
        nth=sum_before("one"),
    )
    return pin(numbered.select("customer_id", "product_id", "nth"))


def _index_items(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the product-to-`item` index mapping, and the indexed purchases with their partitioning metadata."""
    history_lengths = purchases.groupBy("customer_id").agg(F.count("*").alias("length"))
    purchases = skew_join(purchases, history_lengths, ["customer_id"], "left")
    product_stats = purchases.groupBy("product_id").agg(
        F.expr(f"ceil(count(*) / {BUYERS_PER_SHARE}) AS shares"),
        F.expr(f"sum(least(length, {LONG_HISTORY})) AS links"),
    )
    item_expr = f"int(nvl2(product_id, {POSITION}, {_NO_PRODUCT})) AS item"
    products = number_rows(product_stats, ["product_id"]).selectExpr("*", item_expr)
    purchases = skew_join(purchases, products, ["product_id"], "left").selectExpr(
        "customer_id",
        f"nvl(item, {_NO_PRODUCT}) AS item",
        "nth",
        "length",
        "shares",
        f"ceil(length / {LONG_HISTORY}) AS parts",
        "length > links AND shares = 1 AS probed",
    )
    return products.select("item", "product_id"), pin(purchases, compression="zstd")


def _choose_block_count(purchases: DataFrame, places: int) -> int:
    """Choose enough blocks to keep all cores busy and fit each block's links and scores in memory."""
    entry_count_expr = (
        f"sum(IF(probed, {2 * REACH}, length) + {3 * SHORTLIST_PER_PLACE * places})"
    )
    min_blocks = ceil(
        (purchases.selectExpr(entry_count_expr).first()[0] or 0) / ENTRIES_PER_BLOCK
    )
    return max(min_blocks, 3 * purchases.sparkSession.sparkContext.defaultParallelism)


def _get_owned_and_popular_items(purchases: DataFrame, places: int) -> DataFrame:
    """Return partial scores for each customer's owned items and the most popular (`places` plus one per purchase)."""
    buyer_counts = purchases.groupBy("item").agg(F.count("*").alias("buyers"))
    share = F.col("buyers") / purchases.agg(F.count("*")).scalar()
    ranking = number_rows(
        buyer_counts.withColumn("weight", F.ceil(share / WEIGHT_UNIT)),
        [F.desc("buyers"), "item"],
    )
    owned = purchases.where("customer_id IS NOT NULL")
    positions_expr = f"explode(sequence(IF(nth = 0, 1, nth + {places + 1}), nth + {places + 1})) AS {POSITION}"
    popular = skew_join(
        owned.selectExpr("customer_id", "parts", positions_expr), ranking, [POSITION]
    )
    return (
        union_all([popular, owned.withColumn("weight", F.lit(_OWNED))])
        .groupBy("customer_id", F.expr("int(item % parts) AS part"))
        .agg(F.expr("collect_list(struct(item, int(weight) AS weight)) AS entries"))
        .selectExpr(
            "customer_id",
            "part",
            "entries.item AS items",
            "entries.weight AS weights",
            "0L AS rest",
        )
    )


def _build_item_links(all_purchases: DataFrame, purchases: DataFrame) -> DataFrame:
    """Build the adjacency lists and probed histories each block needs, checkpointed and bucketed by block."""
    ordered_items = F.expr("sort_array(collect_list(struct(nth, item))).item AS items")
    histories = pin(
        all_purchases.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(ordered_items)
    )

    def build_block_links(subset: DataFrame) -> DataFrame:
        block_histories = skew_join(
            subset.select("customer_id", "block").distinct(), histories, ["customer_id"]
        )
        block_histories = block_histories.selectExpr(
            "block AS target", "customer_id AS owner", "items AS history"
        ).groupBy("target")
        block_purchases = subset.select(
            "block", "item", "customer_id", "nth", "probed"
        ).groupBy("block")
        return block_purchases.cogroup(block_histories).applyInArrow(
            _build_adjacency_lists, from_arrow_schema(_LINKS)
        )

    salted_purchases = purchases.where("shares > 1")
    merged_links = (
        build_block_links(salted_purchases)
        .selectExpr("item", "inline(arrays_zip(items, counts))")
        .groupBy("item", "items")
        .agg(F.sum("counts").alias("counts"))
        .groupBy("item")
        .agg(F.expr("sort_array(collect_list(struct(items, counts))) AS entries"))
        .selectExpr("item", "entries.items AS items", "entries.counts AS counts")
    )
    replicated_links = skew_join(
        salted_purchases.select("item", "block").distinct(), merged_links, ["item"]
    )
    return checkpoint_bucketed(
        union_all([build_block_links(purchases.where("shares = 1")), replicated_links]),
        "block",
    )


def _select_top_candidates(
    partial_scores: DataFrame, places: int, num_blocks: int
) -> DataFrame:
    """Keep the items that could rank in a customer's top `places`, with the score's lower bound as `weight`."""
    by_block = partial_scores.withColumn(
        "block", F.pmod(F.xxhash64("customer_id", "part"), F.lit(num_blocks))
    ).groupBy("block")
    bounds = by_block.applyInArrow(
        lambda table: _compute_score_bounds(table, places), from_arrow_schema(_BOUNDS)
    )
    window = Window.partitionBy("customer_id").orderBy(F.desc("weight"), "item")
    kth_weight = F.nth_value("weight", places).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    candidates = bounds.selectExpr(
        "customer_id", "inline(arrays_zip(item, weight, most))"
    )
    return candidates.withColumn("last", kth_weight).where("most >= nvl(last, 0)")


def _compute_link_weights(distances: np.ndarray) -> np.ndarray:
    """Weight links by distance: 1 within `NEIGHBOURS` purchases and less beyond, halving as the distance doubles.

    Weights are powers of two, so sums are exact in any order. Self-links have weight 0.
    """
    _, exponents = np.frexp((distances - 1) // NEIGHBOURS)
    return np.where(
        distances <= NEIGHBOURS, distances > 0, np.ldexp(2 / NEIGHBOURS, -exponents)
    )


def _build_adjacency_lists(purchases: pa.Table, histories: pa.Table) -> pa.Table:
    """Build one block's rows for `_build_item_links` from its purchases and their customers' histories."""
    history_by_customer = dict(
        zip(histories["owner"].to_numpy().tolist(), histories["history"].to_numpy())
    )
    link_weights = _compute_link_weights(
        np.arange(max(map(len, history_by_customer.values())))
    )
    block, rows = purchases["block"][0].as_py(), []
    for (item,), buyers in iter_groups(
        purchases.filter(~purchases["probed"].to_numpy()), "item"
    ):
        buyer_histories = [
            history_by_customer[customer] for customer in buyers["customer_id"].tolist()
        ]
        sizes = np.fromiter(map(len, buyer_histories), np.int64)
        distances = np.abs(
            np.arange(sizes.sum())
            - np.repeat(sizes.cumsum() - sizes + buyers["nth"], sizes)
        )
        items, inverse = np.unique(np.concatenate(buyer_histories), return_inverse=True)
        rows.append(
            (
                block,
                item,
                items,
                np.bincount(inverse, link_weights[distances]),
                _NOTHING,
            )
        )
    for (customer,), probed in iter_groups(
        purchases.filter(purchases["probed"]), "customer_id"
    ):
        rows.append(
            (block, None, history_by_customer[customer], _NOTHING, probed["nth"])
        )
    return to_arrow_table(rows, _LINKS)


class _PurchaseHistory:
    """A customer's items in chronological order, indexed for link weight lookups."""

    def __init__(self, items: np.ndarray):
        self.items = items
        self._nths = np.argsort(items)
        self._sorted = np.sort(items)
        self._within = _compute_link_weights(np.arange(len(items))).cumsum()

    def links(self, nth: int, items: np.ndarray) -> np.ndarray:
        return _compute_link_weights(
            np.abs(lookup_values(self._sorted, self._nths, items, default=nth) - nth)
        )

    def total(self, nth: int) -> float:
        return self._within[nth] + self._within[-1 - nth]


class _AssociationRules:
    """All rules for one antecedent item. Each public method returns one partial score tuple per purchase."""

    def __init__(
        self,
        items: np.ndarray,
        counts: np.ndarray,
        probed: Sequence[tuple[_PurchaseHistory, int]],
    ):
        self._items = items
        self._counts = counts
        self._probed = probed
        self._total = counts.sum() + sum(history.total(nth) for history, nth in probed)

    def best(self, purchases: Group, count: int) -> _CandidateScores:
        """Return the approximate top `count` rules, treating all others as having zero weight."""
        items, weights = self._ranked(REACH)
        return [(items[:count], weights[:count], 0)] * len(purchases["customer_id"])

    def above_allowance(self, purchases: Group) -> _CandidateScores:
        """Return every rule whose weight exceeds the purchase's `allowance`."""
        # Exclude the customer's own history from the bound: it only links to items they already own.
        tail_bounds = self._weights((len(self._probed) - purchases["probed"]) / REACH)
        items, weights = self._ranked(
            REACH if (tail_bounds <= purchases["allowance"]).all() else None
        )
        ends = np.searchsorted(-weights, -purchases["allowance"])
        residual_bounds = np.maximum(
            np.append(weights, 0)[ends], np.minimum(tail_bounds, purchases["allowance"])
        )
        items, weights = items[: ends.max()].copy(), weights[: ends.max()].copy()
        return [
            (items[:end], weights[:end], bound)
            for end, bound in zip(ends.tolist(), residual_bounds.tolist())
        ]

    def to_wanted(self, purchases: Group) -> _CandidateScores:
        """Return the rule weights for the candidate items in each purchase's `wanted` list."""
        weights = self._weights_to(np.concatenate(purchases["wanted"]))
        ends = accumulate(map(len, purchases["wanted"]))
        return [
            (items, weights[end - len(items) : end], 0)
            for items, end in zip(purchases["wanted"], ends)
        ]

    def _ranked(self, radius: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Rank the adjacency list's items, and those within `radius` in the probed histories, by descending weight."""
        neighbours = [
            (
                history.items[max(nth - radius, 0) : nth + radius + 1]
                if radius
                else history.items
            )
            for history, nth in self._probed
        ]
        items = (
            np.unique(np.concatenate([self._items, *neighbours]))
            if neighbours
            else self._items
        )
        weights = self._weights_to(items)
        order = np.argsort(-weights)
        return items[order], weights[order]

    def _weights_to(self, items: np.ndarray) -> np.ndarray:
        adjacency_counts = lookup_values(self._items, self._counts, items, default=0)
        counts = sum(
            (history.links(nth, items) for history, nth in self._probed),
            adjacency_counts,
        )
        return self._weights(counts) * (items != _NO_PRODUCT)

    def _weights(self, counts: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):
            confidences = (
                counts
                / (self._total + DAMPING_LINKS)
                / (1 + (DOUBTFUL_LINKS / counts) ** 2)
            )
        return np.ceil(confidences / WEIGHT_UNIT).astype(np.int32)


def _score_block_candidates(
    purchases: pa.Table,
    links: pa.Table,
    score_fn: Callable[[_AssociationRules, Group], _CandidateScores],
) -> pa.Table:
    """Compute one block's partial scores by applying `score_fn` to each item's rules and purchases."""
    adjacency_lists = links.filter(links["item"].is_valid())
    histories = links.filter(links["item"].is_null())
    links_by_item = dict(
        zip(
            adjacency_lists["item"].to_pylist(),
            zip(
                adjacency_lists["items"].to_numpy(),
                adjacency_lists["counts"].to_numpy(),
            ),
        )
    )
    probes_by_item = defaultdict(list)
    for history, positions in zip(
        map(_PurchaseHistory, histories["items"].to_numpy()),
        histories["nths"].to_pylist(),
    ):
        for nth in positions:
            probes_by_item[history.items[nth]].append((history, nth))

    rows, scores_to_partition = [], defaultdict(list)
    for (item,), group in iter_groups(purchases, "item"):
        partial_scores = score_fn(
            _AssociationRules(
                *links_by_item.get(item, (_NOTHING, _NOTHING)), probes_by_item[item]
            ),
            group,
        )
        for customer, parts, scores in zip(
            group["customer_id"].tolist(), group["parts"].tolist(), partial_scores
        ):
            if parts == 1:
                rows.append((customer, 0, *scores))
            else:
                scores_to_partition[customer, parts].append(scores)
    for (customer, parts), partial_scores in scores_to_partition.items():
        rows += [
            (customer, *scores)
            for scores in _partition_scores_by_item(partial_scores, parts)
        ]
    return to_arrow_table(rows, _OFFERS)


def _partition_scores_by_item(
    partial_scores: _CandidateScores, parts: int
) -> Iterable[tuple[int, np.ndarray, np.ndarray, int]]:
    """Partition a customer's scores by item. Each part gets weights net of residual bounds, and the bounds' total."""
    items, weights, residual_bounds = zip(*partial_scores)
    net_weights = np.concatenate(list(map(np.subtract, weights, residual_bounds)))
    items = np.concatenate(items)
    total_residual = sum(residual_bounds)
    ends = np.bincount(items % parts, minlength=parts).cumsum()
    for part, indices in enumerate(
        np.split(np.argsort(items % parts, kind="stable"), ends[:-1])
    ):
        yield part, items[indices], net_weights[indices], 0
        yield part, _NOTHING, _NOTHING, total_residual


def _compute_score_bounds(partial_scores: pa.Table, places: int) -> pa.Table:
    """Compute lower and upper item score bounds per customer and part, pruning items that cannot qualify."""
    rows = []
    for (customer, _), group in iter_groups(partial_scores, "customer_id", "part"):
        items, inverse = np.unique(np.concatenate(group["items"]), return_inverse=True)
        weights = np.concatenate(group["weights"])
        residual_bounds = np.repeat(group["rest"], list(map(len, group["items"])))
        lower = np.bincount(inverse, weights)
        upper = np.bincount(inverse, weights - residual_bounds) + group["rest"].sum()
        owned_indices = inverse[weights == _OWNED]
        lower[owned_indices] = upper[owned_indices] = _OWNED
        kth_weight = (
            np.partition(lower, -places)[-places] if len(items) >= places else 0
        )
        keep_mask = upper >= max(kth_weight, np.fmax.reduce(group["bar"], initial=1))
        rows.append((customer, items[keep_mask], lower[keep_mask], upper[keep_mask]))
    return to_arrow_table(rows, _BOUNDS)
