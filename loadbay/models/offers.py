"""Product recommendations from association rules between products that co-occur on invoices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from loadbay.analytics.customers import get_customer_sales
from loadbay.analytics.products import get_basket_items
from loadbay.models.holdout import (
    HELD_OUT_DAYS,
    EvaluationResult,
    report_evaluation,
    with_age,
)
from loadbay.operators.itemsets import pairs_with_supports
from loadbay.operators.joins import join_lookup
from loadbay.operators.ordering import top_n_per_group, number_rows
from loadbay.operators.rows import filter_non_empty
from loadbay.operators.snapshots import materialize
from loadbay.runtime import (
    Location,
    session_settings,
    get_shuffle_partitions,
    get_small_task_settings,
)

_CONFIDENCE_PRIOR = 5
_POPULARITY_DAMPING = 0.25
_VOTE_SCALE = 1_000_000
_RANKS_PER_BLOCK = 10_000
# Each invoice line yields about ten pairs and votes, which a task must aggregate in memory or spill.
_LINES_PER_TASK = 100_000


def recommend_products(
    purchases: DataFrame,
    n_offers: int = 10,
    report_dir: Location | None = None,
    min_support: int = 3,
    min_confidence: float = 0.05,
) -> EvaluationResult:
    """Recommend ``n_offers`` not yet purchased products to each customer with purchase history.

    Each purchased product votes for the consequents of its rules, and best sellers fill any
    remaining slots. The last 90 days are held out: customers who bought a new product in that period
    are evaluated, and count as a hit if it was offered. A best-seller baseline is evaluated the same way.

    A rule must be supported by at least ``min_support`` invoices and reach ``min_confidence``.
    This also bounds the number of rules per product to its mean basket size divided by ``min_confidence``.
    """
    spark = purchases.sparkSession
    with session_settings(
        spark, get_small_task_settings(spark, purchases.count() // _LINES_PER_TASK)
    ):
        return _build_and_evaluate_offers(
            purchases, n_offers, report_dir, min_support, min_confidence
        )


def _build_and_evaluate_offers(
    purchases: DataFrame,
    n_offers: int,
    report_dir: Location | None,
    min_support: int,
    min_confidence: float,
) -> EvaluationResult:
    sales = with_age(filter_non_empty(get_customer_sales(purchases), "stock_code"))
    in_history = col("age") >= HELD_OUT_DAYS
    # Range partitioning lets votes be summed before the shuffle while still splitting large customers.
    customer_products = materialize(
        sales.groupBy("customer_id", "stock_code")
        .agg(bool_or(in_history).alias("owned"))
        .repartitionByRange(
            get_shuffle_partitions(sales.sparkSession), "customer_id", "stock_code"
        )
        .sortWithinPartitions("customer_id")
    )
    owned_products = customer_products.where("owned")

    rules = mine_association_rules(sales.where(in_history), min_support, min_confidence)
    votes = join_lookup(owned_products, rules, ["stock_code"]).select(
        "customer_id", inline("rules")
    )
    best_sellers = materialize(_best_seller_candidates(owned_products, n_offers))
    offers = materialize(
        _select_top_offers(n_offers, customer_products, best_sellers, votes)
    )
    baseline = _select_top_offers(
        n_offers, customer_products, best_sellers.withColumn("vote", lit(0))
    )
    return report_evaluation(
        offers.select("customer_id", "offer_rank", "stock_code"),
        "product_offers",
        report_dir,
        **_compute_hit_rates(
            customer_products, hit_rate=offers, best_seller_hit_rate=baseline
        ),
    )


def mine_association_rules(
    sales: DataFrame, min_support: int, min_confidence: float
) -> DataFrame:
    """Return the ``rules`` for each ``stock_code``: its co-purchased products, each with a ``vote``.

    A vote is the rule's confidence, damped by the popularity of the consequent. Votes are
    integers, so their sums do not depend on row order.
    """
    pairs = pairs_with_supports(get_basket_items(sales), min_support)

    def build_rule(antecedent: str, consequent: str) -> Column:
        confidence = col("n_baskets") / (col(f"n_{antecedent}") + _CONFIDENCE_PRIOR)
        vote = confidence / F.pow(f"n_{consequent}", _POPULARITY_DAMPING) * _VOTE_SCALE
        return struct(
            col(f"item_{antecedent}").alias("given"),
            col(f"item_{consequent}").alias("stock_code"),
            confidence.alias("confidence"),
            ceil(vote).alias("vote"),
        )

    return (
        pairs.select(inline(array(build_rule("a", "b"), build_rule("b", "a"))))
        .where(col("confidence") >= min_confidence)
        .groupBy("given")
        .agg(collect_list(struct("stock_code", "vote")).alias("rules"))
        .withColumnRenamed("given", "stock_code")
    )


def _best_seller_candidates(owned_products: DataFrame, n_offers: int) -> DataFrame:
    """Return the top k + ``n_offers`` products by buyer count for each customer who owns k products.

    This guarantees ``n_offers`` candidates that are new to the customer, provided that many exist.
    """
    buyer_counts = owned_products.groupBy("stock_code").count()
    ranked = number_rows(
        buyer_counts, [desc("count"), col("stock_code")], "seller_rank"
    ).drop("count")
    rank_limits = owned_products.groupBy("customer_id").agg(
        (count("*") + n_offers).alias("depth")
    )
    # Generate ranks in blocks so that a long purchase history does not produce a huge array.
    block_starts = sequence(lit(1), col("depth"), lit(_RANKS_PER_BLOCK))
    ranks = sequence("start", least(col("start") + (_RANKS_PER_BLOCK - 1), "depth"))
    candidate_ranks = rank_limits.withColumn("start", explode(block_starts)).select(
        "customer_id", explode(ranks).alias("seller_rank")
    )
    return join_lookup(candidate_ranks, ranked, ["seller_rank"])


def _select_top_offers(
    n_offers: int, customer_products: DataFrame, *candidate_dfs: DataFrame
) -> DataFrame:
    """Rank the top candidates that each customer does not own. ``is_hit`` marks those bought in the holdout period."""
    combined = customer_products
    for candidate_df in candidate_dfs:
        combined = combined.unionByName(candidate_df, allowMissingColumns=True)
    scored = (
        combined.groupBy("customer_id", "stock_code")
        .agg(
            F.sum("vote").alias("vote"),
            F.min("seller_rank").alias("seller_rank"),
            F.max("owned").alias("owned"),
        )
        .where("owned IS NOT TRUE AND (vote IS NOT NULL OR seller_rank IS NOT NULL)")
    )
    order = [desc_nulls_last("vote"), asc_nulls_last("seller_rank"), "stock_code"]
    return top_n_per_group(
        scored, ["customer_id"], order, n_offers, "offer_rank"
    ).select(
        "customer_id",
        "offer_rank",
        "stock_code",
        col("owned").isNotNull().alias("is_hit"),
    )


def _compute_hit_rates(
    customer_products: DataFrame, **offers_by_metric: DataFrame
) -> dict[str, float | None]:
    combined = customer_products.select("customer_id", "owned")
    for name, offers in offers_by_metric.items():
        hits = offers.where("is_hit").select("customer_id", lit(1).alias(name))
        combined = combined.unionByName(hits, allowMissingColumns=True)
    customers = combined.groupBy("customer_id").agg(
        (F.max("owned") & ~F.min("owned")).alias("is_evaluated"),
        *(coalesce(F.max(name), lit(0)).alias(name) for name in offers_by_metric),
    )
    rates = customers.where("is_evaluated").agg(
        count("*").alias("n_evaluated"),
        *(avg(name).alias(name) for name in offers_by_metric),
    )
    return rates.first().asDict()
