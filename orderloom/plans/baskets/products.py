"""Connected components and PageRank on the product co-purchase graph.

Orders of all sizes are included. Generating every product pair is quadratic in order size, so
both jobs use exact algorithms that avoid pairwise expansion of large orders.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.config import Source
from orderloom.functions import measures
from orderloom.operators.graph import connected_components
from orderloom.operators.joins import find_hot_keys, flag_unknown_keys, salted_join
from orderloom.operators.lineage import IterationCheckpointer, materialize
from orderloom.sources.shop import Shop
from orderloom.workspace import Workspace

RANK_ITERATIONS = 20
DAMPING = 0.85
ITERATIONS_PER_PLAN = 5

# Orders with more products than this are never expanded into product-to-product edges.
MAX_SMALL_ORDER_SIZE = 128


def copurchase_product_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Find connected components of products, with an edge for pairs sharing at least two orders.

    `group_id` is the lowest product id in the component. Products with no edges are excluded.
    """
    order_products = _order_products(Workspace(spark, source).shop)
    components = connected_components(repeat_purchase_links(order_products))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    labelled_nodes = salted_join(groups, components, "component")
    return labelled_nodes.select(
        F.col("node").alias("product_id"), "group_id", "group_size"
    )


def repeat_purchase_links(order_products: DataFrame) -> DataFrame:
    """Return edges with the same connectivity as all product pairs sharing at least two orders.

    Two products in two orders form a 4-cycle in the bipartite order-product graph. Each cycle is
    found from its highest-degree node via two hops over lower-degree nodes (Chiba and Nishizeki,
    1985). A very large order is therefore only compared with other orders containing its products,
    and a best seller only with other products in its orders.
    """
    degrees = order_products.groupBy("product_id").agg(F.count("*").alias("sales"))
    order_products = materialize(
        salted_join(degrees.filter(F.col("sales") > 1), order_products, "product_id")
    )
    # On equal degree, an order outranks a product; between nodes of one type, the higher id wins.
    order_ranks_higher = F.col("size") >= F.col("sales")

    product_paths = _two_hop_paths(
        order_products, ~order_ranks_higher, ("sales", "product_id"), "order_id"
    )
    direct_edges = (
        product_paths.groupBy("start", "end").count().filter(F.col("count") > 1)
    )

    # Products shared by two orders form a clique; a star centred on the lowest id connects them.
    order_paths = _two_hop_paths(
        order_products, order_ranks_higher, ("size", "order_id"), "product_id"
    )
    order_pair = F.to_json(F.array("start", "end")).alias("order_pair")
    shared_products = materialize(order_paths.select(order_pair, "product_id"))
    centres = (
        shared_products.groupBy("order_pair")
        .agg(F.min("product_id").alias("centre"), F.count("*").alias("products"))
        .filter(F.col("products") > 1)
    )
    star_edges = salted_join(centres, shared_products, "order_pair").filter(
        F.col("centre") != F.col("product_id")
    )
    edges = direct_edges.select("start", "end").union(
        star_edges.select("centre", "product_id")
    )
    return edges.toDF("node", "neighbour")


def _two_hop_paths(
    edges: DataFrame, is_first_hop: Column, rank_columns: tuple[str, str], via: str
) -> DataFrame:
    """Return `start` - `via` - `end` paths where `end` < `start` by `rank_columns` (degree, id)."""
    starts = edges.filter(is_first_hop).select(
        via, F.struct(*rank_columns).alias("start")
    )
    ends = edges.select(via, F.struct(*rank_columns).alias("end"))
    paths = salted_join(starts, ends, via).filter(F.col("end") < F.col("start"))
    return paths.withColumns(
        {name: F.col(name)[rank_columns[1]] for name in ("start", "end")}
    )


def copurchase_product_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Compute product PageRank, weighting edges by the number of shared orders.

    Small orders are aggregated into weighted edges. Each large order is modelled as a hub node that
    sums its products' contributions. Each product receives that total minus its own contribution.
    """
    order_products, id_mapping = _encode_ids(
        _order_products(Workspace(spark, source).shop), "product_id"
    )
    edges = materialize(_small_order_links(order_products))
    pairs = edges.filter(F.col("product_id") != F.col("neighbour")).select(
        "product_id", "neighbour"
    )
    large_orders = order_products.filter(F.col("size") > MAX_SMALL_ORDER_SIZE)
    if large_orders.isEmpty():
        counts = _count_neighbours(pairs)
        scores = _page_rank(edges)
    else:
        large_orders, _ = _encode_ids(large_orders, "order_id")
        counts = _count_neighbours_with_large_orders(pairs, large_orders)
        scores = _page_rank(edges, large_orders)
    ranked = id_mapping.join(counts, "product_id").join(scores, "product_id")
    return ranked.select(F.col("text").alias("product_id"), "neighbours", "score")


def _encode_ids(rows: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Replace the ids in `column` with non-negative integer surrogate keys.

    Return the encoded rows and a mapping that holds each original id in `text`. The iterations
    join and group by these ids, which is much cheaper on integers than on strings.
    """
    rows = rows.withColumnRenamed(column, "text")
    ids = rows.select("text").distinct()
    id_mapping = materialize(ids.withColumn(column, F.monotonically_increasing_id()))
    return materialize(salted_join(id_mapping, rows, "text").drop("text")), id_mapping


def _small_order_links(order_products: DataFrame) -> DataFrame:
    """Build weighted edges from small orders, plus a self-loop for every product.

    The self-loop holds the product's `strength`, its weighted degree across orders of all sizes.
    Its negative weight cancels the product's own contribution returned by large-order hubs.
    """
    small_orders = order_products.filter(F.col("size") <= MAX_SMALL_ORDER_SIZE)
    baskets = small_orders.groupBy("order_id").agg(
        F.collect_list("product_id").alias("basket")
    )
    pair_edges = (
        baskets.select("basket", F.explode("basket").alias("product_id"))
        .select("product_id", F.explode("basket").alias("neighbour"))
        .filter(F.col("product_id") != F.col("neighbour"))
        .groupBy("product_id", "neighbour")
        .agg(F.count("*").alias("weight"))
    )
    self_loops = order_products.groupBy("product_id").agg(
        F.col("product_id").alias("neighbour"),
        (-F.count_if(F.col("size") > MAX_SMALL_ORDER_SIZE)).alias("weight"),
        F.sum(F.col("size") - 1).alias("strength"),
    )
    return pair_edges.unionByName(self_loops, allowMissingColumns=True)


def _page_rank(edges: DataFrame, large_orders: DataFrame | None = None) -> DataFrame:
    """Compute each product's PageRank `score`. Large orders become hub nodes with negative ids."""
    if large_orders is not None:
        hub_members = large_orders.select(-1 - F.col("order_id"), "product_id").toDF(
            "product_id", "member"
        )
        edges_to_hubs = hub_members.toDF("neighbour", "product_id").withColumn(
            "weight", F.lit(1)
        )
        edges = edges.unionByName(edges_to_hubs, allowMissingColumns=True)
        hot_hub_keys = find_hot_keys(hub_members, "product_id")
    hot_product_keys = find_hot_keys(edges, "product_id")

    checkpointer = IterationCheckpointer()
    ranks = edges.dropna(subset="strength").withColumn("score", F.lit(1.0))
    for iteration in range(1, RANK_ITERATIONS + 1):
        outgoing = ranks.select(
            "product_id", (F.col("score") / F.col("strength")).alias("sent")
        )
        contributions = salted_join(outgoing, edges, "product_id", hot=hot_product_keys)
        weighted = contributions.withColumn("received", F.col("sent") * F.col("weight"))
        incoming = _sum_contributions(weighted, F.col("neighbour"))
        if large_orders is not None:
            propagated = salted_join(
                incoming, hub_members, "product_id", "left", hot=hot_hub_keys
            )
            incoming = _sum_contributions(
                propagated, F.coalesce("member", "product_id")
            )
        ranks = incoming.withColumn("score", 1 - DAMPING + DAMPING * F.col("received"))
        if iteration % ITERATIONS_PER_PLAN == 0:
            ranks = checkpointer.advance(ranks)
    return ranks


def _sum_contributions(df: DataFrame, target_id: Column) -> DataFrame:
    return df.groupBy(target_id.alias("product_id")).agg(
        *measures.sum_columns("received", "strength")
    )


def _count_neighbours(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("product_id").agg(F.count("*").alias("neighbours"))


def _count_neighbours_with_large_orders(
    pairs: DataFrame, large_orders: DataFrame
) -> DataFrame:
    """Compute exact neighbour counts from small-order pairs and the products in large orders.

    `home` is a product's largest order. All other products in it are neighbours, so they are
    counted from the order size; only additional neighbours from other orders are enumerated.
    Products in the same set of large orders form an equivalence `class` and are processed together.
    """
    order_set_hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "order_id")) for seed in (0, 1)
    ]
    largest_order = F.max(F.struct("size", "order_id"))
    product_stats = materialize(
        large_orders.groupBy("product_id").agg(
            F.concat_ws(" ", *order_set_hashes).alias("class"),
            largest_order["order_id"].alias("home"),
            (largest_order["size"] - 1).alias("neighbours"),
        )
    )
    order_classes = (
        salted_join(product_stats, large_orders, "product_id")
        .groupBy("order_id", "class", "home")
        .count()
    )
    class_pairs = materialize(
        _class_pairs_outside_largest_order(materialize(order_classes))
    )
    extra_counts = materialize(
        class_pairs.groupBy("class").agg(F.sum("count").alias("neighbours"))
    )

    # Avoid double-counting pairs that appear in both a small and a large order.
    classes = product_stats.select("product_id", "class")
    order_members = large_orders.select("order_id", "product_id").toDF(
        "home", "neighbour"
    )
    candidates = materialize(salted_join(product_stats, pairs, "product_id"))
    candidates = materialize(
        salted_join(classes.toDF("neighbour", "other"), candidates, "neighbour")
    )
    duplicate_pairs = _filter_by_keys(candidates, order_members).unionByName(
        _filter_by_keys(
            candidates.filter(F.col("class") != F.col("other")),
            class_pairs.select("class", "other"),
        )
    )
    counts = (
        product_stats.select("product_id", "neighbours")
        .unionByName(salted_join(extra_counts, classes, "class").drop("class"))
        .unionByName(_count_neighbours(pairs))
        .unionByName(
            duplicate_pairs.select("product_id", F.lit(-1).alias("neighbours"))
        )
    )
    return counts.groupBy("product_id").agg(F.sum("neighbours").alias("neighbours"))


def _class_pairs_outside_largest_order(order_classes: DataFrame) -> DataFrame:
    """Pair each class with the `other` classes sharing a large order with it, but not its largest."""
    other_classes = order_classes.select(
        "order_id", F.col("class").alias("other"), "count"
    )
    secondary_orders = order_classes.filter(F.col("order_id") != F.col("home")).drop(
        "count"
    )
    pairs = materialize(
        salted_join(secondary_orders, other_classes, "order_id")
        .drop("order_id")
        .distinct()
    )
    return _filter_by_keys(
        pairs,
        other_classes.select(F.col("order_id").alias("home"), "other"),
        invert=True,
    )


def _filter_by_keys(
    rows: DataFrame, keys: DataFrame, invert: bool = False
) -> DataFrame:
    """Apply a skew-tolerant semi join (anti join if `invert`) against distinct composite `keys`."""
    join_key = F.concat_ws(" ", *keys.columns).alias("key")
    flagged = flag_unknown_keys(
        rows.select("*", join_key), keys.select(join_key), "key"
    )
    return flagged.filter(F.col("unknown_key") == invert).select(*rows.columns)


def _order_products(shop: Shop) -> DataFrame:
    """Return the distinct products of each multi-product order, with their count as `size`."""
    order_products = shop.by_order(
        shop.items.select("order_id", "product_id").dropna()
    ).distinct()
    order_sizes = order_products.groupBy("order_id").agg(F.count("*").alias("size"))
    return materialize(
        shop.join_items(order_sizes.filter(F.col("size") > 1), order_products)
    )
