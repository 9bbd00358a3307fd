"""Product recommendations based on clusters of customers with similar purchases.

Scoring every product for every customer doesn't scale with a growing catalogue. Instead, k-means
assigns customers to a fixed number of clusters, the catalogue is ranked once per cluster, and each
customer gets their cluster's top-ranked products that they haven't already bought.
"""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.operators.running import sum_preceding, with_running_aggregates
from tillhouse.storage.scratch import materialize

NUM_CUSTOMER_CLUSTERS = 16

# Purchases are hashed into this many features to keep the model size fixed.
NUM_PURCHASE_FEATURES = 2**15

# Each cluster is smoothed with a prior of this many average customers to stabilize small clusters.
PRIOR_CUSTOMERS = 10

# Rankings are joined in blocks of this many ranks to reduce skew from heavy buyers.
RANKS_PER_BLOCK = 32

PURCHASES_PER_TASK = 1_000_000

SEED = 1


def recommend(order_lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Recommend ``top_n`` unpurchased products per customer in ``order_lines``, or all if fewer.

    ``score`` is the estimated share of the customer's cluster that buys the product.
    """
    purchases = materialize(
        order_lines.select("customer_id", "product_id").distinct(), "bought"
    )
    buyer_counts = materialize(
        purchases.groupBy("product_id").agg(F.count("*").alias("buyers")), "buyers"
    )
    assignments = materialize(taste_groups(purchases), "taste-groups")

    blocks = (
        _rank_products_by_cluster(purchases, buyer_counts, assignments)
        .groupBy("group", F.floor(F.col("place") / RANKS_PER_BLOCK).alias("block"))
        .agg(F.collect_list(F.struct("place", "product_id", "score")).alias("products"))
    )
    # Reading up to this rank leaves enough candidates after excluding the customer's purchases.
    max_rank = F.col("owned") + top_n - 1
    block_ids = F.sequence(F.lit(0), F.floor(max_rank / RANKS_PER_BLOCK))
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    return (
        join_lookup(
            assignments.withColumn("block", F.explode(block_ids)),
            blocks,
            ["group", "block"],
            "inner",
        )
        .select("customer_id", "owned", F.inline("products"))
        .filter(F.col("place") <= max_rank)
        .join(purchases, ["customer_id", "product_id"], "left_anti")
        .select("customer_id", rank.alias("product_rank"), "product_id", "score")
        .filter(F.col("product_rank") <= top_n)
    )


def taste_groups(purchases: DataFrame) -> DataFrame:
    """Cluster customers on distinct purchases; return their ``owned`` count and cluster ``group``."""
    purchase_count = purchases.count()
    customers = materialize(
        purchases.groupBy("customer_id").agg(
            F.count("*").alias("owned"),
            F.collect_set(_hashed_feature_index()).alias("telling"),
        )
        # K-means samples initial centroids by row position, so a fixed layout makes it reproducible.
        .repartition(
            purchase_count // PURCHASES_PER_TASK + 1, "customer_id"
        ).sortWithinPartitions("customer_id"),
        "tastes",
    )
    if not purchase_count:
        return customers.select("customer_id", "owned", F.lit(0).alias("group"))

    hashing_tf = HashingTF(
        numFeatures=NUM_PURCHASE_FEATURES, inputCol="telling", outputCol="counts"
    )
    hashed = hashing_tf.transform(customers)
    buyer_counts = (
        hashed.select(Summarizer.numNonZeros(F.col("counts"))).first()[0].toArray()
    )
    inverse_freq_weights = Vectors.dense((buyer_counts + PRIOR_CUSTOMERS) ** -0.25)
    stages = [
        ElementwiseProduct(
            scalingVec=inverse_freq_weights, inputCol="counts", outputCol="features"
        ),
        KMeans(
            k=NUM_CUSTOMER_CLUSTERS, distanceMeasure="cosine", maxIter=10, seed=SEED
        ),
    ]
    clustered = Pipeline(stages=stages).fit(hashed).transform(hashed)
    return clustered.select("customer_id", "owned", F.col("prediction").alias("group"))


def _hashed_feature_index() -> Column:
    """Hash product ids into buckets before aggregation to bound the row size for heavy buyers."""
    return F.pmod(F.xxhash64("product_id"), F.lit(8 * NUM_PURCHASE_FEATURES))


def _rank_products_by_cluster(
    purchases: DataFrame, buyer_counts: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Compute each product's ``score`` and zero-based rank (``place``) within each cluster."""
    cluster_sizes = dict(assignments.groupBy("group").count().collect())
    cluster_size = F.lit(
        [cluster_sizes.get(cluster, 0) for cluster in range(NUM_CUSTOMER_CLUSTERS)]
    )[F.col("group")]
    prior = F.col("buyers") * (PRIOR_CUSTOMERS / max(sum(cluster_sizes.values()), 1))
    score = (F.zeroifnull("count") + prior) / (cluster_size + PRIOR_CUSTOMERS)
    cluster_buyer_counts = (
        join_lookup(purchases, assignments, ["customer_id"], "inner")
        .groupBy("group", "product_id")
        .count()
    )
    scores = (
        buyer_counts.withColumn(
            "group", F.explode(F.sequence(F.lit(0), F.lit(NUM_CUSTOMER_CLUSTERS - 1)))
        )
        .join(cluster_buyer_counts, ["group", "product_id"], "left")
        .select("group", "product_id", score.alias("score"))
    )
    sort_order = [F.desc("score"), "product_id"]
    return with_running_aggregates(
        scores, ["group"], sort_order, place=sum_preceding(F.lit(1))
    )
