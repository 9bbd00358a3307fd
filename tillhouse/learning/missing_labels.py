"""Predict the customer segments and product categories missing from master data.

A quarter of the labelled rows, selected by a hash of the id, is held out as a test set. Comparing
their predictions with their labels estimates the model's accuracy.
"""

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.storage.scratch import materialize

# Feature hashing keeps the model size fixed without dropping any words.
NUM_WORD_FEATURES = 2**16


def predict_segments(customers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Predict each customer's segment from order frequency, lines per order and quantities."""
    order_count = F.count_distinct("order_id")
    features = order_lines.groupBy("customer_id").agg(
        F.lit(1.0).alias("has_orders"),
        F.log(order_count).alias("log_orders"),
        F.log(F.count("*") / order_count).alias("log_lines_per_order"),
        F.log(F.avg("quantity")).alias("log_quantity"),
        F.log(F.max("quantity")).alias("log_greatest_quantity"),
        (F.count_if(F.col("quantity") == 1) / F.count("*")).alias("single_unit_share"),
    )
    feature_cols = features.columns[1:]
    examples = customers.select("customer_id", "customer_segment").join(
        features, "customer_id", "left"
    )
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LogisticRegression(family="multinomial", regParam=0.001, maxIter=30, tol=1e-4),
    ]
    examples = examples.fillna(0.0, feature_cols)
    return _predict(
        examples, "customer_id", "customer_segment", "predicted_segment", stages
    )


def predict_categories(products: DataFrame) -> DataFrame:
    """Predict each product's category using naive Bayes on the words in its name."""
    stages = [
        RegexTokenizer(
            inputCol="name", outputCol="words", pattern=r"[\p{L}\p{M}]+", gaps=False
        ),
        HashingTF(
            numFeatures=NUM_WORD_FEATURES,
            inputCol="words",
            outputCol="features",
            binary=True,
        ),
        # Most features never occur, so the default smoothing would outweigh the observed counts.
        NaiveBayes(smoothing=1000 / NUM_WORD_FEATURES),
    ]
    name = F.coalesce("product_name", F.lit(""))
    examples = products.select("product_id", "category", name.alias("name"))
    return _predict(examples, "product_id", "category", "predicted_category", stages)


def _predict(
    examples: DataFrame,
    id_col: str,
    label_col: str,
    output_col: str,
    stages: list[Estimator | Transformer],
) -> DataFrame:
    split = (
        F.when(F.coalesce(label_col, F.lit("")) == "", "unknown")
        .when(F.md5(id_col) < "4", "test")
        .otherwise("train")
    )
    examples = materialize(examples.withColumn("split_name", split), "examples")
    train = examples.filter(F.col("split_name") == "train")
    min_label, max_label = train.agg(F.min(label_col), F.max(label_col)).first()
    if min_label == max_label:
        predictions = examples.withColumn(output_col, F.lit(min_label).cast("string"))
    else:
        indexer = StringIndexer(inputCol=label_col, outputCol="label").fit(train)
        model = Pipeline(stages=stages).fit(indexer.transform(train))
        decoder = IndexToString(
            inputCol="prediction", outputCol=output_col, labels=indexer.labels
        )
        predictions = decoder.transform(model.transform(examples))
    return predictions.select(id_col, label_col, "split_name", output_col)
