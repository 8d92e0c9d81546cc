"""Bag-of-words document classifier for sentiment or intent."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer, VarianceThresholdSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, get, lit

from newsloom.runtime import materialize

# Number of feature hashing buckets, which bounds the model size.
N_BUCKETS = 2**18

# Every iteration is a Spark job, so small datasets train faster with few partitions.
_MIN_PARTITIONS = 4
_DOCS_PER_PARTITION = 10_000


def train_classifier(
    docs: DataFrame, label: str, reg_param: float = 0.03, iterations: int = 20
) -> PipelineModel:
    """Train a classifier to predict the `label` column from `tokens`, skipping rows with nulls.

    Only a few words are predictive, so regularization is mostly L1 to zero out the other weights.
    """
    examples = materialize(docs.select("tokens", col(label).alias("label")).dropna())
    n_docs = examples.count()
    if not n_docs:
        raise ValueError(f"no training document has a {label}")
    stages = [
        StringIndexer(inputCol="label", outputCol="label_no"),
        HashingTF(
            inputCol="tokens", outputCol="buckets", binary=True, numFeatures=N_BUCKETS
        ),
        # Drop zero-variance features, which get no weight but would slow down the optimizer.
        VarianceThresholdSelector(featuresCol="buckets", outputCol="features"),
        LogisticRegression(
            labelCol="label_no",
            family="multinomial",
            regParam=reg_param,
            elasticNetParam=0.9,
            maxIter=iterations,
        ),
    ]
    n_partitions = max(_MIN_PARTITIONS, n_docs // _DOCS_PER_PARTITION)
    return Pipeline(stages=stages).fit(examples.coalesce(n_partitions))


def classify(docs: DataFrame, model: PipelineModel) -> DataFrame:
    """Replace the `tokens` column with the predicted label and its confidence."""
    passthrough_cols = [name for name in docs.columns if name != "tokens"]
    labels = lit(model.stages[0].labels)
    scored = PipelineModel(model.stages[1:]).transform(docs)
    return scored.select(
        *passthrough_cols,
        get(labels, col("prediction").cast("int")).alias("predicted"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )
