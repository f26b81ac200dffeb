"""Feature encoding and training helpers shared by the models."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName
from tallyhouse.functions.numbers import clamp
from tallyhouse.runtime.parallel import run_concurrently
from tallyhouse.runtime.scratch import materialize

SEED = 17
NUM_FOLDS = 5
# Number of weights per class in a text model, regardless of data size.
NUM_HASH_FEATURES = 1 << 15

Scorer = Callable[[DataFrame], DataFrame]


def encode_terms(df: DataFrame, terms: Column) -> DataFrame:
    """Encode terms as the sparse binary vector ``features``. Feature hashing needs no vocabulary and drops no terms."""
    hashing_tf = HashingTF(
        inputCol="_terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(df.withColumn("_terms", terms)).drop("_terms")


def fit_ridge(examples: DataFrame) -> Scorer:
    """Fit a ridge regression of ``label`` on ``features`` and return a scoring function.

    Predictions are clamped to the label range, and are null if there are no training examples.
    """
    num_examples, min_label, max_label = examples.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return lambda df: df.withColumn("prediction", F.lit(min_label).cast("double"))
    # The L2 penalty is roughly one pseudo-example per weight, so it weakens as the training set grows.
    model = LinearRegression(
        regParam=1 / num_examples, standardization=False, maxIter=40, tol=1e-4
    ).fit(examples)
    return lambda df: model.transform(df).withColumn(
        "prediction", clamp("prediction", min_label, max_label)
    )


def assign_fold(group_key: ColumnOrName) -> Column:
    """Hash the group key into one of ``NUM_FOLDS`` folds, so all rows of a group share a fold."""
    return F.pmod(F.xxhash64(group_key), F.lit(NUM_FOLDS)).cast("int")


def cross_fit(
    df: DataFrame, group_key: str, fit: Callable[[DataFrame], Scorer]
) -> DataFrame:
    """Add an out-of-fold ``prediction`` to each row, with no ``label`` leakage from the row's group.

    Groups are hashed into folds, and each fold is scored by a model fitted on the labelled rows of all the
    other folds.
    """
    with_folds = materialize(df.withColumn("fold", assign_fold(group_key)))

    def score_fold(fold: int) -> DataFrame:
        is_holdout = F.col("fold") == fold
        return fit(with_folds.filter(~is_holdout & F.col("label").isNotNull()))(
            with_folds.filter(is_holdout)
        )

    scored_folds = run_concurrently(
        df.sparkSession, *(partial(score_fold, fold) for fold in range(NUM_FOLDS))
    )
    return reduce(DataFrame.unionByName, scored_folds)


def estimate_probability(
    examples: DataFrame,
    df: DataFrame,
    feature_columns: Sequence[str],
    label_column: str,
) -> DataFrame:
    """Fit a logistic regression on ``examples`` and add the ``probability`` of the boolean label to ``df``.

    If the examples don't contain both classes, every row gets their Laplace-smoothed positive rate.
    """
    num_examples, num_positives = examples.agg(
        F.count(label_column), F.count_if(label_column)
    ).first()
    if num_positives in (0, num_examples):
        return df.withColumn(
            "probability", F.lit((num_positives + 1) / (num_examples + 2))
        )
    assemble = VectorAssembler(
        inputCols=list(feature_columns), outputCol="features"
    ).transform
    estimator = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-5)
    model = estimator.fit(
        assemble(examples).withColumn("label", F.col(label_column).cast("double"))
    )
    return model.transform(assemble(df)).select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )
