"""Training and inference for sentiment classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    OneVsRest,
    OneVsRestModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import ElementwiseProduct, HashingTF, IndexToString, NGram
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, col

from starsift.functions.arrays import argmax, vector_values
from starsift.functions.draws import SEED
from starsift.functions.labels import CLASSES, class_number
from starsift.operators.compact import restore_original_order
from starsift.operators.features import FeatureSet
from starsift.operators.sampling import class_sizes, sample, with_copy_counts

PENALTY = 0.1
MAX_ITERATIONS = 100
MAX_DEPTH = 5
FOREST_TREES = 50
BOOSTED_TREES = 10
# MLlib's tree estimators store four bytes per bucket, or 20 kB per training row, and trees this shallow do not
# improve with more rows. By default they therefore train on a sample of this size, but still predict every row.
MAX_TREE_EXAMPLES = 250_000


def logistic_regression(reg_param: float = PENALTY) -> Estimator:
    """Create the production estimator: L2-regularized multinomial logistic regression on standardized features."""
    return LogisticRegression(
        family="multinomial", regParam=reg_param, maxIter=MAX_ITERATIONS
    )


def naive_bayes() -> Estimator:
    """Create a multinomial naive Bayes estimator, the fastest option since it trains in a single pass."""
    return NaiveBayes(modelType="multinomial", smoothing=1.0)


def decision_tree() -> Estimator:
    """Create a shallow decision tree that considers all hash buckets and splits by Gini impurity."""
    return DecisionTreeClassifier(maxDepth=MAX_DEPTH, seed=SEED)


def random_forest() -> Estimator:
    """Create a random forest that averages the class probabilities of shallow trees fitted on bootstrap samples."""
    return RandomForestClassifier(numTrees=FOREST_TREES, maxDepth=MAX_DEPTH, seed=SEED)


def linear_svm() -> Estimator:
    """Create a one-vs-rest linear support vector classifier."""
    return OneVsRest(
        classifier=LinearSVC(regParam=PENALTY, maxIter=MAX_ITERATIONS),
        parallelism=len(CLASSES),
    )


def boosted_trees() -> Estimator:
    """Create a one-vs-rest gradient-boosted tree classifier."""
    gbt = GBTClassifier(maxIter=BOOSTED_TREES, maxDepth=MAX_DEPTH, seed=SEED)
    return OneVsRest(classifier=gbt, parallelism=len(CLASSES))


@dataclass(frozen=True)
class SentimentModel:
    """An MLlib pipeline from lemmas to a class name: hashing, IDF weighting, classification and label decoding."""

    pipeline: PipelineModel

    @property
    def classifier(self) -> Transformer:
        return self.pipeline.stages[-2]

    @property
    def classes(self) -> list[str]:
        """The class names, ordered by label index."""
        return list(self.pipeline.stages[-1].getLabels())

    @property
    def idf(self) -> np.ndarray:
        """The IDF weight of every hashed feature."""
        idf_stages = (
            stage
            for stage in self.pipeline.stages
            if isinstance(stage, ElementwiseProduct)
        )
        return np.concatenate([stage.getScalingVec().toArray() for stage in idf_stages])

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` class and, if the classifier provides one, its ``probability``.

        ``df`` must contain either ``lemmas`` or their hashed term counts.
        """
        *feature_stages, classifier, label_decoder = self.pipeline.stages
        if "lemmas" not in df.columns:
            feature_stages = [
                stage
                for stage in feature_stages
                if not isinstance(stage, (NGram, HashingTF))
            ]
        scored = label_decoder.transform(
            _classify(classifier, PipelineModel(feature_stages).transform(df))
        )
        return scored.select(
            *df.columns,
            *[name for name in ("predicted", "probability") if name in scored.columns],
        )


def _classify(classifier: Transformer, df: DataFrame) -> DataFrame:
    """Add the predicted class index as ``prediction``, and its ``probability`` if available."""
    if isinstance(classifier, OneVsRestModel):
        return _predict_by_max_margin(classifier, df)
    return classifier.transform(df).withColumn(
        "probability", array_max(vector_values(col("probability")))
    )


def _predict_by_max_margin(ovr_model: OneVsRestModel, df: DataFrame) -> DataFrame:
    """Add ``prediction`` in the JVM, avoiding the per-row Python UDF in ``OneVsRestModel.transform``."""
    margins = []
    for index, binary_model in enumerate(ovr_model.models):
        disabled_cols = {
            name: ""
            for name in ("predictionCol", "probabilityCol")
            if binary_model.hasParam(name)
        }
        output_cols = {"rawPredictionCol": f"_margin_{index}", **disabled_cols}
        df = binary_model.transform(
            df,
            {binary_model.getParam(name): value for name, value in output_cols.items()},
        )
        margins.append(vector_values(col(f"_margin_{index}"))[1])
    return df.withColumn("prediction", argmax(array(*margins)).cast("double"))


class TrainingSet:
    """Weighted training examples and their fitted feature pipeline, reusable across estimators.

    ``counts_df`` contains ``sentiment``, the input columns of ``features``, and row weights in ``weight_col``.
    It is read several times, so it should be materialized. Rows with weight 0 are ignored.
    IDF weights are fitted on the same rows unless a pre-fitted ``feature_model`` is provided.
    """

    def __init__(
        self,
        counts_df: DataFrame,
        features: FeatureSet,
        weight_col: str,
        feature_model: PipelineModel | None = None,
    ) -> None:
        train_df = counts_df.where(col(weight_col) > 0)
        class_counts = dict(train_df.groupBy("sentiment").count().collect())
        if not class_counts:
            raise ValueError("There are no rated reviews to train on")
        self.rows = sum(class_counts.values())
        self.seen = [name for name in CLASSES if name in class_counts]
        # MLlib's classifiers need two classes, even if the second has no rows.
        self._classes = sorted(CLASSES, key=lambda name: name not in class_counts)[
            : max(len(class_counts), 2)
        ]
        self.features = features
        self._weighting = feature_model or features.fit(train_df, weight_col)

        # Declaring the classes in the label metadata saves each estimator a pass to infer them.
        metadata = {"ml_attr": {"type": "nominal", "vals": self._classes}}
        label = (
            class_number(col("sentiment"), self._classes)
            .cast("double")
            .alias("label", metadata=metadata)
        )
        self._labelled = train_df.select("*", label, col(weight_col).alias("weight"))
        self.examples = self.vectorize(self._labelled)

    @classmethod
    def balanced(cls, rated_df: DataFrame, features: FeatureSet) -> TrainingSet:
        """Build a training set from all of ``rated_df``, oversampling minority classes to the majority class size."""
        return cls(
            with_copy_counts(rated_df, class_sizes(rated_df)), features, "copies"
        )

    def vectorize(self, counts_df: DataFrame) -> DataFrame:
        """Add the feature vector using this training set's IDF weights."""
        return self._weighting.transform(counts_df)

    def fit(
        self, base_estimator: Estimator, max_examples: int | None = None
    ) -> SentimentModel:
        """Fit one of this module's estimators, or any MLlib classifier that supports row weights.

        Training uses the existing partitioning. If ``max_examples`` is set, larger inputs are deterministically
        sampled to about that many rows. The original row order is restored because tree sampling depends on it.
        """
        examples = self.examples
        if max_examples:
            examples = self.vectorize(
                restore_original_order(sample(self._labelled, max_examples / self.rows))
            )
        estimator = (
            base_estimator.copy()
            .setFeaturesCol(self.features.vector)
            .setWeightCol("weight")
        )
        classifier = estimator.fit(
            examples.select(self.features.vector, "label", "weight")
        )
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted", labels=self._classes
        )
        stages = [
            *self.features.hashing(),
            *self._weighting.stages,
            classifier,
            label_decoder,
        ]
        return SentimentModel(PipelineModel(stages))
