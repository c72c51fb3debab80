"""Train and compare three classifiers on the feature table."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.ml import Predictor, classification
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, when

from varietal.operators.concurrency import run_concurrently
from varietal.operators.confusion import confusion_matrix
from varietal.operators.linear_svm import fit_linear_svm
from varietal.plans.dishes.dataset import LABELS, SPLITS, is_training
from varietal.plans.dishes.features import DISH_COLUMNS
from varietal.sources.tables import create_local_table

# Tells MLlib that there are two classes even if the training set contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "vals": list(LABELS)}}
_DISHES_PER_TASK = 100_000


class Classifier(ABC):
    """Base class for a classifier and its hyperparameters."""

    name: ClassVar[str]

    @abstractmethod
    def setting(self) -> str:
        """Return a label for this model's hyperparameters, such as 'C=0.1'."""

    @abstractmethod
    def predict(self, features: DataFrame) -> DataFrame:
        """Fit on the training split of the feature table and add ``predicted_code`` to all rows."""


class ProbabilityClassifier(Classifier):
    """An MLlib model that estimates allergen probability, or 0.5 if the training set is empty."""

    @abstractmethod
    def estimator(self, train_count: int) -> Predictor:
        """Return the estimator for a training set of ``train_count`` rows."""

    def predict(self, features: DataFrame) -> DataFrame:
        dishes = features.select(
            *DISH_COLUMNS,
            array_to_vector(col("features")).alias("features"),
            col("label_code").alias("label", metadata=_BINARY_LABEL_METADATA),
        )
        train_df = dishes.filter(is_training())
        probability = lit(0.5)
        if train_count := train_df.count():
            # MLlib samples by row position, so partitioning and order must depend only on the data.
            num_partitions = 1 + train_count // _DISHES_PER_TASK
            train_df = train_df.repartition(
                num_partitions, "filename"
            ).sortWithinPartitions("filename")
            dishes = self.estimator(train_count).fit(train_df).transform(dishes)
            probability = vector_to_array(col("probability"))[0]
        predicted_code = (col("allergen_probability") < 0.5).cast("int")
        scored = dishes.select(*DISH_COLUMNS, probability.alias("allergen_probability"))
        return scored.withColumn("predicted_code", predicted_code)


@dataclass(frozen=True)
class LinearSvm(Classifier):
    """Linear SVM minimizing ``0.5 * ||w||^2 + c * sum(squared hinge loss)``."""

    name = "linear_svm"
    c: float = 0.1

    def setting(self) -> str:
        return f"C={self.c:g}"

    def predict(self, features: DataFrame) -> DataFrame:
        model = fit_linear_svm(
            features.filter(is_training()), "features", "label_code", self.c
        )
        scored = features.select(
            *DISH_COLUMNS, model.score(col("features")).alias("score")
        )
        return scored.withColumn("predicted_code", (col("score") > 0).cast("int"))


@dataclass(frozen=True)
class LogisticRegression(ProbabilityClassifier):
    """Logistic regression minimizing ``0.5 * ||w||^2 + c * sum(logistic loss)``."""

    name = "logistic_regression"
    c: float = 0.1

    def setting(self) -> str:
        return f"C={self.c:g}"

    def estimator(self, train_count: int) -> Predictor:
        reg_param = 1 / (self.c * train_count)
        return classification.LogisticRegression(
            regParam=reg_param, standardization=False
        )


@dataclass(frozen=True)
class RandomForest(ProbabilityClassifier):
    """Random forest of shallow trees that considers sqrt(feature count) features per split."""

    name = "random_forest"
    trees: int = 25
    depth: int = 3
    seed: int = 42

    def setting(self) -> str:
        return f"trees={self.trees}"

    def estimator(self, train_count: int) -> Predictor:
        return classification.RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.depth,
            seed=self.seed,
            featureSubsetStrategy="sqrt",
        )


STANDARD_MODELS = (LinearSvm(), RandomForest(), LogisticRegression())
GRID_SEARCH_MODELS = (
    *map(LinearSvm, (0.1, 1, 10, 20)),
    *map(LogisticRegression, (0.1, 1, 10)),
    *map(RandomForest, (15, 25)),
)


def compare_models(
    features: DataFrame, models: Sequence[Classifier] = STANDARD_MODELS
) -> DataFrame:
    """Compute the confusion matrix and accuracy per split for models of different types."""
    group_cols = ["model_name", "split_name"]
    label_cols = ["label_code", "predicted_code"]
    predictions = _fit_and_predict_all(features, models).selectExpr(
        *group_cols, *label_cols, "1 AS weight"
    )
    placeholders = create_local_table(
        features.sparkSession,
        [(model.name, split, 0, 0, 0) for model in models for split in SPLITS],
        "model_name string, split_name string, label_code int, predicted_code int, weight int",
    )
    padded_predictions = predictions.unionByName(placeholders)
    return confusion_matrix(
        padded_predictions, group_cols, *label_cols, len(LABELS), col("weight")
    )


def search_hyperparameters(
    features: DataFrame, models: Sequence[Classifier] = GRID_SEARCH_MODELS
) -> DataFrame:
    """Compute train and test row counts and accuracy for each model and hyperparameter setting."""
    group_cols = ["model_name", "setting"]
    is_correct = (col("predicted_code") == col("label_code")).cast("double")
    correct_by_split = {
        split.lower(): when(col("split_name") == split, is_correct) for split in SPLITS
    }
    metrics = (
        _fit_and_predict_all(features, models)
        .groupBy(*group_cols)
        .agg(
            *[
                count(correct).alias(f"{split}_count")
                for split, correct in correct_by_split.items()
            ],
            *[
                avg(correct).alias(f"{split}_accuracy")
                for split, correct in correct_by_split.items()
            ],
        )
    )
    grid_rows = [(model.name, model.setting()) for model in models]
    grid_df = create_local_table(
        features.sparkSession, grid_rows, "model_name string, setting string"
    )
    return grid_df.join(metrics, group_cols, "left").fillna(
        {f"{split}_count": 0 for split in correct_by_split}
    )


def _fit_and_predict_all(
    features: DataFrame, models: Sequence[Classifier]
) -> DataFrame:
    """Fit the models concurrently on the same features and union their predictions."""

    def fit_and_predict(model: Classifier) -> DataFrame:
        model_columns = {"model_name": lit(model.name), "setting": lit(model.setting())}
        return (
            model.predict(features)
            .select(*DISH_COLUMNS, "predicted_code")
            .withColumns(model_columns)
        )

    predictions = run_concurrently(features.sparkSession, fit_and_predict, models)
    return reduce(DataFrame.unionByName, predictions)
