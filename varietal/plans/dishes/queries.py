"""Entry points for the dish queries, which read from a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from varietal.plans.dishes import dataset, features, models
from varietal.sources.tables import read_table, repartition_if_needed


def labelled_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test dishes with their allergen label and ``has_photo`` flag."""
    return dataset.with_has_photo(
        _load_labelled_dishes(spark, data_dir), _load_photos(spark, data_dir)
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dishes with and without allergens in each split."""
    return dataset.compute_class_balance(_load_labelled_dishes(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dish's token counts over the training vocabulary."""
    return features.token_counts(_load_labelled_dishes(spark, data_dir))


def text_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dish's scores on the fifteen principal components of the token counts."""
    return features.compute_text_components(_load_labelled_dishes(spark, data_dir))


def square_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid photo padded to a square and resized to 200 by 200 pixels."""
    return features.pad_and_resize_photos(_load_photos(spark, data_dir))


def photo_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four Gabor and two co-occurrence texture features for each valid photo."""
    return features.extract_photo_features(_load_photos(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 21 standardized features for each dish with a valid photo."""
    return features.build_feature_table(
        _load_labelled_dishes(spark, data_dir), _load_photos(spark, data_dir)
    )


def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict allergen labels with a linear support vector machine."""
    return models.LinearSvm().predict(feature_table(spark, data_dir))


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict allergen labels with a random forest."""
    return models.RandomForest().predict(feature_table(spark, data_dir))


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict allergen labels with logistic regression."""
    return models.LogisticRegression().predict(feature_table(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion matrices and accuracy for the three classifiers on both splits."""
    return models.compare_models(feature_table(spark, data_dir))


def setting_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test accuracy from a hyperparameter grid search for each classifier."""
    return models.search_hyperparameters(feature_table(spark, data_dir))


def _load_labelled_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.label_dishes(read_table(spark, data_dir, "dishes"))


def _load_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, data_dir, "dish_photos"))
