"""A classifier over sets of string features, and the train/holdout split for documents."""

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, floor, lit, log2, substring

from billfold.sources.versioned import VersionFolders


def is_held_out() -> Column:
    """Check whether ``content_hash`` is in the 25% holdout set. Duplicates always land in the same split."""
    return substring("content_hash", 1, 1).isin("0", "1", "2", "3")


def feature(name: str, value: Column) -> Column:
    """Build the feature string ``name=value``. Returns null if the value is null."""
    return concat(lit(f"{name}="), value.cast("string"))


def log2_bucket(count: Column) -> Column:
    """Bucket a count on a log2 scale so that similar sizes share a feature."""
    return floor(log2(count + 1))


class FeatureClassifier:
    """A Naive Bayes classifier over hashed features, persisted to a folder.

    Training is a single aggregation regardless of the number of examples. Model size depends only on
    ``width`` and the number of classes, so the model can be shipped to every task.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._versions = VersionFolders(spark, folder)

    def train(
        self, examples_df: DataFrame, width: int = 1 << 14, smoothing: float = 0.01
    ) -> None:
        """Train on rows of ``features`` (strings) and a non-null ``label``, replacing any existing model."""
        indexer = StringIndexer(
            inputCol="label", outputCol="_class", stringOrderType="alphabetAsc"
        ).fit(examples_df)
        version = self._versions.next_name()
        classes = indexer.labels
        if classes:
            indexed_df = indexer.transform(examples_df).select(
                "features", col("_class").alias("label")
            )
            model = NaiveBayes(featuresCol="_vector", smoothing=smoothing).fit(
                _hash_features(indexed_df, width)
            )
            model.save(self._versions.path(version))
        self._versions.commit(
            version, {"version": version, "classes": classes, "width": width}
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Replace ``features`` with the saved model's predicted label, which is null if the training set was empty."""
        metadata = self._versions.description()
        passthrough_cols = df.drop("features").columns
        if not metadata:
            raise FileNotFoundError(
                f"no model has been trained at {self._versions.folder}"
            )
        if not metadata["classes"]:
            return df.select(
                *passthrough_cols, lit(None).cast("string").alias(output_col)
            )
        scored_df = NaiveBayesModel.load(
            self._versions.path(metadata["version"])
        ).transform(_hash_features(df, metadata["width"]))
        return scored_df.select(
            *passthrough_cols,
            lit(metadata["classes"])[col("prediction").cast("int")].alias(output_col),
        )


def _hash_features(df: DataFrame, width: int) -> DataFrame:
    return HashingTF(
        inputCol="features", outputCol="_vector", numFeatures=width, binary=True
    ).transform(df)
