"""A bag-of-words classifier shared by the sentiment and hit models."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Size of the hashed feature space, independent of the number of examples.
NUM_FEATURES = 2**18
# Training stops when the relative change in loss falls below this. Spark's maxIter is set too high to take effect.
_TOLERANCE = 1e-5
_UNLIMITED = 2**31 - 1


@dataclass(frozen=True)
class TokenClassifier:
    """Logistic regression that predicts a zero-based ``label`` from a ``tokens`` array.

    Uses feature hashing, so no vocabulary is stored and the model size is fixed.
    With fewer than two distinct training labels, it predicts the smoothed class priors for every row.
    """

    shares: list[float]
    model: PipelineModel | None

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        classes: int,
        penalty: float,
        features: int = NUM_FEATURES,
    ) -> "TokenClassifier":
        """Fit on examples weighted by ``weight``. The L2 ``penalty`` is divided by their total weight."""
        label_counts = dict(examples.groupBy("label").sum("weight").collect())
        total_weight = sum(label_counts.values())
        priors = [
            (label_counts.get(label, 0) + 1) / (total_weight + classes)
            for label in range(classes)
        ]
        if len(label_counts) < 2:
            return cls(priors, None)

        hashing_tf = HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=features
        )
        # Without standardisation, rare tokens are regularised more strongly than common ones.
        lr_model = LogisticRegression(
            weightCol="weight",
            regParam=penalty / total_weight,
            standardization=False,
            maxIter=_UNLIMITED,
            tol=_TOLERANCE,
        ).fit(hashing_tf.transform(examples))
        return cls(priors, PipelineModel([hashing_tf, _to_dense_model(lr_model)]))

    @classmethod
    def load(cls, path: str) -> "TokenClassifier":
        hashing_tf, lr_model = PipelineModel.load(path).stages
        return cls([], PipelineModel([hashing_tf, _to_dense_model(lr_model)]))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        if self.model is None:
            raise ValueError("there were too few labels to learn a model from")
        self.model.save(path)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``probabilities`` array column, indexed by label."""
        if self.model is None:
            return df.withColumn("probabilities", lit(self.shares))
        return self.model.transform(df).select(
            *df.columns, vector_to_array("probability").alias("probabilities")
        )


def _to_dense_model(lr_model: LogisticRegressionModel) -> LogisticRegressionModel:
    """Copy the model with dense coefficients, so scoring a row takes one lookup per token and class.

    Spark stores coefficients as sparse when that is smaller, and then scans the whole vocabulary for every row.
    The copy also drops the training summary, which references the session and so is not always serialisable.
    """
    java_model = lr_model._java_obj
    coefficients = java_model.coefficientMatrix().toDenseRowMajor()
    is_multinomial = coefficients.numRows() > 1
    # PySpark has no model constructor that accepts coefficients, so call the JVM one.
    dense_model = SparkSession.active()._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
        java_model.uid(),
        coefficients,
        java_model.interceptVector(),
        java_model.numClasses(),
        is_multinomial,
    )
    return lr_model._copyValues(LogisticRegressionModel(dense_model))
