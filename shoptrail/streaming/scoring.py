"""Streaming inference with a saved classifier."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.ml.logistic import Classifier
from shoptrail.sources.libsvm import parse_examples
from shoptrail.streaming.job import StreamJob


class ExampleScores(StreamJob):
    """Stores the predicted probability of label 1 for each valid LIBSVM line.

    The classifier is loaded from ``model_folder``, which defaults to ``<folder>/model``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model_folder: str | None = None
    ):
        super().__init__(spark, folder)
        model_folder = model_folder or f"{self.folder}/model"
        self.classifier = Classifier.load(spark, model_folder)
        if self.classifier is None:
            raise FileNotFoundError(f"no classifier is saved in {model_folder}")
        self.scores = self._output_log(
            "scores", "line_id bigint, label double, score double"
        )

    def transform(self, lines_df: DataFrame) -> DataFrame:
        return self.classifier.score(parse_examples(lines_df))

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        self.scores.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.scores.read()
