"""Text features and a rating model as Spark ML stages, fitted once and kept apart from their training rows.

``text_features`` turns a text into a vector of hashed token counts, weighted by how rare each
slot is among the training texts. Fitted, it is a ``PipelineModel``: it transforms new texts,
also those of a stream, without a look at the old ones, and it saves and loads with all its
stages, such as the cosine hashing of :mod:`quarry.operators.lsh` or the regression below.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.feature import IDF, CountVectorizerModel
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasInputCol, HasLabelCol, HasOutputCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import slot
from quarry.functions.text import whitespace_tokens
from quarry.functions.vectors import vector_entries, weighted_sum
from quarry.operators import ridge


class TokenSlots(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """The slot of each white-space token of a text, as an array of strings; null stays null."""

    numSlots = Param(Params._dummy(), "numSlots", "number of slots that tokens are hashed into (>= 1)", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol: str = "text", outputCol: str = "slots", numSlots: int = 1000) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        count = self.getOrDefault(self.numSlots)
        slots = F.transform(whitespace_tokens(F.col(self.getInputCol())), lambda token: slot(token, count).cast("string"))
        return dataset.withColumn(self.getOutputCol(), slots)


def text_features(text: str, output: str = "features", num_slots: int = 1000, then: list | None = None) -> Pipeline:
    """Unfitted chain from the column ``text`` to hashed TF-IDF vectors in ``output``, and through the stages ``then``.

    The weight of a slot is ln((n + 1) / (df + 1)) over the ``n`` texts that it is fitted on,
    of which there must be one at least. Leave out null texts first.
    """
    return Pipeline(stages=[
        TokenSlots(inputCol=text, outputCol=f"{output}_slots", numSlots=num_slots),
        CountVectorizerModel.from_vocabulary([str(i) for i in range(num_slots)], f"{output}_slots", f"{output}_counts"),
        IDF(inputCol=f"{output}_counts", outputCol=output), *(then or [])])


class RidgeRegression(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Weights w and bias b that minimise mean((w.x + b - label)^2) + penalty * |w|^2, solved exactly."""

    penalty = Param(Params._dummy(), "penalty", "factor of the squared length of the weights (> 0)", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, featuresCol: str = "features", labelCol: str = "label", predictionCol: str = "prediction", penalty: float = 0.001) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "LinearScorer":
        features = F.col(self.getFeaturesCol())
        if not isinstance(dataset.schema[self.getFeaturesCol()].dataType, VectorUDT):
            raise TypeError(f"{self.getFeaturesCol()} isn't a column of Spark ML vectors")
        places, values = vector_entries(features)
        rows = dataset.select(places.alias("slots"), values.alias("weights"), F.col(self.getLabelCol()).cast("double").alias("rating"))
        first = dataset.select(features).first()
        if first is None:
            raise ValueError("no rows to fit on")
        fitted = ridge.fit(rows, len(first[0]), self.getOrDefault(self.penalty))
        model = LinearScorer(weights=fitted.weights.tolist(), bias=fitted.bias)
        return self._copyValues(model)


class LinearScorer(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the prediction w.x + b for a column of Spark ML vectors."""

    weights = Param(Params._dummy(), "weights", "weight of each feature", typeConverter=TypeConverters.toListFloat)
    bias = Param(Params._dummy(), "bias", "prediction for a vector of zeros", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, weights: list[float] | None = None, bias: float | None = None, featuresCol: str = "features",
                 predictionCol: str = "prediction") -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = F.array(*map(F.lit, self.getOrDefault(self.weights)))
        score = weighted_sum(F.col(self.getFeaturesCol()), weights) + F.lit(self.getOrDefault(self.bias))
        return dataset.withColumn(self.getPredictionCol(), score)
