"""Linear baselines that measure the signal in a survey or a prompt before a language model is fine-tuned on it.

*Examples* are rows with the target in `known` (null if unlabelled), a `held_out` flag, and the model input:
the `features` vector for a survey, or the `words` array for a prompt. Both models are ridge regressions. The survey
model is solved with the normal equations. The prompt model uses feature hashing on the words and is fitted with
L-BFGS.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    concat,
    count,
    expr,
    greatest,
    least,
    lit,
    rint,
    split,
    sqrt,
)

from rowprose.functions.literals import quoted
from rowprose.functions.text import equals_ignore_case
from rowprose.operators.sample import as_fraction, sampling_key
from rowprose.sources import files

HELD_OUT_SHARE = 0.1

_RIDGE_PENALTY = 0.01
_WORD_FEATURES = 2**16
_WORD_RIDGE_PENALTY = 0.1
_WORD_MODEL_MAX_ITER = 50


@dataclass(frozen=True)
class SurveyFeatures:
    """The survey columns used as model features: category codes, text flags and amounts.

    Listed codes and words are one-hot encoded, so null and unlisted values need no imputation. Each finite, positive
    amount is encoded as a presence indicator and a log-transformed value, which dampens outliers.
    """

    codes: Mapping[str, Sequence[int]]
    words: Mapping[str, Sequence[str]]
    amounts: Sequence[str]

    def vector(self) -> Column:
        exprs = [
            f"double({quoted(name)} <=> {code:d})"
            for name, codes in self.codes.items()
            for code in codes
        ]
        for name in self.amounts:
            is_valid = f"{quoted(name)} > 0 AND {quoted(name)} < double('inf')"
            exprs += [
                f"if({is_valid}, 1D, 0D)",
                f"if({is_valid}, log1p({quoted(name)}), 0D)",
            ]
        flags = [
            equals_ignore_case(quoted(name), word)
            for name, words in self.words.items()
            for word in words
        ]
        return array_to_vector(
            concat(
                expr(f"array({', '.join(exprs)})"), array(*flags).cast("array<double>")
            )
        )


@dataclass(frozen=True)
class Baseline:
    """A fitted model. If there was no labelled data, `model` is `None` and every prediction is null."""

    model: PipelineModel | None

    @classmethod
    def fit(cls, examples: DataFrame) -> Baseline:
        """Fit on the training split, falling back to all labelled examples if that split is empty."""
        stages = [
            GeneralizedLinearRegression(labelCol="known", regParam=_RIDGE_PENALTY)
        ]
        if "words" in examples.columns:
            stages = [
                HashingTF(
                    inputCol="words",
                    outputCol="features",
                    numFeatures=_WORD_FEATURES,
                    binary=True,
                ),
                LinearRegression(
                    labelCol="known",
                    solver="l-bfgs",
                    regParam=_WORD_RIDGE_PENALTY,
                    maxIter=_WORD_MODEL_MAX_ITER,
                ),
            ]
        labelled = examples.filter(col("known").isNotNull())
        for train_df in (labelled.filter("NOT held_out"), labelled):
            if not train_df.isEmpty():
                return cls(Pipeline(stages=stages).fit(train_df))
        return cls(None)

    @classmethod
    def load(cls, path: str) -> Baseline:
        return cls(PipelineModel.load(path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, if there is one, overwriting any existing model at `path`."""
        if self.model is not None:
            self.model.write().overwrite().save(
                files.require_safe_to_overwrite(spark, path, "model")
            )

    def predict(
        self, examples: DataFrame, low: float, high: float, whole: bool = False
    ) -> DataFrame:
        """Add `predicted`, clipped to [`low`, `high`] and rounded to an int if `whole`, otherwise to four decimals.

        Further digits would depend on the summation order of the dot product and differ between identical rows.
        """
        if self.model is None:
            return examples.withColumn(
                "predicted", lit(None).cast("int" if whole else "double")
            )
        clipped = least(greatest("prediction", lit(float(low))), lit(float(high)))
        predicted = (
            rint(clipped).cast("int") if whole else rint(clipped * 10_000) / 10_000
        )
        return (
            self.model.transform(examples)
            .withColumn("predicted", predicted)
            .drop("prediction")
        )


def is_held_out(key_cols: Sequence[str]) -> Column:
    """Return whether a row is in the holdout set. Rows with the same `key_cols` values land in the same split."""
    return as_fraction(sampling_key(key_cols)) < HELD_OUT_SHARE


def prompt_words(text: Column | str) -> Column:
    """Tokenize text into its distinct words and numbers."""
    return array_distinct(split(text, r'[ \t\r\n.,;:!?()"]+'))


def errors(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute `n_rows`, mean absolute error and root mean squared error over the labelled predictions."""
    error = col("predicted") - col("known")
    grouped = predictions.filter(col("known").isNotNull()).groupBy(*group_cols)
    return grouped.agg(
        count("*").alias("n_rows"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
    )
