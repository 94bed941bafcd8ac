"""Baseline models trained on survey answers and prompts, for benchmarking a fine-tuned model."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from rowprose.functions.chat import DECILES
from rowprose.functions.phrases import flag_count
from rowprose.operators import baselines, records
from rowprose.operators.baselines import Baseline, SurveyFeatures
from rowprose.operators.wealth import WealthIndex
from rowprose.queries.inputs import (
    ASSETS,
    DECILE,
    FAMILY_SIZE,
    FLOOR_AREA,
    KEY,
    SCORE,
    SUBSIDY_FLAGS,
    households,
    read_parsed_records,
)
from rowprose.sources.tables import HOUSEHOLD, read_table
from rowprose.workspace import materialize, output_path

log = logging.getLogger(__name__)

# Survey answers used as model features. Locations, identifiers and the targets (score and decile) are excluded.
SURVEY_FEATURES = SurveyFeatures(
    codes={
        **{name: list(labels) for name, labels in HOUSEHOLD.codebook.items()},
        **dict.fromkeys(ASSETS, (1, 2)),
    },
    words=dict.fromkeys(SUBSIDY_FLAGS, ("YA", "TIDAK")),
    amounts=(FAMILY_SIZE, FLOOR_AREA, *HOUSEHOLD.group("livestock")),
)


def asset_wealth_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's asset count and wealth index, with asset weights fitted on the households table."""
    households_df = households(spark, data_dir)
    index = WealthIndex.fit(households_df, ASSETS)
    log.info(
        "Asset weights: %s",
        ", ".join(f"{asset} {index.weights.get(asset, 0):+.4f}" for asset in ASSETS),
    )
    return households_df.select(
        KEY,
        flag_count(ASSETS, index.yes).alias("n_assets"),
        index.score().alias("wealth_index"),
    )


def learn_score_from_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a welfare score model on survey answers and score every household, including unlabelled ones."""
    score = col(SCORE)
    examples_df = _build_survey_examples(
        households(spark, data_dir, heavy=True), when(score.between(0, 1), score)
    )
    predictions_df = _fit_baseline(examples_df, "score-model").predict(
        examples_df, 0, 1
    )
    log.info(
        "Score error on held-out households: %s",
        baselines.errors(predictions_df.filter("held_out")).first(),
    )
    return predictions_df.selectExpr(
        KEY, "known AS known_score", "predicted AS predicted_score"
    )


def learn_decile_from_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a decile model on the households table and predict the decile for every household update."""
    label = DECILES.valid(col(DECILE))
    train_df = _build_survey_examples(
        households(spark, data_dir, heavy=True), label
    ).withColumn("held_out", lit(False))
    updates_df = _build_survey_examples(
        read_table(spark, data_dir, "household_updates"), label
    )
    predictions_df = _fit_baseline(train_df, "decile-model").predict(
        updates_df, 1, DECILES.n_classes, whole=True
    )
    deduplicated_df = predictions_df.select(
        "update_id", "known", "predicted"
    ).dropDuplicates(["update_id"])
    predictions_df = materialize(deduplicated_df, "predictions")
    for metrics in sorted(baselines.errors(predictions_df, ["known"]).collect()):
        log.info(
            "Later interviews of decile %d: %d rows, mean absolute error %.2f",
            *metrics[:3],
        )
    return predictions_df.toDF("update_id", "known_decile", "predicted_decile")


def learn_decile_from_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each record's decile from its user text alone, to check that the prompts carry enough signal."""
    prompts_df = records.with_label(
        records.with_role_texts(read_parsed_records(spark, data_dir), ["user"])
    )
    examples_df = prompts_df.filter(col("user_text") != "").select(
        "line_id",
        col("decile").alias("known"),
        baselines.is_held_out(["user_text"]).alias("held_out"),
        baselines.prompt_words("user_text").alias("words"),
    )
    examples_df = materialize(examples_df, "prompts")
    predictions_df = _fit_baseline(examples_df, "prompt-model").predict(
        examples_df, 1, DECILES.n_classes, whole=True
    )
    log.info(
        "Decile error on held-out prompts: %s",
        baselines.errors(predictions_df.filter("held_out")).first(),
    )
    return predictions_df.selectExpr(
        "line_id", "known AS known_decile", "predicted AS predicted_decile"
    )


def _build_survey_examples(df: DataFrame, label: Column) -> DataFrame:
    return df.withColumns(
        {
            "known": label,
            "held_out": baselines.is_held_out([KEY]),
            "features": SURVEY_FEATURES.vector(),
        }
    )


def _fit_baseline(examples_df: DataFrame, model_name: str) -> Baseline:
    baseline = Baseline.fit(examples_df)
    baseline.save(
        examples_df.sparkSession, output_path(examples_df.sparkSession, model_name)
    )
    return baseline
