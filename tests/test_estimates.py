"""Test sketch estimates against exact results, and model accuracy on held-out rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from rowprose.operators import baselines
from rowprose.operators.baselines import Baseline, SurveyFeatures
from rowprose.operators.consistency import score_cutpoints
from rowprose.operators.wealth import WealthIndex
from rowprose.queries import corpus, models, register
from rowprose.queries.corpus_sql import RECORDS
from rowprose.queries.inputs import ASSETS
from rowprose.sources.tables import read_table
from rowprose.workspace import output_path
from tests.helpers import connect, frame, physical_plan


def assert_is_quantile(value, fraction, values):
    values, n = np.array(values), len(values)
    assert value in values
    assert (values < value).sum() <= (fraction + 0.001) * n + 1
    assert (values <= value).sum() >= (fraction - 0.001) * n - 1


def compute_relative_mae(predictions):
    labeled = predictions.dropna()
    return (labeled.predicted_decile - labeled.known_decile).abs().mean() / (
        (labeled.known_decile - labeled.known_decile.median()).abs().mean()
    )


def test_token_quantiles(spark, data_dir, duck):
    sql = f"SELECT coalesce(decile, 0), list(tokens) FROM {RECORDS} WHERE tokens IS NOT NULL GROUP BY ALL"
    tokens = dict(duck.sql(sql).fetchall())
    rows = corpus.approx_token_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == [
        (d, p, len(tokens[d])) for d in sorted(tokens) for p in (50, 90, 95, 99)
    ]
    for row in rows:
        assert_is_quantile(row.tokens, row.percentile / 100, tokens[row.decile])


def test_score_cutpoints(spark, data_dir, duck):
    sql = "SELECT skor, coalesce(desil_nasional, 0) AS decile FROM households WHERE isfinite(skor) AND skor <> -1"
    scored = duck.sql(sql).df()
    rows = sorted(register.approx_score_cutpoints(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (cut_no, len(scored)) for cut_no in range(1, 10)
    ]
    for row in rows:
        assert_is_quantile(row.cut_score, row.cut_no / 10, scored.skor)
        assert row.stated_share == pytest.approx(
            scored.decile.between(1, row.cut_no).mean()
        )


def test_distinct_families(spark, data_dir, duck):
    counts_sql = "count(*), count(DISTINCT nomor_kartu_keluarga), count(DISTINCT id_pelanggan_pln) FROM households"
    provinces_sql = f"SELECT 'province', coalesce(kode_provinsi, 'Tidak Diketahui'), {counts_sql} GROUP BY ALL"
    exact = sorted(
        duck.sql(
            f"{provinces_sql} UNION ALL SELECT 'all', 'all', {counts_sql}"
        ).fetchall()
    )
    estimates_df = register.approx_distinct_families(spark, data_dir)
    for row, expected in zip(sorted(estimates_df.collect()), exact, strict=True):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.02)
    assert "ReusedExchange" in physical_plan(estimates_df)


@pytest.mark.parametrize(
    "query", [register.approx_score_cutpoints, register.approx_distinct_families]
)
def test_sketches_do_not_coalesce_scan_partitions(spark, data_dir, query):
    assert "Coalesce" not in physical_plan(query(spark, data_dir))


def test_cutpoint_rank_error_is_bounded_across_many_partitions(spark):
    scores_df = spark.range(2_000_000, numPartitions=40).selectExpr(
        "double(id * 7919 % 2000000) AS score", "1 AS decile"
    )
    cutpoints = [
        row.cut_score
        for row in sorted(score_cutpoints(scores_df, "decile", "score", 10).collect())
    ]
    assert cutpoints == pytest.approx(
        list(range(200_000, 2_000_000, 200_000)), abs=2000
    )


def test_wealth_index_is_the_first_principal_component(spark, data_dir):
    households = pd.read_parquet(f"{data_dir}/households.parquet").sort_values(
        "household_id"
    )
    ownership = (households[list(ASSETS)] == 1).to_numpy(float)
    standardised = (ownership - ownership.mean(axis=0)) / ownership.std(axis=0)
    weights = np.linalg.svd(standardised, full_matrices=False)[2][0]
    result = (
        models.asset_wealth_index(spark, data_dir).orderBy("household_id").toArrow()
    )
    assert result["n_assets"].to_pylist() == ownership.sum(axis=1).tolist()
    np.testing.assert_allclose(
        result["wealth_index"],
        standardised @ weights * np.sign(weights.sum()),
        atol=1e-9,
    )


def test_wealth_index_ignores_zero_variance_assets(spark):
    assets_df = frame(
        spark, [(1, None, 1), (1, 2, 2)], "always int, never int, varies int"
    )
    assert WealthIndex.fit(assets_df, assets_df.columns).weights == {"varies": 1.0}
    assert assets_df.select(
        WealthIndex.fit(assets_df, ["always", "never"]).score()
    ).collect() == [(0.0,), (0.0,)]


def test_score_model_is_accurate_and_predictions_match_after_reload(spark, data_dir):
    result_df = models.learn_score_from_survey(spark, data_dir)
    rows = (
        result_df.withColumn("held_out", baselines.is_held_out(["household_id"]))
        .toArrow()
        .to_pandas()
    )
    assert rows.predicted_score.between(0, 1).all()
    for labeled in (rows.dropna(), rows[rows.held_out].dropna()):
        assert np.sqrt(
            ((labeled.predicted_score - labeled.known_score) ** 2).mean()
        ) < 0.6 * labeled.known_score.std(ddof=0)

    unlabeled_df = read_table(spark, data_dir, "households").drop(
        "skor", "desil_nasional"
    )
    loaded_model = Baseline.load(output_path(spark, "score-model"))
    rescored_df = loaded_model.predict(
        unlabeled_df.withColumn("features", models.SURVEY_FEATURES.vector()), 0, 1
    )
    expected = dict(zip(rows.household_id, rows.predicted_score, strict=True))
    assert dict(rescored_df.select("household_id", "predicted").collect()) == expected


def test_decile_model_generalises_to_household_updates(spark, larger_data_dir):
    rows = models.learn_decile_from_survey(spark, larger_data_dir).toArrow().to_pandas()
    updates = pd.read_parquet(f"{larger_data_dir}/household_updates.parquet")
    assert sorted(rows.update_id) == sorted(set(updates.update_id))
    assert rows.predicted_decile.between(1, 10).all()
    assert compute_relative_mae(rows) < 0.6


def test_decile_model_generalises_to_unseen_prompts(spark, larger_data_dir):
    prompts_df = corpus.message_by_role(spark, larger_data_dir)
    prompts_df = prompts_df.select(
        "line_id", "user_text", baselines.is_held_out(["user_text"]).alias("held_out")
    )
    rows = (
        models.learn_decile_from_prompt(spark, larger_data_dir)
        .join(prompts_df, "line_id")
        .toArrow()
        .to_pandas()
    )
    expected = connect(larger_data_dir).sql(
        f"SELECT line_id, coalesce(decile, 0) FROM {RECORDS} WHERE user_text <> ''"
    )
    assert sorted(
        zip(rows.line_id, rows.known_decile.fillna(0), strict=True)
    ) == sorted(expected.fetchall())
    assert rows.predicted_decile.between(1, 10).all()
    assert rows.groupby("user_text").predicted_decile.nunique().max() == 1
    assert (
        max(compute_relative_mae(rows), compute_relative_mae(rows[rows.held_out])) < 0.7
    )


def test_baseline_learns_rare_words_among_many_common_words(spark):
    common_words = [f"common{n}" for n in range(600)]
    rows = [
        (1 + n % 2 * 9, False, [*common_words, f"rare{n % 50}"]) for n in range(200)
    ]
    examples_df = frame(spark, rows, "known int, held_out boolean, words array<string>")
    assert (
        Baseline.fit(examples_df)
        .predict(examples_df, 1, 10, whole=True)
        .where("predicted <> known")
        .isEmpty()
    )


def test_large_amounts_are_not_treated_as_missing(spark):
    herds_df = frame(
        spark,
        zip([501.0, 1e300, None, -1.0, float("nan"), float("inf")]),
        "herd double",
    )
    vectors = [
        row[0].toArray().tolist()
        for row in herds_df.select(SurveyFeatures({}, {}, ["herd"]).vector()).collect()
    ]
    assert vectors == [
        [1, pytest.approx(np.log(502))],
        [1, pytest.approx(np.log(1e300))],
        *[[0, 0]] * 4,
    ]


@pytest.mark.parametrize(("known", "expected"), [(None, None), (4, 4)])
def test_baseline_fits_with_zero_or_one_labeled_example(spark, known, expected):
    examples_df = frame(
        spark,
        [(known, True, "?"), (None, False, "a b")],
        "known int, held_out boolean, text string",
    )
    examples_df = examples_df.withColumn("words", baselines.prompt_words(col("text")))
    predictions_df = Baseline.fit(examples_df).predict(examples_df, 1, 10, whole=True)
    assert [row.predicted for row in predictions_df.collect()] == [expected, expected]
