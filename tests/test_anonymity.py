"""Test the k-anonymity and attribute disclosure report against a Python reference. The card numbers are synthetic."""

from __future__ import annotations

import random

import pytest

from rowprose.operators import anonymity
from tests.helpers import assert_same_rows, evaluate, frame
from tests.test_skew import NO_BROADCASTS

SCHEMA = "id bigint, who string, told string, more string, level int"


def build_peer_report(spark, rows):
    return anonymity.anonymity_report(
        frame(spark, rows, SCHEMA).repartition(3), "id", "who", "told", "more", "level"
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCASTS])
def test_report_matches_python_reference_on_skewed_data(
    spark, spark_settings, settings
):
    spark_settings(settings)
    rng = random.Random(1)
    rows = [(n, f"p{n % 400}", None, rng.choice("ab"), 5) for n in range(500)]
    for n in range(500, 1500):
        person_id = rng.randrange(900)
        rows.append(
            (
                n,
                f"p{person_id}",
                f"text {person_id // 2}",
                rng.choice("ab"),
                rng.choice([None, 1, 1, 2]),
            )
        )
    expected = []
    for key, _, quasi_identifier, extra_attribute, level in rows:
        peers = [row for row in rows if row[2] == quasi_identifier]
        n_people = len({row[1] for row in peers})
        n_levels = len({row[4] for row in peers} - {None})
        n_matching_people = len({row[1] for row in peers if row[3] == extra_attribute})
        expected.append(
            (
                key,
                n_people,
                n_matching_people,
                n_people == 1,
                n_levels,
                level is not None and n_levels == 1,
            )
        )
    assert_same_rows(build_peer_report(spark, rows).collect(), expected)


def test_individual_id_falls_back_to_row_id_for_invalid_numbers(spark):
    cards = ["0012", "0012", "0000", "0000", "0012\n", " 0012", "12", "٠٠١٢", None]
    individual_ids = evaluate(
        spark, anonymity.individual_id("value", "[0-9]{4}", "id"), cards
    )
    assert individual_ids == ["0012", "0012", *(f"row {n}" for n in range(2, 9))]


def test_empty_input_returns_empty_report(spark):
    assert build_peer_report(spark, []).collect() == []
