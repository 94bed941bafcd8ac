"""Tests for profiles stored in tables. All patient data, identifiers and text are synthetic."""

from __future__ import annotations

import hashlib
import json
import math
import re

import pytest

from rowprose.operators.narrate import narrate
from rowprose.plans.catalogue import Source, build_catalogue
from rowprose.profiles import Profile, stored
from rowprose.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows, frame, physical_plan, read_output_lines

TABLES = ("chat_profiles", "profile_policies", "profile_slots", "profile_rules")
WARD_PROFILE_ROWS = (
    [
        (
            "a/b",
            "patients",
            " See {pulse}.\n",
            "{id} {card} {name} {street} {phone}",
            "{pulse}; {signs}: {risk} ",
            "{?}",
        )
    ],
    [
        ("a/b", "id", "hash", "P#"),
        ("a/b", "card", "mask", ""),
        ("a/b", "name", "redact", "{hidden}"),
        ("a/b", "street", "drop", ""),
        ("a/b", "phone", "redact", "(hidden)"),
    ],
    [
        ("a/b", "pulse", None, "no pulse"),
        ("a/b", "signs", "+", "none"),
        ("a/b", "risk", None, "low at {heat}"),
    ],
    [
        ("a/b", "pulse", 20, "beats", None, None, None, "calm"),
        ("a/b", "pulse", 10, "beats", 100.0, None, "ignored", "{beats} is fast"),
        ("a/b", "signs", 1, "heat", 38.0, 42.0, None, "fever"),
        ("a/b", "signs", 2, "cough", 5.0, 6.0, "Yes", "cough"),
        ("a/b", "signs", 3, "street", None, None, None, "never"),
        ("a/b", "risk", 1, "signs", 2.0, None, None, "high"),
    ],
)


def read(spark, tables):
    dfs = (
        frame(spark, rows, SCHEMAS[name])
        for name, rows in zip(TABLES, tables, strict=True)
    )
    return stored.read_stored_profiles(*dfs)


def digest(value):
    return hashlib.sha256(str(value).encode()).hexdigest()[:8].upper()


def render_expected_contents(
    row, profile_row, policies, slots, rules, missing_sentinel
):
    row = dict(row)
    for policy in (policy for policy in policies if policy["source_column"] in row):
        value, prefix = row[policy["source_column"]], policy["policy_text"]
        masked = "X" * max(len(str(value)) - 4, 4) + str(value)[-4:]
        anonymised = {"hash": digest(value), "mask": masked}
        prefixed = {
            kind: prefix + ("UNKNOWN" if value is None else token)
            for kind, token in anonymised.items()
        }
        row[policy["source_column"]] = {**prefixed, "redact": prefix, "drop": None}[
            policy["treatment"]
        ]
    slots = {slot["slot_name"]: slot for slot in slots}

    def resolve_value(name):
        value = len(get_matching_rules(name)) if name in slots else row.get(name)
        if isinstance(value, str):
            return value.strip() or None
        return (
            value
            if value not in (None, missing_sentinel) and math.isfinite(value)
            else None
        )

    def matches_rule(rule):
        value = resolve_value(rule["subject"])
        low = rule["min_value"]
        high = rule["max_value"]
        text = rule["match_text"]
        if isinstance(value, str):
            return text is None or value.lower() == text.strip().lower()
        return (
            value is not None
            and (low is None or value >= low)
            and (high is None or value <= high)
        )

    def get_matching_rules(name):
        slot_rules = (rule for rule in rules if rule["slot_name"] == name)
        return sorted(
            (rule["rule_no"], rule["phrase"])
            for rule in slot_rules
            if matches_rule(rule)
        )

    def render_placeholder(name):
        if name in slots:
            phrases = [
                render_template(phrase) for _, phrase in get_matching_rules(name)
            ]
            separator = slots[name]["joiner"]
            return (
                (phrases[0] if separator is None else separator.join(phrases))
                if phrases
                else render_template(slots[name]["fallback_text"])
            )
        value = resolve_value(name)
        return (
            profile_row["missing_text"]
            if value is None
            else f"{value:.2f}" if isinstance(value, float) else str(value)
        )

    def render_template(template):
        return re.sub(
            r"\{(\w+)\}", lambda match: render_placeholder(match[1]), template
        )

    texts = (
        profile_row["system_text"],
        render_template(profile_row["user_template"]),
        render_template(profile_row["assistant_template"]),
    )
    return [text.strip() for text in texts]


def test_stored_profile_renders_expected_text(spark, tmp_path):
    schema = (
        "id bigint, card string, name string, street string, Phone string, "
        "pulse int, beats smallint, heat double, cough string"
    )
    patients = [
        (2**53 + 1, "123456789", "Vek", "Zor 3", "555", 1, 120, 38.0, "\tyES "),
        (2, None, None, None, None, 1, -1, 2.675, "yes, dry"),
        (3, "", "", "", "", 1, 60, math.nan, "yes"),
    ]
    sources = {"patients": Source(frame(spark, patients, schema), "id", no_answer=-1)}
    for _ in range(2):
        records_df = build_catalogue(
            spark, read(spark, WARD_PROFILE_ROWS), sources, str(tmp_path / "corpora")
        )
    expected = [
        (
            2**53 + 1,
            f"P#{digest(2**53 + 1)} XXXXX6789 {{hidden}} {{?}} {{?}}",
            "120 is fast; fever+cough: high",
        ),
        (
            2,
            f"P#{digest(2)} UNKNOWN {{hidden}} {{?}} {{?}}",
            "no pulse; none: low at 2.67",
        ),
        (3, f"P#{digest(3)} XXXX {{hidden}} {{?}} {{?}}", "calm; cough: low at {?}"),
    ]
    assert_same_rows(
        records_df.collect(),
        [("a/b", key, "See {pulse}.", *texts) for key, *texts in expected],
    )
    written = (
        json.loads(line)["messages"]
        for line in read_output_lines(tmp_path / "corpora" / "profile_name=a%2Fb")
    )
    assert_same_rows(
        ([turn["content"] for turn in turns[1:]] for turns in written),
        (texts for _, *texts in expected),
    )
    assert "Exchange" not in physical_plan(records_df)


def test_invalid_profiles_raise_before_writing_output(spark, tmp_path, monkeypatch):
    profile_rows, policies, slots, rules = WARD_PROFILE_ROWS
    sources = {"patients": Source(frame(spark, [(1,)], "id bigint"), "id")}
    invalid_cases = {
        "unknown treatments": (profile_rows, [("a/b", "id", "hsah", "")], slots, rules),
        "rules without a slot": (profile_rows, policies, slots[1:], rules),
        "more than once": (profile_rows * 2, policies, slots, rules),
        "cycle": (
            profile_rows,
            policies,
            slots,
            [*rules, ("a/b", "signs", 4, "risk", None, None, None, "")],
        ),
        "not offered": ([("c", "doctors", "s", "u", "a", "")], [], [], []),
    }
    for message, tables in invalid_cases.items():
        with pytest.raises(ValueError, match=message):
            build_catalogue(
                spark, read(spark, tables), sources, str(tmp_path / "corpora")
            )
    assert not (tmp_path / "corpora").exists()
    monkeypatch.setattr(stored, "MAX_ROWS", 5)
    with pytest.raises(ValueError, match="at most 5 rows"):
        read(spark, WARD_PROFILE_ROWS)


def test_profile_settings_support_phrase_slots_and_hashed_numeric_columns(spark):
    phrases = [
        {"subject": "id", "text": "known as {shown}"},
        {"subject": "age", "maximum": 17, "text": "a child"},
    ]
    settings = {
        "columns": {"id": "bigint", "age": "int"},
        "policy": {"hash": ["id"], "texts": {"id": "P-"}},
        "slots": {
            "shown": {"kind": "text", "column": "id"},
            "facts": {"kind": "phrases", "phrases": phrases, "separator": ", "},
            "line": "{facts_count}: {facts}",
        },
    }
    rendered_df = narrate(
        frame(spark, [(7, 17)], "id bigint, age int"),
        Profile.from_settings(settings),
        ["line"],
    )
    assert rendered_df.first().line == f"2: known as P-{digest(7)}, a child"
