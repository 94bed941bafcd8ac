"""Tests for parsing and validating corpus lines. All chat turns, numbers and corrupt records are synthetic."""

from __future__ import annotations

import json
import random
import re
import time
from itertools import batched

import pytest
from pyspark.sql.functions import col, size

from rowprose.functions import json_text
from rowprose.functions.leaks import LeakRule, find_first_leaks
from rowprose.operators import records
from rowprose.operators.json_faults import find_first_syntax_error
from rowprose.operators.validate import Checks
from rowprose.plans.audit import check_lines
from rowprose.queries import privacy
from rowprose.queries.corpus_sql import LINES
from tests.helpers import assert_same_rows, chat_line, evaluate, frame, read_table_rows

REGION_PATTERN = r"\b\d{2}\.\d{2}(?:\.\d{2,5})?\b"


def check_and_label_lines(spark, lines, checks=Checks()):
    lines_df = frame(spark, enumerate(lines), "line_id bigint, raw_line string")
    return sorted(
        records.with_label(check_lines(lines_df, checks)).collect(),
        key=lambda row: row.line_id,
    )


def rules(row):
    return [violation.rule for violation in row.violations]


def generate_random_texts(fragments, n_texts, max_fragments):
    rng = random.Random(1)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(n_texts)
    ]


def is_strict_json(text):
    try:
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True


def test_accepts_only_a_single_strict_json_value(spark):
    fragments = [
        *"[]{},:\"'\\ \t-+.e01",
        '"a"',
        '"a":',
        "[]",
        "{}",
        "null",
        "true",
        "NaN",
        "/**/",
        "\\u00e9",
    ]
    lines = sorted(
        {text for text in generate_random_texts(fragments, 20_000, 6) if text.strip()}
    )
    assert [row.is_json for row in check_and_label_lines(spark, lines)] == [
        is_strict_json(line) for line in lines
    ]
    assert [find_first_syntax_error(line) is None for line in lines] == [
        is_strict_json(line) for line in lines
    ]


def test_size_and_nesting_depth_do_not_affect_json_validity(spark):
    extra_fields = [
        f'"n": {"9" * 5000}',
        f'"deep": {"[" * 100_000}{"]" * 100_000}',
        f'"{"k" * 60_000}\\n": 1',
    ]
    line = chat_line(user="x" * 2000 + " 12345678")
    valid = [
        line.replace(key, f"{field}, {key}", 1)
        for field in extra_fields
        for key in ('"messages"', '"content"')
    ]
    for row in check_and_label_lines(spark, valid):
        assert (row.is_json, rules(row), row.label) == (True, ["leak_long_number"], 3)
    invalid = [
        valid[0].replace(": 9", ": 09"),
        valid[2].replace("[]", "["),
        valid[4].replace("k\\n", "k\\x"),
    ]
    assert [rules(row) for row in check_and_label_lines(spark, invalid)] == [
        ["invalid_json"]
    ] * 3
    assert [find_first_syntax_error(line) for line in valid] == [None] * 6


def test_records_with_non_object_messages_parse_identically_at_any_depth(spark):
    leaking_messages = json.loads(
        chat_line("Desil Nasional: 4", user="Card 1000000000000001")
    )["messages"]
    templates = [
        [*leaking_messages[:2], {**leaking_messages[2], "extra": "@"}, 7],
        [*leaking_messages, "@", "text", None],
        [
            {"role": "@", "content": "@"},
            *leaking_messages[1:],
            [{"role": "user", "content": "12345678"}],
        ],
        ["@", *leaking_messages],
    ]
    nesting_fns = [
        lambda n: "[" * n + "]" * n,
        lambda n: '{"messages": [' * (n // 2) + '"]}\\""' + "]}" * (n // 2),
    ]
    lines = [json.dumps({"messages": template}) for template in templates]
    depths = (2, 900, 1200, 100_000)
    rows = check_and_label_lines(
        spark,
        [
            line.replace('"@"', nest(n))
            for n in depths
            for line in lines
            for nest in nesting_fns
        ],
    )
    shallow, *deeper = batched(
        [(row.messages, row.violations, row.label, row.tokens) for row in rows], 8
    )
    assert deeper == [shallow] * 3
    assert rules(rows[-8]) == ["message_count", "leak_card_number", "leak_long_number"]
    assert (rows[-8].label, rows[-8].tokens) == (4, 9)


def test_full_parser_matches_python_reference_on_random_records(spark):
    rng = random.Random(2)
    keys = ["messages", "role", "content", "items", "fields", "text", "Role", 'a":']

    def generate_value(depth):
        kind = rng.randrange(3) if depth else 0
        if kind == 0:
            return rng.choice(
                [None, True, -1.5e3, "", "user", "x:", '[{"a",\\', "é\n🏠", *keys]
            )
        children = [generate_value(depth - 1) for _ in range(rng.randrange(5))]
        return (
            children
            if kind == 1
            else dict(zip(rng.sample(keys, len(children)), children, strict=True))
        )

    def parse_message(item):
        fields = item if isinstance(item, dict) else {}
        texts = (
            text if isinstance(text, str) else None
            for text in map(fields.get, ("role", "content"))
        )
        return isinstance(item, dict), "role" in fields, *texts

    message_lists = [
        [generate_value(3) for _ in range(rng.randrange(6))] for _ in range(1500)
    ]
    dump_options = [
        {"separators": (",", ":")},
        {"separators": (" , ", "\t: "), "ensure_ascii": False},
    ]
    lines = [
        json.dumps(
            {"text": generate_value(2), "messages": items}, **rng.choice(dump_options)
        )
        for items in message_lists
    ]
    lines = [
        line.replace('"role"', '"r\\u006fle"', n % 2) for n, line in enumerate(lines)
    ]
    actual = evaluate(spark, json_text.parse_record_full(col("value")), lines)
    assert actual == [
        (True, list(map(parse_message, items))) for items in message_lists
    ]


def test_full_parser_handles_deep_record_with_many_messages_in_linear_time(spark):
    line = json.dumps({"messages": [{"content": "a"}, 1] * 100_000 + ["@"]}).replace(
        '"@"', "[" * 2000 + "]" * 2000
    )
    start_time = time.perf_counter()
    assert evaluate(
        spark, size(json_text.parse_record_full(col("value"))["messages"]), [line]
    ) == [200_001]
    assert time.perf_counter() - start_time < 60


def test_full_parser_matches_fast_parser(spark):
    values = [
        '"user"',
        '"s\\"é\\u00e9"',
        '"{}"',
        '""',
        "null",
        "5",
        "[]",
        '{"role": "user"}',
    ]
    items = [
        *values,
        *(
            f'{{"role": {role}, "content": {content}}}'
            for role in values
            for content in values
        ),
        "{}",
    ]
    lines = [*values, *(f'{{"messages": {value}}}' for value in values)]
    lines += [f'{{"messages": [{item}, {{"role": "a"}}]}}' for item in items]
    fast_expr = json_text.parse_record_fast(
        col("value"), json_text.parse_wrapped_variant(col("value"))
    )
    assert evaluate(
        spark, json_text.parse_record_full(col("value")), lines
    ) == evaluate(spark, fast_expr, lines)


@pytest.mark.parametrize(
    ("record", "reason", "position"),
    [
        ('["🏠\t"]', "control_character", 4),
        ('"a\\x"', "bad_escape", 3),
        ('"\\u12"', "bad_escape", 3),
        ('{"a": "b\\', "unterminated_string", 7),
        ("[1, 2 , ]", "trailing_comma", 7),
        ('{"a": 1,}', "trailing_comma", 8),
        ("[1,}", "expected_value", 4),
        ("[NaN]", "expected_value", 2),
        ('{"a":}', "expected_value", 6),
        ("[", "expected_value", 2),
        ("{'a': 1}", "expected_key", 2),
        ('{"a": 1,]', "expected_key", 9),
        ('{"a"}', "expected_colon", 5),
        ("[1.e5]", "expected_comma", 3),
        ('[{"a": []}', "expected_comma", 11),
        ("01", "extra_data", 2),
        ("{} {}", "extra_data", 4),
    ],
)
def test_reports_reason_and_position_of_first_syntax_error(record, reason, position):
    assert find_first_syntax_error(record) == (reason, position)


def test_duplicate_key_uses_last_value(spark):
    [row] = check_and_label_lines(spark, ['{"messages": 1, ' + chat_line()[1:]])
    assert (row.is_json, rules(row), row.label) == (True, [], 3)


def test_unpaired_surrogates_in_keys_do_not_fail_job_or_hide_leaks(spark):
    colliding_keys = [
        r'"\ud800": 1, "\uD801": 2',
        r'"?": 1, "\udc00": 2',
        r'"\\ud83c?": 1, "\\ud83c\udfe0": 2',
    ]
    line = chat_line(user="Meter 12345678")
    object_role_lines = [
        line.replace('"system"', f"{{{keys}}}") for keys in colliding_keys
    ]
    assert [rules(row) for row in check_and_label_lines(spark, object_role_lines)] == [
        ["wrong_role", "leak_long_number"]
    ] * 3
    surrogate_fields = "".join(rf'"\ud800{number}": 1, ' for number in range(40))
    [row] = check_and_label_lines(spark, ["{" + surrogate_fields + line[1:]])
    assert (rules(row), row.label) == (["leak_long_number"], 3)


def test_fast_parser_handles_valid_surrogate_pairs(spark):
    fast_expr = json_text.parse_record_fast(
        col("value"), json_text.parse_wrapped_variant(col("value"))
    )
    line = json.dumps({"🏠": 1, "messages": [{"content": "🏠🏠 한"}]})
    assert evaluate(spark, fast_expr, [line]) == [
        (True, [(True, False, None, "🏠🏠 한")])
    ]


def test_returns_violations_in_reporting_order(spark):
    expected = {
        " \t": [],
        chat_line(): [],
        "{bad": ["invalid_json"],
        '{"messages": "x"}': ["messages_not_list"],
        '{"messages": []}': ["message_count"],
        '{"messages": [1, {}]}': [
            "message_count",
            "message_not_object",
            "wrong_role",
            "empty_content",
        ],
        chat_line("41.01.03.1004", user=" "): ["empty_content", "leak_region_code"],
        chat_line(system="1000000000000001"): ["leak_card_number", "leak_long_number"],
        chat_line("PLN-12345678, 0.75, 100.00, 1.300 watt"): [],
        chat_line("12345678", user="PLN-"): ["leak_long_number"],
    }
    assert [rules(row) for row in check_and_label_lines(spark, expected)] == list(
        expected.values()
    )


def test_leak_rules_match_python_regex(spark):
    fragments = [
        "12",
        "34",
        "٤١",
        "𝟏𝟐",
        "1234",
        "12345678",
        *".. ",
        "PLN-",
        "pln-",
        *"a_²\u0301𐐀🏠",
    ]
    texts = generate_random_texts(fragments, 20_000, 9)
    patterns = [
        re.compile(pattern)
        for pattern in (REGION_PATTERN, r"\b\d{16}\b", r"(?<!PLN-)\b\d{8,}\b")
    ]
    expected = [
        [next(iter(pattern.findall(text)), None) for pattern in patterns]
        for text in texts
    ]
    assert evaluate(spark, find_first_leaks(col("value")), texts) == expected


def test_scans_a_million_digits_in_linear_time(spark):
    start_time = time.perf_counter()
    rows = check_and_label_lines(
        spark,
        [
            chat_line(user=prefix + "1" * 10**6 + suffix)
            for prefix, suffix in ("  ", " x", "x ")
        ],
    )
    assert [rules(row) for row in rows] == [["leak_long_number"], [], []]
    assert time.perf_counter() - start_time < 30


def test_checks_are_configurable(spark):
    line = chat_line("Skor Evaluasi: 45.67 and 87654321, mail a@b.example")
    [row] = check_and_label_lines(
        spark, [line], Checks().exempting("Skor Evaluasi: ").without_echo()
    )
    assert row.violations == [("leak_long_number", None, None)]
    [row] = check_and_label_lines(
        spark,
        [line],
        Checks(roles=["system"], leak_rules=(LeakRule("mail", r"\w+@[\w.]+"),)),
    )
    assert row.violations == [
        ("message_count", None, "3"),
        ("mail", None, "a@b.example"),
    ]
    assert (
        check_and_label_lines(spark, [line], Checks(leak_rules=()))[0].violations == []
    )


def test_label_is_first_number_after_marker(spark):
    expected = {
        "Desil Nasional: 8": (8, 8),
        "desil nasional:10": (10, 10),
        "Desil Nasional: 3.5": (3, 3),
        "Desil Nasional: 11": (11, None),
        "Desil Nasional: -2": (None, None),
        "Desil Nasional: open\nDesil Nasional:\n07": (7, 7),
    }
    rows = check_and_label_lines(
        spark, [chat_line(text, user="Desil Nasional: 1") for text in expected]
    )
    assert [(row.label, row.decile) for row in rows] == list(expected.values())


def test_estimates_one_token_per_four_code_points(spark):
    lines = [
        chat_line("🏠" * length, user="", system="x" * 99)
        for length in (0, 7, 2003, 2004)
    ]
    assert [row.tokens for row in check_and_label_lines(spark, [*lines, "[]"])] == [
        1,
        1,
        500,
        501,
        None,
    ]


def test_region_triage_matches_python_reference(spark, data_dir, duck):
    households = read_table_rows(data_dir, "households")
    region_codes = {
        row[name]
        for row in households
        for name in ("kode_kabupaten_kota", "kode_kecamatan")
    }

    def classify_match(match):
        if match.string.endswith("Skor Evaluasi: ", 0, match.start()):
            return "score"
        return "region" if match[0] in region_codes else "other"

    expected = [
        (line_id, match_number, match[0], classify_match(match))
        for line_id, text in duck.sql(
            f"SELECT line_id, coalesce(all_text, '') FROM {LINES}"
        ).fetchall()
        for match_number, match in enumerate(re.finditer(REGION_PATTERN, text), 1)
    ]
    assert {row[3] for row in expected} == {"score", "region", "other"}
    assert_same_rows(privacy.triage_region_leaks(spark, data_dir).collect(), expected)
