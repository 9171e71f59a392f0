"""Tests for JSON parsing, with Python's parser as the reference. Malformed inputs are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime

from pyspark.sql.functions import col

from chemledger.functions.times import parse_time
from chemledger.operators import polling, results
from chemledger.operators.queue_files import QueueFiles
from chemledger.schemas import RESPONSES, RESULT_FILES
from tests.helpers import INF, NAN, assert_rows_equal, at, make_result_json, create_df

BODIES = [
    '{"job_id":"17","status":"RUNNING","progress":0.25}',
    '{"job_id": 17, "status": "FAILED"}',
    '{"status":"RUNNING","status":"COMPLETED"}',
    '{"status":"COMPLETED","status":null}',
    '{"status":{"a":1,"a":2},"error":"x"}',
    '{"st\\u0061tus":"\\u0046AILED","error":"a\\"b\\\\"}',
    '{"status":"ERROR","error":NaN,"x":[-Infinity,Infinity]}',
    '{"status":NaN}',
    '{"status":"INF","x":"+Infinity"}',
    '{"status":"A","x":+INF}',
    '{"status":"A","x":-INF}',
    '{"status":"A","x":+Infinity}',
    "{'status':'A'}",
    '{"status":"A"}{"status":"B"}',
    '{"status":"A"},{"status":"B"}',
    '{"status":"A"}]}',
    '{"status":"COMPLETED"},{"_end":0}]} junk',
    '[{"status":"A"}]',
    ' \n{"status":"A"}\r\n',
    '\N{ZERO WIDTH NO-BREAK SPACE}{"status":"A"}',
    make_result_json(
        5, properties={"gap": {"value": 1.5e-3, "units": "eV"}, "ok": True}
    ),
]


def classify(body: str) -> tuple:
    try:
        parsed = json.loads(body)
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return "ERROR", "invalid response"
    string_fields = {
        key: value for key, value in parsed.items() if isinstance(value, str)
    }
    return string_fields.get("status", "UNKNOWN"), string_fields.get("error")


def corrupt_text(text: str, rng: random.Random) -> str:
    pos = rng.randrange(len(text))
    replacement = rng.choice(["", "", *'{}[]",:\\ \t\n01.e-+x'])
    return text[:pos] + replacement + text[pos + rng.choice([0, 1, 1, 999]) :]


def test_status_matches_reference_parser_on_corrupted_responses(spark):
    rng = random.Random(1)
    bodies = BODIES + [corrupt_text(body, rng) for body in BODIES for _ in range(400)]
    responses = create_df(
        spark, RESPONSES, [(seq, 1, at(0), body) for seq, body in enumerate(bodies)]
    )
    classified = polling.classify_status(responses).collect()
    assert len(classified) == len(bodies)
    for row in classified:
        assert (row.status, row.message) == classify(bodies[row.seq]), bodies[row.seq]


def test_prefilters_handle_unicode_escapes(spark):
    body = '{"status":"\\u0046AILED","\\u0070roperties":{"a":1}}'
    responses = create_df(spark, RESPONSES, [(1, 1, at(0), body)])
    assert polling.failure_reasons(responses).count() == 1
    assert polling.profile_property_shapes(responses).count() == 1


def test_extracts_properties_and_quarantines_invalid_values(spark):
    content = """{"job_id": 1, "properties": {
        "plain": {"value": 1.5, "units": "eV"}, "no_units": {"value": 1.5, "units": 3},
        "null": {"value": null}, "text": {"value": "-4.5e1"}, "flag": {"value": false},
        "bare": 2, "exponent": 1e3, "true": true, "nan": NaN, "low": -Infinity,
        "huge": 123456789012345678901234567890123456789012,
        "twice": 1, "twice": {"value": 2, "value": 3}, "withdrawn": 1, "withdrawn": "gone",
        "list": {"value": [1, 2]}, "words": {"value": "NaN"}, "padded": {"value": "1 "},
        "suffix": {"value": "1d"}, "object": {"value": {"value": 1}},
        "only_units": {"units": "eV"}, "bare_text": "3.5", "bare_list": [1], "bare_null": null}}"""
    documents = results.parse_result_documents(
        create_df(spark, RESULT_FILES, [("1.json", at(0), content)])
    )
    wrapped = [
        ("plain", 1.5, "eV"),
        ("no_units", 1.5, None),
        ("null", None, None),
        ("text", -45.0, None),
        ("flag", 0.0, None),
        ("twice", 3.0, None),
    ]
    scalars = dict(
        bare=2, exponent=1e3, true=1, nan=NAN, low=-INF, huge=1.23456789012e41
    )
    assert_rows_equal(
        results.extract_properties(documents, []),
        [(*row, False) for row in wrapped]
        + [(k, float(v), None, True) for k, v in scalars.items()],
    )
    assert_rows_equal(results.extract_properties_strict(documents, []), wrapped)
    quarantined_names = {
        row.property_name for row in results.build_quarantine_rows(documents).collect()
    }
    assert quarantined_names == {"list", "words", "padded", "suffix", "object"}


def test_preserves_float_precision(spark):
    rng = random.Random(2)
    expected = {
        str(i): rng.uniform(-1, 1) * 10 ** rng.randint(-25, 25) for i in range(3000)
    }
    files = create_df(
        spark,
        RESULT_FILES,
        [("1.json", at(0), make_result_json(1, properties=expected))],
    )
    properties = results.extract_properties(results.parse_result_documents(files))
    assert_rows_equal(
        properties.select("property_name", "property_value"),
        expected.items(),
        tolerance=0,
    )


def test_deeply_nested_field_does_not_affect_other_fields(spark):
    nested_object = '{"a":' * 950 + "1" + "}" * 950
    nested_array = "[" * 950 + "]" * 950
    properties = (
        f'{{"deep": {nested_object}, "deeper": {{"value": {nested_array}}}, "gap": 2}}'
    )
    contents = [
        f'{{"status": {nested_object}, "properties": {properties}}}',
        "[" * 100_000,
    ]
    files = [
        (f"{job_id}.json", at(0), content) for job_id, content in enumerate(contents)
    ]
    documents = results.parse_result_documents(create_df(spark, RESULT_FILES, files))
    assert_rows_equal(
        documents.select("verdict", "status"), [("ok", None), ("corrupt", None)]
    )
    assert_rows_equal(
        results.extract_properties(documents), [(0, "gap", 2.0, None, True)]
    )


def test_parses_and_validates_job_ids(spark):
    cases = {
        '"007"': 7,
        "42": 42,
        "null": 5,
        '"' + "9" * 18 + '"': 10**18 - 1,
        '"' + "1" * 19 + '"': None,
        **dict.fromkeys(
            ['""', '" 1"', '"1\\n"', '"+1"', '"١"', "-1", "1.0", "1e2", "true", "[1]"]
        ),
    }
    files = [
        (f"{i}/5.json", at(0), f'{{"job_id": {raw_id}}}')
        for i, raw_id in enumerate(cases)
    ]
    calculations = results.extract_calculations(create_df(spark, RESULT_FILES, files))
    expected = [
        (f"{i}/5.json", "bad_id" if job_id is None else "ok", job_id)
        for i, job_id in enumerate(cases.values())
    ]
    assert_rows_equal(calculations.select("path", "verdict", "id"), expected)


def test_parses_and_validates_timestamps(spark):
    cases = {
        "2024-07-01 10:00:00": datetime(2024, 7, 1, 10),
        "2024-07-01T10:00:00.1234567Z": datetime(2024, 7, 1, 10, 0, 0, 123456),
        "2024-07-01T00:10:00+05:45": datetime(2024, 6, 30, 18, 25),
        "2024-07-01 23:59:59.5-00:30": datetime(2024, 7, 2, 0, 29, 59, 500000),
        "2023-02-29 10:00:00": None,
        "2024-07-01 24:00:00": None,
        "2024-07-01 10:00": None,
        "2024-07-01 10:00:00+0100": None,
        "2024-07-01 10:00:00\n": None,
        " 2024-07-01 10:00:00": None,
        "now": None,
        "": None,
    }
    df = create_df(spark, "text string", [(text,) for text in cases])
    assert_rows_equal(df.select("text", parse_time(col("text"))), cases.items())


def test_parses_queue_entries_and_flags_corrupt_files(spark):
    queue_json = '["5", 6, -7, 123456789012345678901234567890, 8.0, 1e2, NaN, "", null, ["9"], "5"]'
    contents = [
        queue_json,
        '["1"] x',
        '["1"],["2"]',
        '["1", ',
        '{"a": 1}',
        '"1"',
        "null",
        "",
        "[]",
    ]
    files = [
        (f"{i}/pending_jobs.json", at(0), content) for i, content in enumerate(contents)
    ]
    files = create_df(spark, RESULT_FILES, files)
    expected_ids = [
        "5",
        "6",
        "-7",
        "123456789012345678901234567890",
        None,
        None,
        None,
        "",
        None,
        None,
        "5",
    ]
    queues = QueueFiles.among(files)
    assert_rows_equal(queues.entries.drop("path"), enumerate(expected_ids))
    corrupt_paths = [(f"{i}/pending_jobs.json",) for i in range(1, 8)]
    assert_rows_equal(
        queues.faults("string").filter("reason = 'corrupt_queue'").select("source"),
        corrupt_paths,
    )
