"""Tests for response classification and payload cleaning. The corrupted bodies are synthetic."""

import json
from random import Random

import pytest

from playshelf.operators import payloads
from playshelf.plans.cleaning import jobs
from playshelf.sources.warehouse import Warehouse
from tests.rows import make_input_df, make_response, write_tables
from tests.support import physical_plan, run_duckdb_query, collect_sorted_tuples

CLASSIFICATION_CASES = [
    (None, '{"a": 1}', "http_error"),
    (400, '{"a": 1}', "http_error"),
    (399, '{"a": 1}', "valid"),
    (200, None, "unparseable"),
    (200, " ", "unparseable"),
    (200, '{"a": 1', "unparseable"),
    (200, '{"a": 1} tail', "unparseable"),
    (200, '{"a": 1}]}', "unparseable"),
    (200, '{"a": 1},{"a": 1}', "unparseable"),
    (200, '{"a": 1,}', "unparseable"),
    (200, "{'a': 1}", "unparseable"),
    (200, '{"a": NaN}', "unparseable"),
    (200, '{"a": "\\q"}', "unparseable"),
    (200, '{"tags": {"a": tru}, "b": 1}', "unparseable"),
    (200, "[]", "not_object"),
    (200, '[{"a": 1}]', "not_object"),
    (200, "null", "not_object"),
    (200, '"{}"', "not_object"),
    (200, " { }\n", "empty"),
    (200, '{"appid": 999999}', "placeholder"),
    (200, '{"appid": 9.99999e5}', "placeholder"),
    (200, '{"appid": "999999"}', "valid"),
    (200, '{"APPID": 999999}', "valid"),
    (200, '{"data": {"appid": 999999}}', "valid"),
    (200, '{"appid": null}', "valid"),
    (200, '{"_seal": [1], "broken": 1}', "valid"),
]

CONVERSION_CASES = [
    (
        '{"a": 1}',
        {"positive": 0, "name": None, "owners": None, "min_owners": 0, "max_owners": 0},
    ),
    (
        '{"a": 1}',
        {"genre": [], "tags": [], "languages": [], "price": 0.0, "discount": 0.0},
    ),
    ('{"ccu": null, "negative": -4}', {"ccu": None, "negative": -4}),
    ('{"\\u0063cu": 9223372036854775807}', {"ccu": 2**63 - 1}),
    (
        '{"developer": "", "publisher": [ ]}',
        {"developer": "Unknown", "publisher": "Unknown"},
    ),
    (
        '{"developer": "0", "publisher": 0.00}',
        {"developer": "0", "publisher": "Unknown"},
    ),
    (
        '{"developer": true, "score_rank": false}',
        {"developer": "true", "score_rank": "N/A"},
    ),
    ('{"name": 1.0, "score_rank": 98}', {"name": "1.0", "score_rank": "98"}),
    ('{"name": {"b": 1, "a": [null]}}', {"name": '{"b":1,"a":[null]}'}),
    ('{"name": "caf\\u00e9 \\ud83c\\udf19"}', {"name": "café 🌙"}),
    ('{"owners": "20,000 .. 50,000"}', {"min_owners": 20_000, "max_owners": 50_000}),
    (
        '{"owners": " 5,000 "}',
        {"owners": " 5,000 ", "min_owners": 5000, "max_owners": 5000},
    ),
    ('{"owners": "3 .. 2 .. junk"}', {"min_owners": 3, "max_owners": 2}),
    ('{"price": "1999", "initialprice": 250}', {"price": 19.99, "initialprice": 2.5}),
    (
        '{"price": "Free to Play", "initialprice": null}',
        {"price": 0.0, "initialprice": 0.0},
    ),
    ('{"price": " -1.5e2 ", "discount": ".5"}', {"price": -1.5, "discount": 0.5}),
    ('{"discount": "", "genre": 0}', {"discount": 0.0, "genre": []}),
    ('{"genre": "B, A,, B ,"}', {"genre": ["B", "A", "", "B", ""]}),
    ('{"genre": " ", "languages": " , "}', {"genre": [""], "languages": []}),
    (
        '{"languages": "\\u00a0Old  Norse\\t ,\\u3000,x\\n"}',
        {"languages": ["Old  Norse", "x"]},
    ),
    (
        '{"tags": {"Zoo": 1, "ÉLAN": 2, "zoo": null, "": 3}}',
        {"tags": ["", "zoo", "élan"]},
    ),
    ('{"tags": ["a"]}', {"tags": []}),
    ('{"tags": "{\\"a\\": 1}"}', {"tags": []}),
]

MALFORMED_CASES = [
    ('{"owners": null}', ["owners"]),
    ('{"owners": 5}', ["owners"]),
    ('{"owners": "1 .. "}', ["owners"]),
    ('{"owners": "1..2"}', ["owners"]),
    ('{"owners": "9223372036854775808"}', ["owners"]),
    ('{"price": "", "initialprice": "12d"}', ["initialprice", "price"]),
    ('{"price": false, "discount": "NaN"}', ["discount", "price"]),
    ('{"price": "free to play", "discount": true}', ["discount", "price"]),
    ('{"genre": ["Action"], "languages": 3}', ["genre", "languages"]),
    ('{"ccu": "5", "positive": 1.0, "negative": 1e2}', ["ccu", "negative", "positive"]),
    ('{"median_2weeks": 9223372036854775808}', ["median_2weeks"]),
]


@pytest.fixture(scope="module")
def flattened(spark):
    cases = [case[:2] for case in CLASSIFICATION_CASES] + [
        (200, body) for body, _ in CONVERSION_CASES + MALFORMED_CASES
    ]
    responses = [
        make_response(n, 1, body, status) for n, (status, body) in enumerate(cases)
    ]
    rows = payloads.flatten(
        make_input_df(spark, "detail_responses", responses)
    ).collect()
    return {(row.http_status, row.body): row for row in rows}


@pytest.mark.parametrize("status, body, verdict", CLASSIFICATION_CASES)
def test_response_classification(flattened, status, body, verdict):
    assert flattened[status, body].verdict == verdict


@pytest.mark.parametrize("body, attributes", CONVERSION_CASES)
def test_field_conversion(flattened, body, attributes):
    record = flattened[200, body]
    assert record.is_clean
    assert {name: record[name] for name in attributes} == attributes


@pytest.mark.parametrize("body, keys", MALFORMED_CASES)
def test_malformed_fields_are_flagged_without_changing_classification(
    flattened, body, keys
):
    record = flattened[200, body]
    assert (record.verdict, record.malformed, record.is_clean) == ("valid", keys, False)


def test_fuzzed_bodies_parse_if_and_only_if_valid_json(spark):
    rng, bodies = Random(0), []
    valid_body = '{"name": "a\\"b", "ccu": -1.5e3, "tags": {"x": [1, null]}, "other": [{"y": true}]}'
    for _ in range(5000):
        body = valid_body
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(body) + 1)
            replacement = rng.choice(["", *'{}[]",:\\ 0e.-\t/'])
            body = body[:offset] + replacement + body[offset + rng.randint(0, 2) :]
        bodies.append(body)

    def is_json(text: str) -> bool:
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    responses = make_input_df(
        spark, "detail_responses", [make_response(1, 1, body) for body in bodies]
    )
    verdicts = payloads.flatten(responses).select("body", "verdict").collect()
    assert [
        body
        for body, verdict in verdicts
        if is_json(body) == (verdict == "unparseable")
    ] == []


def test_flatten_parses_once_without_python_udf_or_shuffle(spark):
    responses = spark.range(1).selectExpr("200 AS http_status", "string(id) AS body")
    plan = physical_plan(payloads.flatten(responses).filter("is_clean"))
    assert plan.count("from_json(") == 1
    assert "Python" not in plan and "Exchange" not in plan


def test_rejected_payloads_are_stored_with_reasons(spark, tmp_path, store):
    bodies = ['{"name": "ok"}', "<html>", '{"price": "soon"}']
    responses = [make_response(n, 1, body) for n, body in enumerate(bodies)]
    records = jobs.clean_records(
        spark, write_tables(tmp_path, detail_responses=responses), store
    )
    assert collect_sorted_tuples(records, "name") == [("ok",)]
    rejects = Warehouse(spark, store).find("rejected/payloads").read()
    assert collect_sorted_tuples(rejects, "verdict", "malformed", "body") == [
        ("unparseable", [], bodies[1]),
        ("valid", ["price"], bodies[2]),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_raw_archive_returns_every_valid_payload_unchanged(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    checked_responses = run_duckdb_query("checked_responses", data_dir).to_pylist()
    archived = jobs.raw_archive_write(spark, data_dir).collect()

    def canonicalize(row, payload_json: str) -> tuple:
        return (
            row["appid"],
            row["load_date"],
            json.dumps(json.loads(payload_json), sort_keys=True),
        )

    expected = [
        canonicalize(row, row["body"])
        for row in checked_responses
        if row["verdict"] == "valid"
    ]
    assert sorted(canonicalize(row, row.data) for row in archived) == sorted(expected)
    for row in archived:
        payload = json.loads(row.data)
        name = payload.get("name")
        assert row.data_keys == sorted(payload)
        assert name == (
            row.name if isinstance(name, str | None) else json.loads(row.name)
        )


def test_archive_envelope_is_single_line_with_explicit_null_name(
    spark, tmp_path, store
):
    data_dir = write_tables(
        tmp_path, detail_responses=[make_response(1, 5, '{\r\n"a": "x\\ny"\n}')]
    )
    jobs.raw_archive_write(spark, data_dir, store)
    (archived,) = Warehouse(spark, store).raw().read().collect()
    envelope = {
        "appid": 5,
        "name": None,
        "data": {"a": "x\ny"},
        "load_date": "2025-10-24",
    }
    assert json.loads(archived.line) == envelope
