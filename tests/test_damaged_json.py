"""Fuzz tests comparing both JSON readers with Python's parser on corrupted synthetic documents."""

import json
import random

from chartloom import schemas
from chartloom.operators.messages import decode_feed
from chartloom.operators.responses import parse_pages
from tests.support import (
    create_df,
    make_message,
    make_response_body,
    collect_rows,
    make_run_responses,
)

NUM_CASES = 20_000
FRAGMENTS = [
    *"{}[]\",:\\ \t\n\x00-+.eE07x'/é",
    *(
        "null",
        "true",
        "NaN",
        "1e999",
        '""',
        "{}",
        "[]",
        "\\u00e9",
        "\\u0000",
        "/**/",
        "\ufeff",
    ),
]
VALUES = [
    None,
    True,
    0,
    7.0,
    2**31,
    "",
    "7",
    [],
    [None],
    {},
    {"name": None},
    [{"name": "Cy"}],
]


def corrupt_text(text, rng):
    start = rng.randrange(len(text) + 1)
    end = start + rng.choice([0, 0, 1, 1, 2, 9, len(text)])
    return text[:start] + rng.choice(["", *FRAGMENTS]) + text[end:]


def corrupt_value(value, rng):
    if rng.random() < 0.05:
        return rng.choice(VALUES)
    if isinstance(value, dict):
        return {
            key: corrupt_value(v, rng)
            for key, v in value.items()
            if rng.random() > 0.03
        }
    return [corrupt_value(v, rng) for v in value] if isinstance(value, list) else value


def generate_corrupted_copies(text):
    rng = random.Random(0)
    copies = [
        json.dumps(corrupt_value(json.loads(text), rng)) for _ in range(NUM_CASES)
    ]
    return [corrupt_text(copy, rng) if rng.random() < 0.6 else copy for copy in copies]


def try_parse_json(text):
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return None


def has_valid_field(record, key, field_type):
    """Return whether ``record[key]`` exists and is null or a ``field_type``. Integers must fit in 32 bits."""
    if not isinstance(record, dict) or key not in record:
        return False
    value = record[key]
    return (
        value is None
        or type(value) is field_type
        and (field_type is not int or -(2**31) <= value < 2**31)
    )


def expected_message(text):
    record = try_parse_json(text)
    field_types = {
        key: int if data_type == "int" else str
        for key, data_type in schemas.MESSAGE.items()
    }
    if not isinstance(record, dict):
        error = "malformed"
    elif not field_types.keys() <= record.keys():
        error = "missing_key"
    elif not all(
        has_valid_field(record, key, field_type)
        for key, field_type in field_types.items()
    ):
        error = "wrong_type"
    elif len(record["country"] or "") > 10:
        error = "too_long"
    else:
        return (*map(record.get, field_types), None)
    return (*[None] * len(field_types), error)


def is_valid_item(item):
    optional_fields = {"name": str, "duration_ms": int, "artists": list, "album": dict}
    return (
        has_valid_field(item, "id", str)
        and all(
            has_valid_field(item, key, field_type)
            for key, field_type in optional_fields.items()
            if key in item
        )
        and (
            not item.get("artists") or has_valid_field(item["artists"][0], "name", str)
        )
        and (not item.get("album") or has_valid_field(item["album"], "name", str))
    )


def is_valid_page(text):
    body = try_parse_json(text)
    if not (
        has_valid_field(body, "tracks", dict)
        and has_valid_field(body["tracks"], "items", list)
    ):
        return False
    items = body["tracks"]["items"]
    return items is not None and all(
        item is None or is_valid_item(item) for item in items
    )


def test_message_decoding_matches_python_reference(spark):
    texts = generate_corrupted_copies(make_message(extra={"hops": [1, "two"]}).decode())
    messages_df = create_df(
        spark, {"n": "int", "payload": "binary"}, enumerate(map(str.encode, texts))
    )
    decoded_rows = collect_rows(decode_feed(messages_df).drop("payload"))
    for text, actual in zip(texts, decoded_rows, strict=True):
        assert actual[1:] == expected_message(text), text


def test_page_validation_matches_python_reference(spark):
    item = {
        "id": "a",
        "name": "A",
        "artists": [{"name": "Ann"}, {"name": "Bo"}],
        "explicit": [1],
    }
    texts = generate_corrupted_copies(
        make_response_body({**item, "album": {"name": "One"}, "duration_ms": 5}, None)
    )
    pages_df = parse_pages(
        create_df(spark, schemas.SEARCH_RESPONSES, make_run_responses(*texts))
    )
    for text, (_, error) in zip(
        texts, collect_rows(pages_df, "query_idx", "error"), strict=True
    ):
        assert (error is None) == is_valid_page(text), text


def test_pathological_json_is_flagged_without_failing_the_job(spark):
    values = [
        "[" * 5_000,
        "9" * 5_000,
        '{"a": 1, "a": 2}',
        "1e99999999999",
        "[" * 900 + "]" * 900,
    ]
    payloads = [(make_message().replace(b"90", value.encode()),) for value in values]
    decoded_df = decode_feed(create_df(spark, {"payload": "binary"}, payloads))
    assert all(error for (error,) in collect_rows(decoded_df, "error"))
    bodies = [
        make_response_body({"id": "a", "album": 90}).replace("90", value)
        for value in values
    ]
    pages_df = parse_pages(
        create_df(spark, schemas.SEARCH_RESPONSES, make_run_responses(*bodies))
    )
    assert all(error for (error,) in collect_rows(pages_df, "error"))


def test_json_injection_cannot_escape_wrapper_array(spark):
    injections = [
        '@],"x":[1',
        '],"documents":[@',
        '1],"documents":[{},@',
        "@,{}]}",
        "@]}",
        "@,@",
    ]
    injections += ['@,{"_seal":"0"}],"x":[1', '{}],"documents":[{"_seal":null},@']
    payloads = [
        (template.encode().replace(b"@", make_message()),) for template in injections
    ]
    decoded_df = decode_feed(create_df(spark, {"payload": "binary"}, payloads))
    bodies = [template.replace("@", make_response_body("a")) for template in injections]
    pages_df = parse_pages(
        create_df(spark, schemas.SEARCH_RESPONSES, make_run_responses(*bodies))
    )
    assert (
        collect_rows(decoded_df, "error")
        == collect_rows(pages_df, "error")
        == [("malformed",)] * len(injections)
    )


def test_tolerates_duplicate_and_unknown_keys_in_new_session(spark):
    nested_object = {"name": "Ann", "x": 1, "y": {"x": 1, "y": 2}, "_seal": [1]}
    item = {
        "id": "a",
        "album": nested_object,
        "artists": [nested_object, nested_object],
    }
    body = json.dumps({"_seal": {}, "tracks": {"items": [item]}})
    responses = make_run_responses(body.replace('"y"', '"x"'))
    pages_df = parse_pages(
        create_df(spark.newSession(), schemas.SEARCH_RESPONSES, responses)
    )
    assert collect_rows(pages_df, "error", "hits.album_name") == [(None, ["Ann"])]
