"""Tests for strict JSON validation. The malformed documents are synthetic."""

from lapforge.functions.json_text import is_json_object
from tests.support import assert_rows, make_df

VALID_JSON_OBJECTS = [
    "{}",
    ' {\n "a": [1, {"b": null}] }\r\n',
    '{"a": 1, "a": 2}',
    '{"a": "\\u00e9 } ]"}',
    '{"a": 1e999}',
]
VALID_JSON_OBJECTS += ['{"__end_of_text":true}', '{"corrupt": "x", "items": []}']
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "5",
    '"text"',
    "[{}]",
    "<html></html>",
    "{} x",
    "{}{}",
    "{},{}",
    "{}}",
    "{}]}",
    '{"a":1},{"__end_of_text":true}]} <html>',
    '{}],"items":[{}',
    "{'a': 1}",
    "{a: 1}",
    '{"a": 1,}',
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": {"b": "raw\nbreak"}}',
    '{"a": {"b": "\\x"}}',
    '{"a": [1 2], "b": 3}',
]


def test_accepts_only_a_single_well_formed_object(spark):
    complete_json = '{"MRData": {"total": "1", "List": [{"key": "value"}, []]}}'
    truncated_texts = [
        complete_json[:length] for length in range(1, len(complete_json))
    ]
    expected = dict.fromkeys(
        [complete_json, *VALID_JSON_OBJECTS], True
    ) | dict.fromkeys([*INVALID_JSON_OBJECTS, *truncated_texts], False)
    df = make_df(spark, "text string", [(text,) for text in expected]).repartition(2)
    assert_rows(df.select("text", is_json_object("text")), expected.items())
