"""Parsing of event parameter text (made-up parameter lists)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyline.functions.params import has_param, param_double, param_text, parse_event_params

CASES = [
    # (text, readable, transaction_id, value)
    ("[{'key': 'transaction_id', 'value': {'string_value': 'BK1'}}, {'key': 'value', 'value': {'double_value': 200.0}}]",
     True, "BK1", 200.0),
    ('[{"key": "transaction_id", "value": {"string_value": "BK\\u00e9"}}]', True, "BKé", None),
    ("[{'key': 'transaction_id', 'value': {'string_value': \"Chef's\"}}]", True, "Chef's", None),
    ("[{'key': 'transaction_id', 'value': {'string_value': 'say \"hi\" it\\'s'}}]", True, 'say "hi" it\'s', None),
    ("[{'key': 'value', 'value': {'double_value': 1.0}}, {'key': 'value', 'value': {'double_value': 2.0}}]",
     True, None, 2.0),
    ("[{'key': 'value', 'value': {'double_value': 1.0}}, {'key': 'value', 'value': {'int_value': 7}}]",
     True, None, 1.0),
    ("[{'key': 'value', 'value': {'string_value': '863.00'}}]", True, None, 863.0),
    ("[{'key': 'value', 'value': {'string_value': 'n/a'}}]", True, None, None),
    ("[{'key': 'value', 'value': {'int_value': 155}}]", True, None, None),
    ("[{'key': 'value', 'value': {'string_value': ' -1.5e2 '}}]", True, None, -150.0),
    ("[{'key': 'value', 'value': {'string_value': '12d'}}]", True, None, None),
    ("[{'key': 'value', 'value': {'string_value': '0x1p3'}}]", True, None, None),
    ("[{'key': 'value', 'value': {'string_value': 'NaN'}}]", True, None, None),
    ("[] junk]", False, None, None),
    ("[{'key': 'value', 'value': {'int_value': 1}}] [{'key']", False, None, None),
    ("[{'key': 'value', 'value': {'int_value': 1}}], 'more': [1]", False, None, None),
    ("[{'key': 'value', 'value': {'int_value': 1}}], [{'key': 'value', 'value': {'int_value': 1}}]", False, None, None),
    ("[{'key': 'value', 'value': {'int_value': 1}}]], 'more': [[]", False, None, None),
    ("[{'key': 5, 'value': {'int_value': 1}}]", False, None, None),
    ("[{'key': '5', 'value': {'int_value': 1}}]", True, None, None),
    ("[{'key': '5', 'value': {'int_value': 1}}, {'key': true, 'value': {'int_value': 1}}]", False, None, None),
    ("[{'key': '{5', 'value': {'int_value': 1}}, {'key': '-7', 'value': {'string_value': \"it's\"}}]", True, None, None),
    ("[]", True, None, None),
    (" [ ] ", True, None, None),
    ("[{'key': 'transaction_id', 'value': {'string", False, None, None),
    ("{'key': 'transaction_id', 'value': {'string_value': 'BK1'}}", False, None, None),
    ("[{'key': 'transaction_id', 'value': 'BK1'}]", False, None, None),
    ("[{'value': {'string_value': 'BK1'}}]", False, None, None),
    ("[{'key': 'transaction_id', 'value': {'string_value': None}}]", False, None, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, event_params string")
    p = parse_event_params(F.col("event_params"))
    rows = df.select(
        "i",
        p.isNotNull().alias("readable"),
        param_text(p, "transaction_id").alias("tid"),
        param_double(p, "value").alias("value"),
        has_param(p, "value").alias("has_value"),
    ).orderBy("i").collect()
    return rows


@pytest.mark.parametrize("i", range(len(CASES)))
def test_parse_case(parsed, i):
    text, readable, tid, value = CASES[i]
    row = parsed[i]
    assert row.readable == readable, text
    assert row.tid == tid, text
    assert row.value == value, text


def test_unreadable_has_no_params(parsed):
    for case, row in zip(CASES, parsed):
        if not case[1]:
            assert row.has_value is False
