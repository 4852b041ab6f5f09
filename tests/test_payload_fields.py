"""Fields of pushed payloads whose JSON values are unusual; the payloads are made up for the tests."""

import pytest

from leadmill.sources.payloads import normalize_payloads


@pytest.mark.parametrize("body, expected", [
    ('{"city":1.50,"meta":{"city":1.5}}', {"city": "1.50"}),
    ('{"meta":{"deep":[{"city":2}]},"city" : 2.0}', {"city": "2.0"}),
    ('{"city":1e3,"context":"a } \\" { \\"city\\": 1000","more":[1,{"city":1000}]}', {"city": "1e3", "context": 'a } " { "city": 1000'}),
    ('{"city":1.0,"city":1.00}', {"city": "1.00"}),
    ('{"city":"007","category":true}', {"city": "007", "category": "true"}),
    ('{"budget":{},"city":[],"context":{},"lead_context":"yes"}', {"budget": 0, "city": "", "context": "yes"}),
    ('{"budget":[ ],"city":"[]","category":"{}"}', {"budget": 0, "city": "[]", "category": "{}"}),
    ('{"budget":[1]}', {"budget": None}),
    (' {"budget":12.0,"city":"a","context":-0.50}', {"is_object": True, "budget": 12, "city": "a", "context": "-0.50"}),
    ('{"budget":0.0} {}', {"is_object": False}),
    (' [{"city":1}]', {"is_object": False}),
])
def test_field_values(spark, body, expected):
    payloads = spark.createDataFrame([(1, "api", "a", body)], "seq long, channel string, actor string, body string").selectExpr("*", "timestamp_ntz'2026-01-01' as received_at")
    row = normalize_payloads(payloads).first()
    assert {name: row[name] for name in expected} == expected
