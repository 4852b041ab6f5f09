"""CSV import and feed discovery against the serial model."""

import pytest
from leadmill.plans import import_jobs as IJ
from leadmill.sources.csv_uploads import parse_csv_text


@pytest.fixture(scope="module", params=["root", "odd_root"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_import_summary_totals(spark, folder):
    for r in IJ.import_summary(spark, folder).collect():
        if r["total_rows"] == 0 and r["error_count"] == 1:
            continue
        assert r["total_rows"] == r["created_count"] + r["duplicate_count"] + r["error_count"]
        assert r["summary"] == f"{r['created_count']} created, {r['duplicate_count']} duplicates, {r['error_count']} errors"


def test_csv_text_parsing_edge_cases():
    # Made-up file text for the test: BOM, CRLF, quoted comma/newline, blank line, short and long rows.
    text = '\ufeffsource, category ,city,context,budget\r\nA,"B, c",T,"x\ny",5\r\n\r\nA,B\r\nA,B,C,D,E,F\r\n'
    header, recs = parse_csv_text(text)
    assert header == ["source", "category", "city", "context", "budget"]
    assert [n for n, _ in recs] == [2, 3, 4]
    assert recs[0][1]["category"] == "B, c" and recs[0][1]["context"] == "x\ny"
    assert recs[1][1]["city"] == "" and recs[2][1]["budget"] == "E"
    assert parse_csv_text("") == ([], [])


def test_feed_summary_balances(spark, folder):
    for r in IJ.feed_summary(spark, folder).collect():
        assert r["processed"] == r["created"] + len(r["errors"])
        assert r["processed"] <= 10
