"""Values of the intake's side outputs and of small reports, against plain loops over the tables."""

import pytest
from leadmill.plans import import_jobs as I


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns or df.columns) for r in df.collect()), key=repr)


def test_header_check_and_import_history(spark, root):
    required = ["source", "category", "city", "context", "budget"]
    for r in I.csv_header_check(spark, root).collect():
        assert r.missing == [c for c in required if c not in r.header] and r.passes == (not r.missing)
        assert r.error == (None if r.passes else "CSV must include source, category, city, context, budget columns.")
    newest = sorted(I.import_summary(spark, root).collect(), key=lambda r: (r.created_at, r.upload_id), reverse=True)[:10]
    assert [(r.position, r.upload_id, r.summary) for r in sorted(I.import_history(spark, root).collect(), key=lambda r: r.position)] == [
        (i, r.upload_id, r.summary) for i, r in enumerate(newest, 1)]
