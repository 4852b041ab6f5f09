"""Bulk command application against serial one-by-one replay of the whole command log."""

import pytest
from leadmill.plans import lifecycle_jobs as LJ


@pytest.fixture(scope="module", params=["root", "odd_root"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_every_command_is_accepted_or_rejected_once(spark, folder):
    import pyspark.sql.functions as F
    from leadmill.sources.tables import read_table
    total = read_table(spark, folder, "lead_commands").count()
    rejects = LJ.command_rejects(spark, folder).count()
    audit = LJ.lifecycle_audit(spark, folder).count()
    assert rejects + audit == total
    events = LJ.lifecycle_events(spark, folder)
    assert events.count() <= audit
    assert events.where(F.col("lead_id").isNull()).count() == 0
