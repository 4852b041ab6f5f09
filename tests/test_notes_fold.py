"""The closed form of the notes fold equals step-by-step folding, over generated sequences."""

from hypothesis import given, settings, strategies as st

from leadmill.operators.lifecycle import folded_notes
from leadmill.operators.keyed import ordered_concat
from leadmill.functions.text import rstrip_ws, strip_ws

PIECES = st.sampled_from(["", " ", "a", " b", "c ", "\n", " d e ", " x", "y　"])
NOTE = st.lists(PIECES, max_size=3).map("".join)


def serial(stored, notes):
    cur = stored
    for n in notes:
        cur = "\n".join(p for p in [cur, n] if p).strip()
    return cur


@settings(max_examples=60, deadline=None)
@given(stored=NOTE, notes=st.lists(NOTE, max_size=5))
def test_closed_form_equals_fold(spark, stored, notes):
    import pyspark.sql.functions as F
    rows = [(1, i + 1, n) for i, n in enumerate(notes)]
    df = spark.createDataFrame(rows, "lead_id long, seq long, note string")
    parts = (df.select("lead_id", "seq", rstrip_ws("note").alias("_note")).where(strip_ws("_note") != ""))
    joined = ordered_concat(parts, ["lead_id"], "seq", "_note", "f_notes", bucket_width=2)
    first = notes[0] if notes else None
    base = spark.createDataFrame([(1, stored, first, len(notes))], "lead_id long, notes string, first string, n long")
    out = base.join(joined, "lead_id", "left").select(
        folded_notes(F.col("notes"), F.col("first"), F.col("f_notes"), F.col("n")).alias("r")).first()["r"]
    assert out == (serial(stored, notes) if notes else stored)
