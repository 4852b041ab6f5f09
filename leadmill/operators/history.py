"""States over time, rebuilt from the command log: who held a lead when, and how much was open.

All computations per lead, owner or contact are split by time or arrival (see ``keyed``), so
one that holds a large share of all rows is worked on by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from leadmill.functions.text import null_as_empty, strip_ws
from leadmill.operators.keyed import prior_max, running_sum
from leadmill.session import cut_lineage

HOUR = 3_600_000_000
FAR_PAST = -(1 << 62)
# Commands of one lead that are ordered in one group.
BUSY = 50_000


def micros(c: Column | str) -> Column:
    """A zone-less timestamp as microseconds."""
    return F.unix_micros((F.col(c) if isinstance(c, str) else c).cast("timestamp"))


def lead_periods(leads: DataFrame, commands: DataFrame) -> DataFrame:
    """Stretches in which neither status nor owner of a lead changes, by arrival of its accepted commands.

    The first period of every lead has its stored status and owner. Each later one names the
    command that started it; commands that change nothing start none. The commands of most leads
    are ordered lead by lead; only leads with more than ``BUSY`` of them are split by arrival.
    """
    op = F.col("op")
    stored = leads.select(F.col("id").alias("lead_id"), F.col("status").alias("stored_status"), F.col("owner").alias("stored_owner"))
    status = F.when(op == "approve", F.lit("Contacted")).when(op == "status", F.col("status"))
    steps = commands.where(op.isin("status", "approve", "assign")).select(
        F.col("target_id").alias("lead_id"), "seq", "actor", "issued_at", status.alias("_status"), F.when(op == "assign", null_as_empty("owner")).alias("_owner"))
    # At most one row for every BUSY commands, so it is broadcast.
    busy = F.broadcast(cut_lineage(steps.groupBy("lead_id").count().where(F.col("count") > BUSY).select("lead_id"), "busy-leads"))
    changes = _changes(steps.join(busy, "lead_id", "left_anti").join(stored, "lead_id")).unionByName(
        _changes_of_busy(steps.join(busy, "lead_id", "left_semi").join(F.broadcast(stored.join(busy, "lead_id", "left_semi")), "lead_id")))
    later = changes.select("lead_id", (F.col("_n") + 1).cast("bigint").alias("period"), "status", "owner", F.col("seq").alias("from_seq"),
                           F.col("_next").alias("to_seq"), F.col("actor").alias("changed_by"), F.col("issued_at").alias("changed_at"))
    first_change = changes.where("_n = 1").select("lead_id", F.col("seq").alias("to_seq"))
    first = stored.join(first_change, "lead_id", "left").select(
        "lead_id", F.lit(1).cast("bigint").alias("period"), F.col("stored_status").alias("status"), F.col("stored_owner").alias("owner"),
        F.lit(None).cast("bigint").alias("from_seq"), "to_seq", F.lit(None).cast("string").alias("changed_by"),
        F.lit(None).cast("timestamp_ntz").alias("changed_at"))
    return first.unionByName(later)


def _changed() -> Column:
    return ~(F.col("status").eqNullSafe(F.col("_old_status")) & F.col("owner").eqNullSafe(F.col("_old_owner")))


def _changes(steps: DataFrame) -> DataFrame:
    """The commands that change their lead, with their number and the seq of the next one; every lead is one group."""
    order = Window.partitionBy("lead_id").orderBy("seq")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumns({f"_old_{c}": F.coalesce(F.last(f"_{c}", ignorenulls=True).over(earlier), f"stored_{c}") for c in ("status", "owner")})
    steps = steps.withColumns({c: F.coalesce(f"_{c}", f"_old_{c}") for c in ("status", "owner")})
    return steps.where(_changed()).select("lead_id", "seq", "actor", "issued_at", "status", "owner", F.row_number().over(order).cast("bigint").alias("_n"),
                                          F.lead("seq").over(order).alias("_next"))


def _changes_of_busy(steps: DataFrame) -> DataFrame:
    """The same for leads whose commands are too many for one group."""
    for field in ("status", "owner"):
        written = F.when(F.col(f"_{field}").isNotNull(), F.struct("seq", F.col(f"_{field}").alias("value")))
        steps = prior_max(steps, ["lead_id"], "seq", written, "_last")
        before = F.coalesce("_last.value", f"stored_{field}")
        steps = steps.withColumns({f"_old_{field}": before, field: F.coalesce(f"_{field}", before)}).drop("_last")
    changes = steps.where(_changed()).withColumns({"_one": F.lit(1), "_back": -F.col("seq")})
    changes = prior_max(running_sum(changes, ["lead_id"], "seq", "_one", "_n"), ["lead_id"], "_back", "_back", "_next")
    return changes.select("lead_id", "seq", "actor", "issued_at", "status", "owner", "_n", (-F.col("_next")).alias("_next"))


def states_at(periods: DataFrame, moments: DataFrame) -> DataFrame:
    """Status and owner of leads after command ``seq``, for rows of ``lead_id`` and ``seq`` (an as-of join)."""
    known = periods.select("lead_id", F.coalesce("from_seq", F.lit(FAR_PAST)).alias("_from"), F.coalesce("to_seq", F.lit(-FAR_PAST)).alias("_to"), "status", "owner")
    return moments.join(known, "lead_id").where("seq >= _from and seq < _to").drop("_from", "_to")


def month_end_counts(leads: DataFrame, commands: DataFrame) -> DataFrame:
    """Leads and their value in each status at the end of every month: month, status, leads, value.

    Months run from the first in which a lead was created to the last. A lead has the status
    written by the latest command by arrival of those issued until then, else its stored one.
    A lead is worked on only in months in which its status changes, so neither leads nor
    commands are repeated for every month.
    """
    month = lambda c: F.trunc(c, "month").alias("month")
    written = F.when(F.col("op") == "approve", F.lit("Contacted")).otherwise(F.col("status"))
    # Commands of a busy lead are summed up per month before they meet.
    last = commands.where(F.col("op").isin("status", "approve")).groupBy(F.col("target_id").alias("lead_id"), month("issued_at")).agg(
        F.max(F.struct("seq", written.alias("status"))).alias("written"))
    known = leads.select(F.col("id").alias("lead_id"), month("created_at"), "status", "budget")
    # What was written before a lead was created counts from its first month on.
    later = last.join(known.withColumnRenamed("month", "_made").drop("status"), "lead_id").withColumn("month", F.greatest("month", "_made")).drop("_made")
    stored = known.withColumn("written", F.struct(F.lit(FAR_PAST).alias("seq"), "status")).drop("status")
    states = stored.unionByName(later).groupBy("lead_id", "month").agg(F.max("written").alias("written"), F.first("budget").alias("budget"))
    order = Window.partitionBy("lead_id").orderBy("month")
    states = states.withColumn("status", F.max("written").over(order)["status"]).withColumn("_old", F.lag("status").over(order))

    gain = lambda status, n: F.struct(F.col(status).alias("status"), F.lit(n).alias("n"), (F.col("budget") * n).alias("value"), F.col("_old").isNull().alias("new"))
    moves = states.where("_old is null or _old != status").select("month", F.inline(F.array(gain("status", 1), gain("_old", -1)))).where("status is not null")
    moves = moves.groupBy("status", "month").agg(F.sum("n").alias("n"), F.sum("value").alias("value"), F.max(F.when(F.col("new"), F.col("month"))).alias("_made"))
    # From here on there is one row for each status and month.
    moves = moves.withColumn("_end", F.max("_made").over(Window.partitionBy())).where("month <= _end")
    by_month = Window.partitionBy("status").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.col("_end"))
    totals = moves.select("status", "month", until.alias("_until"), F.sum("n").over(by_month).alias("leads"), F.sum("value").over(by_month).alias("value"))
    every = F.explode(F.sequence("month", "_until", F.expr("interval 1 month")))
    return totals.where("leads > 0").select(every.alias("month"), "status", "leads", "value")


def open_times(tasks: DataFrame, commands: DataFrame) -> DataFrame:
    """When each task was open, and with whom: rows of owner, start and end (microseconds, null if it still is).

    Commands take effect when they were issued. Of the assignments issued until then, the
    latest by arrival holds, so one that arrived before an earlier-issued one never does.
    """
    closed = commands.where("op = 'close'").groupBy(F.col("target_id").alias("id")).agg(F.min(micros("issued_at")).alias("_closed"))
    assigns = commands.where("op = 'assign'").select(F.col("target_id").alias("lead_id"), "seq", micros("issued_at").alias("_at"), null_as_empty("owner").alias("_to"))
    assigns = prior_max(assigns, ["lead_id"], "_at", "seq", "_higher", HOUR, then="seq")
    valid = assigns.where("_higher is null or seq > _higher")
    valid = valid.groupBy("lead_id", "_at").agg(F.max_by("_to", "seq").alias("_to")).withColumn("_back", -F.col("_at"))
    held = prior_max(valid, ["lead_id"], "_back", "_back", "_next", HOUR).select("lead_id", "_at", (-F.col("_next")).alias("_until"), "_to")
    first = valid.groupBy("lead_id").agg(F.min("_at").alias("_first"))
    tasks = tasks.where("status != 'Closed'").select("id", "lead_id", "owner", micros("created_at").alias("_created")).join(closed, "id", "left")
    stored = tasks.join(first, "lead_id", "left").select("owner", F.col("_created").alias("start"), F.least("_closed", "_first").alias("end"))
    given = tasks.join(held, "lead_id").select(F.col("_to").alias("owner"), F.greatest("_created", "_at").alias("start"), F.least("_closed", "_until").alias("end"))
    return stored.unionByName(given).where("end is null or start < end")


def peaks(times: DataFrame) -> DataFrame:
    """The most rows of each owner that overlap at one moment, and the first such moment (microseconds): owner, peak, at."""
    ends = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))
    changes = times.select("owner", F.inline(ends)).where("at is not null").groupBy("owner", "at").agg(F.sum("change").alias("change"))
    counted = running_sum(changes, ["owner"], "at", "change", "n", HOUR)
    top = F.max(F.struct("n", (-F.col("at")).alias("back"))).alias("top")
    return counted.groupBy("owner").agg(top).select("owner", F.col("top.n").alias("peak"), (-F.col("top.back")).alias("at")).where("peak > 0")


def earlier_requests(leads: DataFrame, days: int = 30) -> DataFrame:
    """Leads whose contact asked for the same kind of service in the ``days`` before: the number of such leads and the latest.

    Requests are counted by two running totals, up to the lead and up to the start of its
    period, so no pairs of leads are made.
    """
    contact = F.lower(strip_ws("contact_info"))
    keys = ["_contact", "_kind"]
    rows = leads.select("id", contact.alias("_contact"), F.lower("category").alias("_kind"), micros("created_at").alias("_at"), "status", "owner").where("_contact != ''")
    rows = prior_max(rows, keys, "_at", F.struct("_at", "id", "status", "owner"), "previous", HOUR, then="id")
    span = days * 24 * HOUR
    rows = rows.withColumn("_since", F.col("_at") - span)
    # A lead counts at its own time; what came before its period is asked for at the moment before.
    asked = rows.select(*keys, "id", F.inline(F.array(F.struct(F.col("_at").alias("at"), F.lit(1).alias("counts")),
                                                      F.struct((F.col("_since") - 1).alias("at"), F.lit(0).alias("counts")))))
    totals = running_sum(asked, keys, "at", "counts", "total", HOUR).groupBy("id").agg(
        (F.max(F.when(F.col("counts") == 1, F.col("total"))) - F.max(F.when(F.col("counts") == 0, F.col("total")))).alias("_within"))
    # Leads of the same moment with this or a higher id are in the first total too.
    moment = running_sum(rows.select(*keys, "_at", "id", F.lit(1).alias("_one")), [*keys, "_at"], "id", "_one", "_place")
    later = moment.join(moment.groupBy(*keys, "_at").agg(F.count("*").alias("_n")), [*keys, "_at"]).select("id", (F.col("_n") - F.col("_place") + 1).alias("_not_before"))
    found = rows.where(F.col("previous._at") >= F.col("_since")).join(totals, "id").join(later, "id")
    return found.select(F.col("id").alias("lead_id"), (F.col("_within") - F.col("_not_before")).alias("earlier_requests"), F.col("previous.id").alias("previous_id"),
                        F.col("previous.status").alias("previous_status"), F.col("previous.owner").alias("previous_owner"),
                        ((F.col("_at") - F.col("previous._at")) / HOUR).alias("hours_since"))
