"""Micro-batch jobs over a table split into files, stopped and restarted: equal to the batch jobs."""

import os
import shutil
import tempfile
from collections import defaultdict
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from leadmill.plans import intake_jobs as J, lifecycle_jobs as LJ
from leadmill.sources.tables import TABLES
from leadmill.streaming.command_stream import CommandStream
from leadmill.streaming.common import committed_batches
from leadmill.streaming.dedup_stream import DedupStream
from leadmill.streaming.intake_stream import IntakeStream
from leadmill.streaming.session_stream import SessionStream


def split_folder(source: str, table: str, parts: int) -> tuple[str, list[str]]:
    """A table folder whose ``table`` is a directory of ``parts`` files in seq order (others linked).

    The last file also repeats the first file's final row, as a redelivery would.
    """
    folder = tempfile.mkdtemp(prefix="leadmill-stream-test-")
    for t in TABLES:
        if t != table:
            os.symlink(os.path.join(source, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    data = pq.read_table(os.path.join(source, f"{table}.parquet")).sort_by("seq")
    staged = os.path.join(folder, "staged")
    os.makedirs(staged)
    step = -(-data.num_rows // parts)
    files = []
    for i in range(parts):
        chunk = data.slice(i * step, step)
        if i == parts - 1:
            chunk = pa.concat_tables([data.slice(step - 1, 1), chunk])
        path = os.path.join(staged, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        files.append(path)
    os.makedirs(os.path.join(folder, f"{table}.parquet"))
    return folder, files


def release(folder: str, table: str, files: list[str]) -> None:
    """Make staged files visible to the stream, in order: the file source reads by modification time."""
    for f in files:
        target = os.path.join(folder, f"{table}.parquet", os.path.basename(f))
        shutil.copyfile(f, target)
        stamp = 1_700_000_000 + 10 * int(os.path.basename(f).split("-")[1].split(".")[0])
        os.utime(target, (stamp, stamp))


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 1, 0, 2)])
def test_intake_stream_restart_equals_batch(spark, root, order):
    folder, files = split_folder(root, "intake_payloads", 4)
    state = tempfile.mkdtemp(prefix="leadmill-state-")
    for i in order:  # a run for each file, so that later files may hold earlier payloads
        release(folder, "intake_payloads", [files[i]])
        job = IntakeStream(spark, folder, state)
        job.run()
    streamed = job.outcomes().drop("channel")
    assert same(streamed, J.json_lead_intake(spark, root))
    counts = {r["channel"]: r for r in job.counts().collect()}
    batch = J.json_lead_intake(spark, root).join(
        spark.read.parquet(os.path.join(root, "intake_payloads.parquet")).dropDuplicates(["seq"])
        .select("seq", "channel"), "seq")
    for ch, r in counts.items():
        assert r["deliveries"] == batch.where(f"channel = '{ch}'").count()
        assert r["created"] == batch.where(f"channel = '{ch}' and outcome = 'created'").count()
        assert r["deliveries"] == r["created"] + r["duplicates"] + r["errors"]
    created = {r.lead_id for r in batch.where("outcome = 'created'").collect()}
    assert {r.id for r in job.rows("leads").collect()} == created == {r.lead_id for r in job.rows("tasks").collect()}
    assert job.rows("tasks").count() == len(created) == job.rows("audit").count()


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_dedup_stream_equals_batch(spark, root, order):
    folder, files = split_folder(root, "intake_payloads", 3)
    state = tempfile.mkdtemp(prefix="leadmill-state-")
    for i in order:  # each file is seen by a run of its own, the later ones restart from the checkpoint
        release(folder, "intake_payloads", [files[i]])
        DedupStream(spark, folder, state).run()
    decided = DedupStream(spark, folder, state).results().collect()
    assert sorted(map(str, decided)) == sorted(map(str, J.dedup_reject(spark, root).collect()))


def test_command_stream_restart_equals_batch(spark, root):
    folder, files = split_folder(root, "lead_commands", 3)
    state = tempfile.mkdtemp(prefix="leadmill-state-")
    release(folder, "lead_commands", files[:1])
    CommandStream(spark, folder, state).run()
    release(folder, "lead_commands", files[1:])
    job = CommandStream(spark, folder, state)
    job.run()
    got = job.snapshot().select("id", "status", "notes", "owner", "outreach_status", "workflow_state",
                                "next_action", "attachment_name", "updated_at")
    assert same(got, LJ.lead_command_apply(spark, root))
    tasks = {r["id"]: r for r in job.task_snapshot().collect()}
    for r in LJ.close_tasks(spark, root).collect():
        assert tasks[r["id"]]["status"] == r["status"]
        assert tasks[r["id"]]["first_close_seq"] == r["first_close_seq"]
    for r in LJ.reschedule_tasks(spark, root).collect():
        assert tasks[r["id"]]["due_date"] == r["due_date"]
    for r in LJ.apply_assignment(spark, root).collect():
        assert tasks[r["task_id"]]["owner"] == r["task_owner"], r


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_operator_sessions(spark, root, order):
    folder, files = split_folder(root, "lead_commands", 3)
    state = tempfile.mkdtemp(prefix="leadmill-state-")
    for i in order:
        release(folder, "lead_commands", [files[i]])
        SessionStream(spark, folder, state).run()
    times = defaultdict(list)
    for r in spark.read.parquet(os.path.join(root, "lead_commands.parquet")).select("seq", "actor", "issued_at").distinct().collect():
        times[r.actor].append(r.issued_at)
    expected = set()
    for actor, own in times.items():
        own.sort()
        opens = [0, *(i for i in range(1, len(own)) if own[i] - own[i - 1] > timedelta(minutes=60)), len(own)]
        expected |= {(actor, own[a], own[b - 1], b - a) for a, b in zip(opens, opens[1:])}
    found = SessionStream(spark, folder, state).sessions().collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


@pytest.mark.parametrize("size, batches", [(1 << 20, 1), (1, 3)])
def test_a_backlog_of_small_files_is_taken_together(spark, size, batches):
    folder, files = split_folder(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "lead_commands", 3)
    release(folder, "lead_commands", files)
    job = SessionStream(spark, folder, tempfile.mkdtemp(prefix="leadmill-state-"))
    job.run(size)
    assert len(committed_batches(spark, job.state, "hours")) == batches
    # The last file delivers one command again.
    seqs = spark.read.parquet(os.path.join(folder, "lead_commands.parquet")).select("seq").distinct().count()
    assert job.sessions().groupBy().sum("commands").first()[0] == seqs
