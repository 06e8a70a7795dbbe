"""Streams over landing files."""

import json

from sensorhouse.plans.landing import SILVER_SCHEMA
from sensorhouse.streaming import silver as stream_silver
from tests.events import event


def test_many_small_landing_files_share_tasks_and_state_is_on_disk(spark, tmp_path):
    files = 40 + 5 * spark.sparkContext.defaultParallelism
    (tmp_path / "landing").mkdir()
    for n in range(files):
        line = json.dumps(event(event_id=f"reading-{n}", timestamp="2026-03-04T09:15:00Z"))
        (tmp_path / f"landing/{n}.jsonl").write_text(f"{line}\n\t{line} \nnot json\n")  # made up for this test
    lines = stream_silver.landing_line_stream(spark, str(tmp_path / "landing"))
    silver, bad = str(tmp_path / "silver"), str(tmp_path / "bad")
    queries = stream_silver.start_landing_silver(lines, silver, bad, str(tmp_path / "checkpoints"))
    stream_silver.await_all(queries)

    kept = spark.read.schema(SILVER_SCHEMA).option("recursiveFileLookup", "true").parquet(silver)
    assert kept.count() == kept.where("_source_line = 1").count() == files
    assert spark.read.parquet(bad).count() == files

    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for query in queries for job in tracker.getJobIdsForGroup(str(query.runId))]
    tasks = [tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds]
    assert tasks and max(tasks) < files
    assert "rocksdbCommitFlushLatency" in queries[0].lastProgress["stateOperators"][0]["customMetrics"]


def test_landing_files_are_split_at_every_line_break(spark, tmp_path):
    texts = {"a b+c.jsonl": "one\r\ntwo\r\rfour\n\n", "open.jsonl": "one\n\ttwo", "blank.jsonl": "\n", "empty.jsonl": ""}
    (tmp_path / "landing").mkdir()
    for name, text in texts.items():
        (tmp_path / "landing" / name).write_bytes(text.encode())
    lines = stream_silver.landing_line_stream(spark, str(tmp_path / "landing"))
    query = lines.writeStream.format("memory").queryName("split_lines").trigger(availableNow=True).start()
    stream_silver.await_all([query])
    found = [(r.source_file, r.line_no, r.line) for r in spark.table("split_lines").orderBy("source_file", "line_no").collect()]
    assert found == [
        *[("a b+c.jsonl", n, line) for n, line in enumerate(["one", "two", "", "four", ""], 1)],
        ("blank.jsonl", 1, ""), ("open.jsonl", 1, "one"), ("open.jsonl", 2, "\ttwo"),
    ]
