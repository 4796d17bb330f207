"""Streams started from the command line: a stop ends them between batches, and they resume where they were."""

from __future__ import annotations

import os
import threading
import time

import pytest

from tests.conftest import rows_of
from tillstream import streaming
from tillstream.operators.words import token_counts
from tillstream.sinks.changes import read_snapshot
from tillstream.streaming.__main__ import main


def test_a_stopped_stream_resumes_without_loss_or_repeats(spark, scratch):
    lines = spark.createDataFrame([(f"a b{i % 7} c{i}",) for i in range(600)], "value string")
    lines.repartition(8).write.text(f"{scratch}/lines")
    command = ["word-count", f"{scratch}/lines", f"{scratch}/counts", f"{scratch}/checkpoint", "--files-per-trigger", "1", "--stop-file", f"{scratch}/stop"]
    total = lambda: sum(r["count"] for r in read_snapshot(spark, f"{scratch}/counts", "word string, count bigint").collect())
    thread = threading.Thread(target=main, args=([*command, "--trigger", "0 seconds"],))
    thread.start()
    while not total():
        time.sleep(0.1)
    open(f"{scratch}/stop", "w").close()
    thread.join(60)
    assert not thread.is_alive() and 0 < total() < 1800
    main([*command, "--trigger", "available-now"])
    assert rows_of(read_snapshot(spark, f"{scratch}/counts", "word string, count bigint")) == rows_of(token_counts(lines))


def test_an_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        main(["no-such-job", "a", "b", "c"])


def test_a_few_tasks_look_up_many_files(spark, scratch, monkeypatch):
    os.mkdir(f"{scratch}/landing")
    for i in range(60):
        with open(f"{scratch}/landing/{i}.json", "w") as file:
            file.write('{"InvoiceNumber": "%d", "InvoiceLineItems": [{"ItemCode": "a"}]}\n' % i)
    started = []
    monkeypatch.setattr(streaming, "run_until", lambda query, stop_requested: started.append(streaming.wait(query)))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    main(["invoice-file-flatten", f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint", "--trigger", "available-now", "--state-partitions", "3"])
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(started[0].runId)) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages) <= 4 * spark.sparkContext.defaultParallelism
    assert spark.read.json(f"{scratch}/out").count() == 60
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions
