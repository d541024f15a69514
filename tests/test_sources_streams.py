"""Upload parsing, the results store and the streaming jobs, including restarts."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime

from tablescope import jobs
from tablescope.plans import runs
from tablescope.streaming import intake, order_profile

SCHEMA = "file_id bigint, file_name string, uploaded_at timestamp, uploader string, content string"


def _files(spark):
    # made-up uploads for the test, including a byte-order mark, CRLF line ends,
    # quoted commas, missing tokens and a blank line
    csv1 = "﻿id,name,score,flag\r\n1,\"Smith, J\",3.5,True\r\n2,NA,,false\r\n\r\n3,Lee,-,TRUE\r\n"
    csv2 = "a,b\n1,2\n1,2\n"
    return spark.createDataFrame(
        [
            (1, "one.csv", datetime(2024, 1, 1), "u", csv1),
            (2, "two.csv", datetime(2024, 1, 2), "u", csv2),
            (3, "sheet.xlsx", datetime(2024, 1, 3), "u", None),
            (4, "notes.CSV", datetime(2024, 1, 4), "u", "x\n1\n"),
        ],
        SCHEMA,
    )


def test_upload_intake_survives_restart(spark):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = _files(spark)
    files.where("file_id <= 2").write.parquet(os.path.join(src, "part1"))
    sink, cp = os.path.join(work, "sink"), os.path.join(work, "cp")
    source_dir = os.path.join(src, "in")
    os.makedirs(source_dir)
    for name in os.listdir(os.path.join(src, "part1")):
        if name.endswith(".parquet"):
            os.rename(os.path.join(src, "part1", name), os.path.join(source_dir, "a-" + name))
    intake.run_upload_intake(spark, source_dir, sink, cp)
    first = intake.intake_results(spark, sink).count()
    files.where("file_id > 2").write.parquet(os.path.join(src, "part2"))
    for name in os.listdir(os.path.join(src, "part2")):
        if name.endswith(".parquet"):
            os.rename(os.path.join(src, "part2", name), os.path.join(source_dir, "b-" + name))
    intake.run_upload_intake(spark, source_dir, sink, cp)
    intake.run_upload_intake(spark, source_dir, sink, cp)
    out = intake.intake_results(spark, sink).collect()
    assert first == 2
    assert sorted(r["file_id"] for r in out) == [1, 2, 3, 4]
    q = intake.quarantined(spark, sink).collect()
    assert sorted(r["file_id"] for r in q) == [3, 4]


def test_order_profile_counts_each_record_once(spark):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame(
        [(1, 2.0, "a"), (2, float("nan"), None), (3, None, "b")], "id bigint, v double, s string"
    )
    df.coalesce(1).write.parquet(src, mode="append")
    sink, cp = os.path.join(work, "sink"), os.path.join(work, "cp")
    order_profile.run_order_profile(spark, src, sink, cp)
    df.coalesce(1).write.parquet(src, mode="append")
    order_profile.run_order_profile(spark, src, sink, cp)
    order_profile.run_order_profile(spark, src, sink, cp)
    res = {r["column"]: r for r in order_profile.profile_result(spark, sink, ["id", "v", "s"], ["id", "v"]).collect()}
    assert res["id"]["rows"] == 6 and res["id"]["mean"] == 2.0
    assert res["v"]["missing_count"] == 4 and res["v"]["n"] == 2
    assert res["s"]["n"] is None and res["s"]["missing_count"] == 2


def test_order_profile_takes_many_files_in_one_batch(spark, tmp_path):
    src, sink, checkpoint = (str(tmp_path / name) for name in ("src", "sink", "checkpoint"))
    spark.range(30).repartition(3).write.parquet(src)
    order_profile.run_order_profile(spark, src, sink, checkpoint)
    assert [name for name in os.listdir(os.path.join(checkpoint, "commits")) if name.isdigit()] == ["0"]
    assert order_profile.profile_result(spark, sink, ["id"], ["id"]).first()["rows"] == 30


def test_small_table_is_scored_but_not_clustered(spark):
    df = spark.createDataFrame([(i, float(i % 7), float(i % 5)) for i in range(30)], "id long, a double, b double")
    row = runs.analysis_run(df, "small", None, key="id")["patterns"].first()
    assert (row["clustering_ran"], row["anomalies_ran"], row["best_k"]) == (False, True, None)


def test_uploads_are_analysed_once(spark, tmp_path):
    files = [(1, "a.csv", "x,y\n1,2\n3,4\n"), (2, "b.xlsx", ""), (3, "c.csv", "x\n")]
    spark.createDataFrame(files, "file_id long, file_name string, content string").write.parquet(
        str(tmp_path / "upload_files.parquet")
    )
    first, again = ({r["file_id"]: r for r in jobs.analyze_uploads(spark, str(tmp_path)).collect()} for _ in "12")
    assert [first[i]["status"] for i in (1, 2, 3)] == ["analyzed", "unsupported", "rejected"]
    assert (first[1]["rows"], first[1]["columns"]) == (2, 2) and first == again
