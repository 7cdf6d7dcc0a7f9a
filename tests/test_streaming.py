"""The incremental list stream: same table as the batch load, restarts add nothing, new files add only theirs."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from flowsurge.plans.report import load_match_report
from flowsurge.sources.ip_lists import kickoff_names
from flowsurge.sources.report_table import create_report_table, read_report_table
from flowsurge.sources.tables import Tables
from flowsurge.streaming.incremental import drain_inbox, incremental_reports


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def drop_file(folder, name, lines, stamp):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    os.utime(path, (stamp, stamp))


def test_stream_matches_batch_and_resumes(spark, data_dir, scratch):
    t = Tables.load(spark, f"{data_dir}/sf0.001")
    names = kickoff_names(t.ip_list_lines)
    valid = sorted(r.file_name for r in names.where("valid").collect())
    invalid = sorted(r.file_name for r in names.where(~F.col("valid")).collect())
    first, later = valid[:3] + invalid[:1], valid[3]
    lines = {n: [r.line for r in t.ip_list_lines.where(F.col("file_name") == n).collect()] for n in valid + invalid}

    inbox, archive = f"{scratch}/inbox", f"{scratch}/archive"
    os.makedirs(inbox)
    base = time.time() - 3600
    for i, name in enumerate(first):
        drop_file(inbox, name, lines[name], base + i)

    table = f"{scratch}/table"
    create_report_table(t.match_ip_traffic, table)

    def run():
        q = incremental_reports(
            spark, lambda: t, inbox, archive, f"{scratch}/checkpoint", f"{scratch}/work", table, files_per_batch=1
        )
        q.awaitTermination()
        return q

    run()
    streamed = rows(read_report_table(spark, table))

    batch_table = f"{scratch}/batch_table"
    create_report_table(t.match_ip_traffic, batch_table)
    batch_lines = t.ip_list_lines.where(F.col("file_name").isin(first))
    assert streamed == rows(load_match_report(spark, t, batch_lines, batch_table))
    assert not [f for f in os.listdir(inbox) if f in first[:-1]]  # committed files were archived

    run()  # restart with nothing new
    assert rows(read_report_table(spark, table)) == streamed

    drop_file(inbox, later, lines[later], time.time())
    run()
    after = rows(read_report_table(spark, table))
    later_ko = names.where(F.col("file_name") == later).first().ko_timestamp
    assert [r for r in after if r[8] != later_ko] == [r for r in streamed if r[8] != later_ko]
    batch_lines = t.ip_list_lines.where(F.col("file_name").isin(first + [later]))
    assert after == rows(load_match_report(spark, t, batch_lines, batch_table))


def test_old_lists_are_read_after_a_restart_and_all_are_archived(spark, data_dir, scratch):
    t = Tables.load(spark, f"{data_dir}/sf0.001")
    inbox, archive, table = f"{scratch}/inbox", f"{scratch}/archive", f"{scratch}/table"
    os.makedirs(inbox)
    create_report_table(t.match_ip_traffic, table)
    names = sorted(r.file_name for r in kickoff_names(t.ip_list_lines).where("valid").collect())[:2]
    for name, age_days in zip(names, (0, 30)):
        drop_file(inbox, name, ["ip", "203.0.113.1"], time.time() - age_days * 86400)
        drain_inbox(spark, lambda: t, inbox, archive, f"{scratch}/checkpoint", f"{scratch}/work", table)
    assert not [f for f in os.listdir(inbox) if f[0] != "."]
    assert sorted(f for f in os.listdir(archive) if f[0] != ".") == names
    assert {r.file_name for r in spark.read.parquet(f"{scratch}/work/received").collect()} == set(names)
