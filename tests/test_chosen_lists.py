"""Reports for chosen list files: all or nothing, exact names, files moved only after the load."""

from __future__ import annotations

import os

import pytest

from flowsurge.plans.report import load_match_report, report_chosen_lists
from flowsurge.sources.ip_lists import kickoff_names
from flowsurge.sources.report_table import create_report_table, read_report_table
from flowsurge.sources.tables import Tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def inbox(spark, data_dir, scratch):
    """Tables, names of valid lists with different kick-offs, and folders with every list as a file."""
    t = Tables.load(spark, f"{data_dir}/sf0.001")
    by_kickoff = {r.ko_timestamp: r.file_name for r in kickoff_names(t.ip_list_lines).where("valid").collect()}
    lines = {}
    for r in t.ip_list_lines.collect():
        lines.setdefault(r.file_name, []).append(r.line)
    os.makedirs(f"{scratch}/lists/old")
    for name, content in lines.items():
        with open(f"{scratch}/lists/{name}", "w", encoding="utf-8") as fh:
            fh.write("\n".join(content))
    create_report_table(t.match_ip_traffic, f"{scratch}/table")
    return t, sorted(by_kickoff.values()), scratch


def files(folder):
    return sorted(name for name in os.listdir(folder) if name[0] != "." and os.path.isfile(f"{folder}/{name}"))


def test_only_chosen_lists_are_reported_and_moved(spark, inbox):
    t, names, scratch = inbox
    chosen, before = names[:2], files(f"{scratch}/lists")
    found = rows(report_chosen_lists(spark, t, f"{scratch}/lists", [*chosen, chosen[0]], f"{scratch}/table", f"{scratch}/done"))
    assert files(f"{scratch}/done") == chosen and files(f"{scratch}/lists") == [n for n in before if n not in chosen]
    create_report_table(t.match_ip_traffic, f"{scratch}/other")
    assert found == rows(load_match_report(spark, t, t.ip_list_lines.where(t.ip_list_lines.file_name.isin(chosen)), f"{scratch}/other"))

    os.rename(f"{scratch}/done/{chosen[0]}", f"{scratch}/lists/{chosen[0]}")  # uploaded again
    assert found == rows(report_chosen_lists(spark, t, f"{scratch}/lists", chosen[:1], f"{scratch}/table", f"{scratch}/done"))


def test_an_unusable_choice_changes_nothing(spark, inbox):
    t, names, scratch = inbox
    before, table = files(f"{scratch}/lists"), rows(read_report_table(spark, f"{scratch}/table"))
    with open(f"{scratch}/lists/old/{names[1]}", "w", encoding="utf-8") as fh:
        fh.write("ip\n")
    same_time = names[2].replace("_UTC", "_+0000") if "_UTC" in names[2] else names[2].replace("_+", "_-")
    for wrong, why in (
        (["ips_20250816_0001_UTC.csv"], "0 files"),
        ([names[1]], "2 files"),
        (["ips_20250816_1400.csv"], "give no kick-off"),
        ([names[2], same_time], "same kick-off" if "_UTC" in names[2] else "0 files"),
    ):
        with pytest.raises(ValueError, match=why):
            report_chosen_lists(spark, t, f"{scratch}/lists", [names[0], *wrong], f"{scratch}/table", f"{scratch}/done")
    assert files(f"{scratch}/lists") == before and not os.path.exists(f"{scratch}/done")
    assert rows(read_report_table(spark, f"{scratch}/table")) == table


def test_an_empty_file_clears_its_kickoff(spark, inbox):
    t, _, scratch = inbox
    ko = t.match_ip_traffic.where("season = '2025-2026'").selectExpr("date_format(ko_timestamp, 'yyyyMMdd_HHmm') AS at", "ko_timestamp").first()
    name = f"ips_{ko['at']}_UTC.csv"
    open(f"{scratch}/lists/{name}", "w", encoding="utf-8").close()
    found = report_chosen_lists(spark, t, f"{scratch}/lists", [name], f"{scratch}/table", f"{scratch}/done")
    assert {r.ko_timestamp for r in found.select("ko_timestamp").distinct().collect()} == {
        r.ko_timestamp for r in t.match_ip_traffic.select("ko_timestamp").distinct().collect()
    } - {ko.ko_timestamp}
