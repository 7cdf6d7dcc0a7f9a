"""Fixture calendar: league kick-offs, their windows and their game weeks.

The calendar is tiny next to the flows (a few hundred matches a season), so
everything derived from it is broadcast into the flow-side plans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsurge.functions import columns as C

LEAGUE = "PL"
DEFAULT_SEASON = "2025-2026"

# Detection window around a kick-off slot k: slots k-6 to k+20 inclusive
# (30 minutes before to 105 minutes after), clipped to the day.
DETECT_BEFORE_SLOTS = 6
DETECT_AFTER_SLOTS = 20

# Report analysis window: 90 minutes before to 110 minutes after kick-off.
WINDOW_BEFORE_MINUTES = 90
WINDOW_AFTER_MINUTES = 110


def season_fixtures(fixtures: DataFrame, season: str = DEFAULT_SEASON) -> DataFrame:
    """League fixtures of one season, compared exactly; repeats and unscheduled matches stay."""
    return fixtures.where((F.col("season") == season) & (F.col("type") == LEAGUE))


def league_kickoffs(fixtures: DataFrame, season: str | None = DEFAULT_SEASON) -> DataFrame:
    """Distinct non-NULL league kick-offs (`ko_timestamp`), of one season or of all when `season` is None."""
    league = fixtures.where(F.col("type") == LEAGUE)
    if season is not None:
        league = league.where(F.col("season") == season)
    return (
        league.where(F.col("match_time_utc").isNotNull())
        .select(F.col("match_time_utc").alias("ko_timestamp"))
        .distinct()
    )


def distinct_kickoffs(fixtures: DataFrame, season: str = DEFAULT_SEASON) -> DataFrame:
    """One row per league kick-off with its date, 'HH:mm:ss' time and number of distinct matches."""
    league = season_fixtures(fixtures, season).where(F.col("match_time_utc").isNotNull())
    return league.groupBy(F.col("match_time_utc").alias("ko_timestamp")).agg(
        F.count_distinct("match_id").alias("n_matches")
    ).select(
        "ko_timestamp",
        C.utc_date("ko_timestamp").alias("date"),
        C.time_of_day_text("ko_timestamp").alias("ko_time"),
        "n_matches",
    )


def kickoff_slots(kickoffs: DataFrame) -> DataFrame:
    """Each kick-off's day, slot and detection window of slots, clipped to the day."""
    slot = C.slot_of_day("ko_timestamp")
    return kickoffs.select(
        "ko_timestamp",
        C.utc_date("ko_timestamp").alias("bf_date"),
        slot.alias("slot"),
        F.greatest(slot - DETECT_BEFORE_SLOTS, F.lit(0)).alias("first_slot"),
        F.least(slot + DETECT_AFTER_SLOTS, F.lit(C.SLOTS_PER_DAY - 1)).alias("last_slot"),
    )


def analysis_window(kickoffs: DataFrame) -> DataFrame:
    """Each kick-off's analysis window [KO - 90 min, KO + 110 min) and the partitions it touches."""
    start = F.col("ko_timestamp") - C.minutes(WINDOW_BEFORE_MINUTES)
    end = F.col("ko_timestamp") + C.minutes(WINDOW_AFTER_MINUTES)
    return kickoffs.select(
        "ko_timestamp",
        start.alias("window_start"),
        end.alias("window_end"),
        C.utc_date(start).alias("first_partition"),
        C.utc_date(end).alias("last_partition"),
    )


def list_names(kickoffs: DataFrame) -> DataFrame:
    """Address-list file name of each kick-off."""
    return kickoffs.select("ko_timestamp", C.list_name("ko_timestamp").alias("list_name"))


def match_day_gate(days: DataFrame, fixtures: DataFrame, season: str = DEFAULT_SEASON) -> DataFrame:
    """Candidate days (`bf_date`) that hold at least one league kick-off, with how many."""
    per_day = (
        league_kickoffs(fixtures, season)
        .groupBy(C.utc_date("ko_timestamp").alias("bf_date"))
        .agg(F.count("*").alias("n_kickoffs"))
    )
    return days.select("bf_date").distinct().join(per_day, "bf_date", "inner")


def flow_days(flows: DataFrame, among: list | None = None) -> DataFrame:
    """Distinct UTC start days of the flows, optionally only those in `among`.

    With `among`, the days become ranges on `first_switched` that the Parquet
    scan can use to skip row groups and files of other days.
    """
    if among is not None:
        ranges = [
            (F.col("first_switched") >= F.lit(f"{d.isoformat()} 00:00:00+00:00").cast("timestamp"))
            & (F.col("first_switched") < F.lit(f"{(d + dt.timedelta(days=1)).isoformat()} 00:00:00+00:00").cast("timestamp"))
            for d in sorted(set(among))
        ]
        cond = F.lit(False)
        for r in ranges:
            cond = cond | r
        flows = flows.where(cond)
    return flows.select(C.utc_date("first_switched").alias("bf_date")).distinct()


def kickoff_dates(fixtures: DataFrame, season: str | None = DEFAULT_SEASON) -> list:
    """UTC dates of a season's league kick-offs (a few hundred at most)."""
    rows = league_kickoffs(fixtures, season).select(C.utc_date("ko_timestamp").alias("d")).distinct().collect()
    return sorted(r.d for r in rows)


def free_days(fixtures: DataFrame, first: dt.date, last: dt.date) -> list[dt.date]:
    """Days from `first` to `last` on which no fixture of any competition kicks off."""
    busy = {r.day for r in fixtures.select(C.utc_date("match_time_utc").alias("day")).distinct().collect()}
    days = (first + dt.timedelta(days=n) for n in range((last - first).days + 1))
    return [day for day in days if day not in busy]


def sort_by_time(fixtures: DataFrame, season: str = DEFAULT_SEASON) -> DataFrame:
    """One season's league fixtures with `date_rank`: dense rank of date, newest first.

    The ranking window has no partition key, but the input is one season of a
    fixture calendar (a few hundred rows), so one task is enough.
    """
    league = season_fixtures(fixtures, season)
    w = Window.orderBy(F.col("date").desc())
    return league.select(
        "match_id",
        "date",
        "match_time_utc",
        F.when(F.col("date").isNotNull(), F.dense_rank().over(w)).alias("date_rank"),
    )


def game_weeks(kickoffs: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Season and game week of each kick-off, with `n_pairs`, the number of distinct pairs found.

    A kick-off with `n_pairs` other than 1 is ambiguous or unknown; see
    `season_game_week` for the failing variant.
    """
    pairs = (
        fixtures.where(F.col("type") == LEAGUE)
        .select(F.col("match_time_utc").alias("ko_timestamp"), "season", "game_week")
        .distinct()
    )
    ko = kickoffs.select("ko_timestamp").distinct()
    return (
        ko.join(pairs, "ko_timestamp", "left")
        .groupBy("ko_timestamp")
        .agg(
            F.count("season").alias("n_pairs"),
            F.min(F.struct("season", "game_week")).alias("pair"),
        )
        .select("ko_timestamp", "pair.season", "pair.game_week", "n_pairs")
    )


def season_game_week(kickoffs: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Season and game week of each kick-off; evaluating a row with none or several pairs fails.

    The check sits inside the output columns, so it cannot be pruned away.
    """
    gw = game_weeks(kickoffs, fixtures)
    bad = F.col("n_pairs") != 1
    err = F.raise_error(
        F.format_string("kick-off %s has %d season/game-week pairs, expected one", F.col("ko_timestamp").cast("string"), F.col("n_pairs"))
    )
    return gw.select(
        "ko_timestamp",
        F.when(bad, err.cast("string")).otherwise(F.col("season")).alias("season"),
        F.when(bad, err.cast("int")).otherwise(F.col("game_week")).alias("game_week"),
    )


def check_game_weeks(kickoffs: DataFrame, fixtures: DataFrame) -> None:
    """Raise ValueError naming the kick-offs that have no or several season/game-week pairs."""
    bad = game_weeks(kickoffs, fixtures).where(F.col("n_pairs") != 1).collect()
    if bad:
        names = ", ".join(f"{r.ko_timestamp} ({r.n_pairs} pairs)" for r in bad)
        raise ValueError(f"kick-offs without a single season and game week: {names}")
