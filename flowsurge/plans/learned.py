"""A detector that learns from uploaded lists which traffic belongs to a match.

Every address with a daily series is described at each kick-off by how its traffic rises, how much
of the day falls into the match, and how busy it is. A logistic regression fitted on earlier match
days turns that into the probability that the address is listed, and ranks the later ones by it.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsurge.functions import columns as C
from flowsurge.operators.scoring import RISE_MIN, rank_within_kickoff, series_kickoffs, sparse_rises
from flowsurge.operators.series import SERIES_KEY, top_talkers
from flowsurge.session import saved

FEATURES = ["rise_count", "highest_rise", "match_share", "match_slots", "match_to_before", "peak_size"]

# Summation order may differ between runs; it must not decide ranks.
SCORE_DECIMALS = 9


def kickoff_features(pivot: DataFrame, slots: DataFrame) -> DataFrame:
    """One row of FEATURES per kick-off and top-talker address of its day: (ko_timestamp, ip, …).

    `pivot` is `traffic_pivot`, `slots` are kick-off windows. All grouping is by series and kick-off, at
    most 288 rows each, and reuses the series' partitioning.
    """
    pairs = series_kickoffs(top_talkers(pivot), slots)
    rises = sparse_rises(pivot, slots).groupBy(*SERIES_KEY, "ko_timestamp").agg(
        F.count_if(C.above("rise", RISE_MIN)).alias("rise_count"), F.max("rise").alias("highest_rise")
    )
    inside = F.col("slot").between(F.col("first_slot"), F.col("last_slot"))
    before = F.col("slot") < F.col("first_slot")
    volume = (
        pairs.join(pivot, SERIES_KEY)
        .groupBy(*SERIES_KEY, "ko_timestamp")
        .agg(
            F.sum("gbps").alias("day"),
            F.max("gbps").alias("peak"),
            F.coalesce(F.sum(F.when(inside, F.col("gbps"))), F.lit(0.0)).alias("match"),
            F.coalesce(F.sum(F.when(before, F.col("gbps"))), F.lit(0.0)).alias("before"),
            (F.count_if(inside) / F.max(F.col("last_slot") - F.col("first_slot") + 1)).alias("match_slots"),
            F.max("first_slot").alias("n_before"),
            F.max(F.col("last_slot") - F.col("first_slot") + 1).alias("n_match"),
        )
    )
    match_mean, before_mean = F.col("match") / F.col("n_match"), F.col("before") / F.greatest("n_before", F.lit(1))
    return volume.join(rises, [*SERIES_KEY, "ko_timestamp"], "left").select(
        "ko_timestamp",
        "ip",
        F.coalesce("rise_count", F.lit(0)).cast("double").alias("rise_count"),
        F.coalesce("highest_rise", F.lit(0.0)).alias("highest_rise"),
        F.coalesce(F.try_divide("match", "day"), F.lit(0.0)).alias("match_share"),
        "match_slots",
        F.coalesce(F.try_divide(match_mean, match_mean + before_mean), F.lit(0.5)).alias("match_to_before"),
        F.log1p("peak").alias("peak_size"),
    )


def training_days(candidates: DataFrame) -> tuple[list, list]:
    """Kick-off dates (UTC) of the candidates: the earliest two thirds, rounded down, and the later ones."""
    days = sorted(r[0] for r in candidates.select(C.utc_date("ko_timestamp")).distinct().collect())
    cut = len(days) * 2 // 3
    return days[:cut], days[cut:]


def fit_detector(training: DataFrame) -> LogisticRegressionModel | float:
    """A model of `listed` from FEATURES; if only one class is there, the share of listed rows (0 without any)."""
    share = training.agg(F.avg(F.col("listed").cast("double"))).first()[0]
    if share in (None, 0.0, 1.0):
        return share or 0.0
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(training.withColumn("label", F.col("listed").cast("double")))
    return LogisticRegression(regParam=0.01, maxIter=50, tol=1e-8).fit(rows)


def listing_probability(candidates: DataFrame, model: LogisticRegressionModel | float) -> DataFrame:
    """Candidates with `score`, the probability of being listed: the model's formula as a column."""
    if isinstance(model, float):
        return candidates.withColumn("score", F.lit(model))
    odds = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients.toArray()):
        odds += F.col(name) * float(weight)
    return candidates.withColumn("score", F.round(1 / (1 + F.exp(-odds)), SCORE_DECIMALS))


def learned_detection(pivot: DataFrame, slots: DataFrame, lists: DataFrame) -> DataFrame:
    """(ko_timestamp, ip, listed, score, rank) of every address at the later kick-offs that have a list.

    `lists` are (ko_timestamp, ip) pairs, ip NULL for an empty list. The model sees only lists of the
    earlier days, so those of the days it scores measure how good it is.
    """
    with_list = slots.join(lists.select("ko_timestamp").distinct(), "ko_timestamp", "left_semi")
    listed = lists.where("ip IS NOT NULL").select("ko_timestamp", "ip", F.lit(True).alias("listed")).distinct()
    candidates = saved(
        kickoff_features(pivot, with_list)
        .join(listed, ["ko_timestamp", "ip"], "left")
        .withColumn("listed", F.coalesce("listed", F.lit(False))),
        "candidates",
    )
    earlier, later = training_days(candidates)
    day = C.utc_date("ko_timestamp")
    scored = listing_probability(candidates.where(day.isin(later)), fit_detector(candidates.where(day.isin(earlier))))
    return rank_within_kickoff(scored.select("ko_timestamp", "ip", "listed", "score"), "score")
