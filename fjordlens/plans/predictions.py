"""What changed from one live prediction to the next, and how well single features rank returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fjordlens.operators.latest import latest_row
from fjordlens.operators.materialize import materialize
from fjordlens.plans.model import unpivot

RUN = ["run_at", "year", "month"]


def prediction_changes(scores: DataFrame, picks: int = 20) -> DataFrame:
    """Every stock scored in a run or the run before, with both scores and ranks.

    ``scores`` has ``id``, ``run_at``, ``year``, ``month``, ``instrument_id`` and ``score``.  ``change`` tells whether the
    stock ``entered`` or ``left`` the first ``picks`` ranks, was ``kept`` there, or ``none`` of these.
    """
    usable = scores.filter(F.col("score").isNotNull() & ~F.isnan("score"))
    single = latest_row(usable.select(*RUN, "instrument_id", "score", "id"), [*RUN, "instrument_id"], ["id"])
    order = Window.partitionBy(*RUN).orderBy(F.desc("score"), "instrument_id")  # a run holds the universe once
    ranked = materialize(single.select(*RUN, "instrument_id", "score", F.row_number().over(order).alias("rank")))
    runs = ranked.select(*RUN).distinct().withColumn("_run", F.row_number().over(Window.orderBy(*RUN)))  # one row per run
    numbered = ranked.join(F.broadcast(runs), RUN).select("_run", "instrument_id", "score", "rank")
    last = runs.agg(F.max("_run")).first()[0] or 0
    before = numbered.filter(F.col("_run") < last).select(
        (F.col("_run") + 1).alias("_run"), "instrument_id", F.col("score").alias("previous_score"), F.col("rank").alias("previous_rank"))
    now, earlier = (F.coalesce(F.col(rank) <= picks, F.lit(False)) for rank in ("rank", "previous_rank"))
    change = F.when(now & earlier, "kept").when(now, "entered").when(earlier, "left").otherwise("none")
    return (numbered.join(before, ["_run", "instrument_id"], "full").join(F.broadcast(runs), "_run")
            .select(*RUN, F.col("instrument_id").cast("long").alias("instrument_id"), "score", "previous_score", "rank", "previous_rank",
                    change.alias("change")))


def feature_signals(labelled: DataFrame, features: list[str], least: int = 5) -> DataFrame:
    """How well each feature alone ranks the next month's excess returns.

    A month counts for a feature if at least ``least`` rows have it and neither side is constant.  Its correlation is
    that of the ranks, equal values sharing their mean rank.  Features without such a month keep a row.
    """
    target = "next_month_excess_return"
    cells = unpivot(labelled.filter(F.col(target).isNotNull()), ["year", "month", target], features)
    cells = cells.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    group = ["feature", "year", "month"]

    def mean_rank(column: str):
        """Rank of a value among all stocks of the month that have the feature."""
        ties = F.count("*").over(Window.partitionBy(*group, column))
        return F.rank().over(Window.partitionBy(*group).orderBy(column)) + (ties - 1) / 2

    ranked = cells.select(*group, mean_rank("value").alias("x"), mean_rank(target).alias("y"))
    monthly = (ranked.groupBy(*group).agg(F.count("*").alias("n"), F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")).alias("correlation"),
                                          ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varies"))
               .filter((F.col("n") >= least) & F.col("varies")))
    found = monthly.groupBy("feature").agg(
        F.count("*").alias("months"), F.avg("correlation").alias("mean_correlation"), F.stddev_samp("correlation").alias("deviation"),
        F.count_if(F.col("correlation") > 1e-6).alias("positive_months"))
    every = labelled.sparkSession.createDataFrame([(name,) for name in features], "feature string")
    return every.join(found, "feature", "left").fillna(0, ["months", "positive_months"])
