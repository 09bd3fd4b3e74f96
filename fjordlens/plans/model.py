"""Walk-forward model training and evaluation with MLlib.

Folds expand over the observed labelled months: month ``i`` is tested with a
model trained on all earlier months.  Fill values (exact training medians)
and scaling (training mean and population deviation) are computed for all
folds in one distributed aggregate, and the forests of all folds grow
together.  The live forest and the compared classifiers are MLlib fits on a
stored matrix.  No test row reaches its own fold's statistics or model.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.classification import Classifier, GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fjordlens.operators.materialize import materialize, release
from fjordlens.operators.quantiles import exact_percentile
from fjordlens.operators.ranking import rank_by_score
from fjordlens.plans.forests import grow_forests, month_marks, score_folds

# Forest settings of the ranking model.
FOREST = dict(numTrees=200, maxDepth=8, minInstancesPerNode=10, featureSubsetStrategy="sqrt", seed=42)


def label(df: DataFrame) -> DataFrame:
    """Label 1 when the excess return is strictly positive."""
    return df.withColumn("label", (F.col("next_month_excess_return") > 0).cast("int"))


def fold_plan(labelled: DataFrame, min_train: int = 36, min_test: int = 5) -> DataFrame:
    """Expanding-window folds over the observed labelled months.

    Month ``i`` (numbered over observed months) is a fold when
    ``i > min_train`` and it has at least ``min_test`` rows; skipped months
    still train later folds.  The month table is bounded by the calendar.
    """
    months = labelled.groupBy("year", "month").agg(F.count("*").alias("test_rows"))
    w = Window.orderBy("year", "month")
    months = months.select(
        "year", "month", "test_rows", F.row_number().over(w).alias("seq"),
        F.coalesce(F.sum("test_rows").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .cast("bigint").alias("train_rows"))
    folds = months.filter((F.col("seq") > min_train) & (F.col("test_rows") >= min_test))
    return folds.select(F.col("year").alias("test_year"), F.col("month").alias("test_month"), "seq",
                        (F.col("seq") - 1).cast("int").alias("train_months"), "train_rows",
                        F.col("test_rows").cast("bigint").alias("test_rows"))


def month_numbers(labelled: DataFrame) -> DataFrame:
    months = labelled.select("year", "month").distinct()
    return months.withColumn("seq", F.row_number().over(Window.orderBy("year", "month")))


def with_seq(labelled: DataFrame) -> DataFrame:
    return labelled.join(F.broadcast(month_numbers(labelled)), ["year", "month"])


def unpivot(df: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    """Long (keys, feature, value as double) rows."""
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    return df.select(*keys, F.inline(cells))


def fill_and_scale(long: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: median fill value (0 if all NULL), then mean and population deviation after filling.

    The statistics after filling follow from the non-null count, mean and
    deviation and the number of filled cells, so one aggregate suffices; the
    exact median comes from ``exact_percentile``, which never holds a whole
    group in one task.
    """
    moments = long.groupBy(*keys, "feature").agg(
        F.count("*").alias("n"), F.count("value").alias("k_nn"),
        F.avg("value").alias("_mean_nn"), F.stddev_pop("value").alias("_sd_nn"))
    med = exact_percentile(long, [*keys, "feature"], "value", 0.5, "_med")
    agg = moments.join(med, [*keys, "feature"], "left")
    fill = F.coalesce(F.col("_med"), F.lit(0.0))
    n, k = F.col("n"), F.col("k_nn")
    nulls = n - k
    mean_nn = F.coalesce(F.col("_mean_nn"), F.lit(0.0))
    mean = (k * mean_nn + nulls * fill) / n
    m2 = (k * F.coalesce(F.col("_sd_nn"), F.lit(0.0)) ** 2
          + F.when(n > 0, k * nulls / n * (mean_nn - fill) ** 2).otherwise(0.0))
    sd = F.sqrt(F.greatest(m2 / n, F.lit(0.0)))
    return agg.select(*keys, "feature", fill.alias("fill_value"), mean.alias("mean"),
                      F.when(sd > 0, sd).otherwise(F.lit(1.0)).alias("scale"))


# Buckets of the per-feature value grid used to locate each fold's median.
FOLD_BUCKETS = 128


def bucket_index(df: DataFrame, value: str, cuts: str, out: str, size: int) -> DataFrame:
    """Add ``out``: the number of entries of the sorted array ``cuts`` (at most ``size``) below ``value``.

    A binary search: one comparison per halving step, folded by ``aggregate``
    into a single expression, so the cost per row is logarithmic in the grid
    size.
    """
    top = max(size, 1).bit_length()
    steps = F.array(*[F.lit(1 << k) for k in range(top, -1, -1)])

    def bisect(pos, step):
        nxt = pos + step
        return F.when((nxt <= F.size(cuts)) & (F.element_at(cuts, nxt) < F.col(value)), nxt).otherwise(pos)

    return df.withColumn(out, F.aggregate(steps, F.lit(0), bisect))


def counts_before(counts: DataFrame, folds: DataFrame, group: list[str]) -> DataFrame:
    """Per fold and group, the sum of ``_c`` over all months before the fold's ``_fold_seq``; groups without any are left out.

    Each fold is a row among its group's months, so a running sum reaches all folds without a copy of the months for each.
    """
    marks = counts.select(*group).distinct().crossJoin(F.broadcast(folds)).withColumn("seq", F.col("_fold_seq"))
    earlier = Window.partitionBy(*group).orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    both = counts.unionByName(marks, allowMissingColumns=True).withColumn("_c", F.sum("_c").over(earlier))
    return both.filter(F.col("_fold_seq").isNotNull() & F.col("_c").isNotNull()).drop("seq")


def fold_fill_values(labelled: DataFrame, folds: DataFrame, features: list[str],
                     buckets: int = FOLD_BUCKETS) -> DataFrame:
    """Fill, mean and scale of every feature for every fold, from that fold's training rows only.

    A fold trains on all months before its test month, so copying each
    training row into every later fold would multiply the matrix by half the
    number of folds.  Instead:

    * moments: count, mean and sum of squared deviations per (feature,
      month) are merged over each fold's earlier months (a table bounded by
      the calendar and the feature list);
    * medians: a per-feature grid of ``buckets`` approximate quantiles puts
      every value in a bucket; per fold, running bucket counts over the
      earlier months locate the bucket(s) holding the median's ranks, and
      only the values of those buckets are ranked exactly.

    Filling and scaling follow ``fill_and_scale``: fill = exact median of
    non-null values (0 if none), then mean and population deviation of the
    filled column, scale 1 for a constant column.
    """
    keys = ["test_year", "test_month"]
    f = folds.select(*keys, F.col("seq").alias("_fold_seq"), "train_rows")
    cells = unpivot(with_seq(labelled), ["seq"], features).filter(
        F.col("value").isNotNull() & ~F.isnan("value"))

    # Moments over each fold's training months.
    per_month = cells.groupBy("feature", "seq").agg(
        F.count("*").alias("_k"), F.avg("value").alias("_m"),
        (F.var_pop("value") * F.count("*")).alias("_m2"))
    fm = per_month.join(F.broadcast(f), F.col("seq") < F.col("_fold_seq"))
    tot = fm.groupBy(*keys, "feature").agg(
        F.sum("_k").alias("k_nn"), (F.sum(F.col("_k") * F.col("_m")) / F.sum("_k")).alias("mean_nn"))
    m2 = (fm.join(tot, [*keys, "feature"])
          .groupBy(*keys, "feature")
          .agg(F.sum(F.col("_m2") + F.col("_k") * (F.col("_m") - F.col("mean_nn")) ** 2).alias("m2_nn")))

    # Medians: bucket every value on a per-feature grid of approximate quantiles.
    probs = [i / buckets for i in range(1, buckets)]
    cuts = cells.groupBy("feature").agg(F.percentile_approx("value", probs, 10 * buckets).alias("_cuts"))
    bucketed = bucket_index(cells.join(F.broadcast(cuts), "feature"), "value", "_cuts", "_b", buckets - 1)
    bucketed = bucketed.drop("_cuts")
    counts = bucketed.groupBy("feature", "seq", "_b").agg(F.count("*").alias("_c"))
    fc = counts_before(counts, f.select(*keys, "_fold_seq"), ["feature", "_b"])
    group = [*keys, "feature"]
    running = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fc = (fc.withColumn("_cum", F.sum("_c").over(running))
          .withColumn("_n", F.sum("_c").over(Window.partitionBy(*group))))
    pos = (F.col("_n") - 1).cast("double") * 0.5
    targets = fc.filter((F.col("_cum") - F.col("_c") <= F.ceil(pos)) & (F.floor(pos) <= F.col("_cum") - 1))
    # Read twice below.
    targets = materialize(targets.select(*keys, "_fold_seq", "feature", "_b", (F.col("_cum") - F.col("_c")).alias("_below"),
                                         "_n"))
    # One or two buckets per fold and feature: bounded by the calendar and the feature list.
    # Equal values, such as a flag's zeros, are counted per month before folds share them.
    wanted = F.broadcast(targets.select("feature", "_b").distinct())
    held = bucketed.join(wanted, ["feature", "_b"]).groupBy("feature", "_b", "seq", "value").agg(F.count("*").alias("_c"))
    exact = held.join(F.broadcast(targets), ["feature", "_b"]).filter(F.col("seq") < F.col("_fold_seq"))
    vals = exact.groupBy(*group, "_b", "value").agg(
        F.sum("_c").alias("_c"), F.first("_below").alias("_below"), F.first("_n").alias("_n"))
    by_value = Window.partitionBy(*group, "_b").orderBy("value").rowsBetween(Window.unboundedPreceding,
                                                                            Window.currentRow)
    vals = vals.withColumn("_last", F.col("_below") + F.sum("_c").over(by_value) - 1)
    vals = vals.withColumn("_first", F.col("_last") - F.col("_c") + 1)

    def at(position):
        return F.max(F.when((F.col("_first") <= position) & (position <= F.col("_last")), F.col("value")))

    picked = vals.groupBy(*group).agg(at(F.floor(pos)).alias("_x_lo"), at(F.ceil(pos)).alias("_x_hi"),
                                      F.first(pos).alias("_pos"))
    lo_c, hi_c = F.floor("_pos"), F.ceil("_pos")
    med = picked.select(*group, F.when(lo_c == hi_c, F.col("_x_lo")).otherwise(
        (hi_c - F.col("_pos")) * F.col("_x_lo") + (F.col("_pos") - lo_c) * F.col("_x_hi")).alias("_med"))

    # Every fold and feature, including features with no value in a fold's training rows.
    pairs = f.select(*keys, "train_rows", F.explode(F.array(*[F.lit(x) for x in features])).alias("feature"))
    out = pairs.join(tot, group, "left").join(m2, group, "left").join(med, group, "left")
    n = F.col("train_rows").cast("double")
    k = F.coalesce(F.col("k_nn"), F.lit(0)).cast("double")
    fill = F.coalesce(F.col("_med"), F.lit(0.0))
    mean_nn = F.coalesce(F.col("mean_nn"), F.lit(0.0))
    mean = F.when(n > 0, (k * mean_nn + (n - k) * fill) / n)
    m2_all = F.coalesce(F.col("m2_nn"), F.lit(0.0)) + F.when(n > 0, k * (n - k) / n * (mean_nn - fill) ** 2) \
        .otherwise(0.0)
    sd = F.sqrt(F.greatest(m2_all / n, F.lit(0.0)))
    return out.select(*keys, "feature", fill.alias("fill_value"), mean.alias("mean"),
                      F.when(sd > 0, sd).otherwise(F.lit(1.0)).alias("scale"))


def classification_metrics(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Accuracy, precision, recall, F1 and ROC AUC per group.

    AUC is the rank-sum statistic with average ranks on ties, and 0.0 for a
    group with one class.  Zero divisors give 0.  Rows are counted per score
    before any are ordered.
    """
    pos = F.col("label") == 1
    pred = F.col("predicted") == 1
    counts = scored.groupBy(*keys, "score").agg(
        F.count("*").alias("_n"), F.count_if(pos & pred).alias("_tp"), F.count_if(~pos & pred).alias("_fp"),
        F.count_if(pos & ~pred).alias("_fn"), F.count_if(~pos & ~pred).alias("_tn"),
        F.count_if(pos).alias("_p"), F.count_if(~pos).alias("_q"))
    upto = Window.partitionBy(*keys).orderBy("score").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("_rank", F.sum("_n").over(upto) - (F.col("_n") - 1) / 2.0)
    agg = ranked.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("_n", "_tp", "_fp", "_fn", "_tn", "_p", "_q")],
                                    F.sum(F.col("_rank") * F.col("_p")).alias("_r"))

    def ratio(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    precision = ratio(F.col("_tp"), F.col("_tp") + F.col("_fp"))
    recall = ratio(F.col("_tp"), F.col("_tp") + F.col("_fn"))
    auc = F.when((F.col("_p") > 0) & (F.col("_q") > 0),
                 (F.col("_r") - F.col("_p") * (F.col("_p") + 1) / 2) / (F.col("_p") * F.col("_q"))).otherwise(0.0)
    return agg.select(*keys, ratio(F.col("_tp") + F.col("_tn"), F.col("_n")).cast("double").alias("accuracy"),
                      precision.cast("double").alias("precision"), recall.cast("double").alias("recall"),
                      ratio(2 * precision * recall, precision + recall).cast("double").alias("f1"),
                      auc.cast("double").alias("auc"))


def apply_scaling(df: DataFrame, stats: dict[str, tuple[float, float, float]], features: list[str]) -> DataFrame:
    """Replace each feature by ``(coalesce(x, fill) - mean) / scale`` with fixed parameters."""
    keep = [c for c in df.columns if c not in features]
    cols = [((F.coalesce(F.col(f).cast("double"), F.lit(stats[f][0])) - F.lit(stats[f][1])) / F.lit(stats[f][2]))
            .alias(f) for f in features]
    return df.select(*keep, *cols)


def stats_of(rows) -> dict[str, tuple[float, float, float]]:
    return {r["feature"]: (float(r["fill_value"]), float(r["mean"]), float(r["scale"])) for r in rows}


def forest_classifier(**overrides) -> RandomForestClassifier:
    params = dict(FOREST)
    params.update(overrides)
    return RandomForestClassifier(featuresCol="features", labelCol="label", **params)


def fit_and_score(train: DataFrame, test: DataFrame, features: list[str], stats, **forest):
    """Fit a forest on prepared training rows and score prepared test rows."""
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    model = forest_classifier(**forest).fit(assembler.transform(apply_scaling(train, stats, features)))
    scored = model.transform(assembler.transform(apply_scaling(test, stats, features)))
    scored = scored.withColumn("score", vector_to_array("probability").getItem(1)).drop(
        "features", "rawPrediction", "probability", "prediction")
    return model, scored


def importances_frame(spark: SparkSession, model, features: list[str], extra: dict) -> DataFrame:
    imp = model.featureImportances.toArray().tolist()
    rows = [tuple(extra.values()) + (f, float(v)) for f, v in zip(features, imp)]
    schema = ", ".join(f"{k} {'int' if isinstance(v, int) else 'string'}" for k, v in extra.items())
    return spark.createDataFrame(rows, f"{schema}, feature string, importance double")


def rank_scores(scored: DataFrame) -> DataFrame:
    return rank_by_score(scored, ["year", "month"], "instrument_id").drop("group_rows")


SCORES = ("instrument_id int, year int, month int, score double, predicted_outperform int, next_month_excess_return decimal(10,4), "
          "label int, test_year int, test_month int")
IMPORTANCES = "test_year int, test_month int, feature string, importance double"


def walk_forward(labelled: DataFrame, features: list[str], out_dir: str, min_train: int = 36,
                 min_test: int = 5, trees: int = FOREST["numTrees"], depth: int = FOREST["maxDepth"]) -> dict[str, str]:
    """Train and score every fold; write scores, fold metrics and importances under ``out_dir``.

    Returns the folder of each output.  The forests of all folds grow together (see ``forests``).
    """
    spark = labelled.sparkSession
    data = materialize(label(with_seq(labelled)))
    folds = materialize(fold_plan(data, min_train, min_test))
    plan = folds.orderBy("seq").collect()  # one small row per fold (bounded by the calendar)
    if not plan:  # too few months or stocks: all outputs exist without rows
        scores, importances = spark.createDataFrame([], SCORES), spark.createDataFrame([], IMPORTANCES)
    else:
        place = {name: i for i, name in enumerate(features)}
        fold_of = {(f["test_year"], f["test_month"]): i for i, f in enumerate(plan)}
        fills = np.zeros((len(plan), len(features)))
        for r in fold_fill_values(data.drop("seq"), folds, features).collect():  # features x folds parameters
            fills[fold_of[r["test_year"], r["test_month"]], place[r["feature"]]] = r["fill_value"]
        cells = unpivot(data, ["seq"], features).filter(F.col("value").isNotNull() & ~F.isnan("value"))
        rows = data.select("instrument_id", "year", "month", "seq", "next_month_excess_return", "label",
                           F.array(*[F.col(f).cast("double") for f in features]).alias("features"))
        grown = grow_forests(rows, features, [f["seq"] for f in plan], fills, month_marks(cells).toArrow(), trees, depth,
                             FOREST["minInstancesPerNode"], FOREST["seed"])
        scores = score_folds(rows, grown).select(
            "instrument_id", "year", "month", "score", (F.col("score") >= 0.5).cast("int").alias("predicted_outperform"),
            "next_month_excess_return", "label", F.col("year").alias("test_year"), F.col("month").alias("test_month"))
        importances = spark.createDataFrame([(*fold, name, float(grown.importance[i, place[name]]))
                                             for fold, i in fold_of.items() for name in features], IMPORTANCES)
    scores.write.mode("errorifexists").parquet(f"{out_dir}/scores")
    importances.write.mode("errorifexists").parquet(f"{out_dir}/importances")
    scores = spark.read.parquet(f"{out_dir}/scores")
    metrics = classification_metrics(
        scores.withColumn("predicted", F.col("predicted_outperform")), ["test_year", "test_month"])
    metrics.write.mode("errorifexists").parquet(f"{out_dir}/fold_metrics")
    release(data, folds)
    return {"scores": f"{out_dir}/scores", "importances": f"{out_dir}/importances",
            "fold_metrics": f"{out_dir}/fold_metrics"}


def backtest_scores(spark: SparkSession, scores_dir: str) -> DataFrame:
    s = spark.read.parquet(scores_dir)
    return rank_scores(s).select("instrument_id", "year", "month", "score", "predicted_outperform", "rank",
                                 "next_month_excess_return")


def predict_live(labelled: DataFrame, live: DataFrame, features: list[str], top_n: int = 20,
                 **forest) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Train on all labelled rows and rank the live month.

    Returns (ranked live picks, importances, scaled live inputs with scores).
    """
    spark = labelled.sparkSession
    data = materialize(label(labelled))
    stats = stats_of(fill_and_scale(unpivot(data, [], features), []).collect())
    model, scored = fit_and_score(data, live, features, stats, **forest)
    scored = materialize(scored)
    ranked = rank_by_score(scored, ["year", "month"], "instrument_id")  # all rows are of the live month
    picks = ranked.select("instrument_id", "year", "month", "company_name", "score", "rank",
                          (F.col("rank") <= top_n).alias("in_top_20"),
                          (F.col("rank") <= F.greatest(F.lit(1), F.floor(F.col("group_rows") / 10))).alias("in_top_decile"))
    audit = ranked.select(  # ``fit_and_score`` has scaled the features already
        "instrument_id", "year", "month", "company_name", "score", (F.col("score") >= 0.5).cast("int")
        .alias("predicted_outperform"), "rank", *features)
    imp = importances_frame(spark, model, features, {"run": "live"})
    return picks, imp, audit


def top_importances(importances: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` most important features of one model with their ``rank`` (ties: feature name)."""
    order = Window.orderBy(F.desc("importance"), "feature")  # one row per feature
    return (importances.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("rank", "feature", "importance"))


BOOSTED = dict(maxIter=50, maxDepth=4, minInstancesPerNode=10, seed=42)


def candidates() -> dict[str, Classifier]:
    """Untrained classifiers that ``select_model`` compares."""
    forests = {f"forest_{depth}": forest_classifier(maxDepth=depth) for depth in (4, 8, 12)}
    return {**forests, "boosted_trees": GBTClassifier(featuresCol="features", labelCol="label", **BOOSTED),
            "logistic": LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)}


def select_model(labelled: DataFrame, features: list[str], out_dir: str, models: dict[str, Classifier] | None = None,
                 months: int = 12, parallel: int = 4) -> DataFrame:
    """Choose the classifier that ranks later months best, and test it on months after those.

    The last ``months`` observed months test the chosen model, the ones before them choose it, and all earlier ones
    train.  Inputs are filled and scaled by training rows only.  The chosen model is trained again on all months before
    the test and saved under ``out_dir`` as ``model``, with its ``inputs`` (fill value, mean and scale of each feature).
    One row per candidate; none if no month is left for training.
    """
    spark, models = labelled.sparkSession, models or candidates()
    schema = ("model string, validation_rows bigint, test_rows bigint, validation_auc double, chosen boolean, test_auc double")
    data = materialize(label(with_seq(labelled)))
    last = data.agg(F.max("seq")).first()[0] or 0
    if last <= 2 * months:
        return spark.createDataFrame([], schema)
    seq, validation, test = F.col("seq"), last - 2 * months, last - months
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")

    def prepared(until: int) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Scales learned up to a month, the rows up to it, and those of the next ``months``."""
        inputs = materialize(fill_and_scale(unpivot(data.filter(seq <= until), [], features), []))
        scaled = assembler.transform(apply_scaling(data.filter(seq <= until + months), stats_of(inputs.collect()), features))
        scaled = materialize(scaled.select("seq", "label", "features"))
        return inputs, scaled.filter(seq <= until), scaled.filter(seq > until)

    def auc(model, rows: DataFrame) -> float:
        scored = model.transform(rows).select(F.lit(1).alias("part"), "label", vector_to_array("probability")[1].alias("score"))
        return classification_metrics(scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int")), ["part"]).first()["auc"]

    _, train, later = prepared(validation)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        scores = dict(zip(models, pool.map(lambda model: auc(model.fit(train), later), models.values())))
    chosen = min(scores, key=lambda name: (-scores[name], name))
    inputs, train, latest = prepared(test)
    final = models[chosen].fit(train)
    final.write().save(f"{out_dir}/model")
    inputs.write.mode("errorifexists").parquet(f"{out_dir}/inputs")
    sizes = later.count(), latest.count()
    test_auc = auc(final, latest)
    return spark.createDataFrame([(name, *sizes, score, name == chosen, test_auc if name == chosen else None)
                                  for name, score in scores.items()], schema)


def feature_profile(labelled: DataFrame, features: list[str]) -> DataFrame:
    """Per feature of the training set: count, mean, deviation, quartiles, extremes, missing share, fill value."""
    long = unpivot(labelled, [], features)
    stats = long.groupBy("feature").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        (F.count_if(F.col("value").isNull()) / F.count("*") * 100).alias("pct_missing"))
    for p, name in ((0.25, "q25"), (0.5, "median"), (0.75, "q75")):
        stats = stats.join(exact_percentile(long, ["feature"], "value", p, name), "feature", "left")
    return stats.select("feature", "count", "mean", "std", "min", "q25", "median", "q75", "max", "pct_missing",
                        F.coalesce(F.col("median"), F.lit(0.0)).alias("fill_value"))


def importance_stability(importances: DataFrame) -> DataFrame:
    """Mean importance per test year, then its mean and population deviation across years."""
    per_year = importances.groupBy("feature", "test_year").agg(F.avg("importance").alias("year_mean"))
    return per_year.groupBy("feature").agg(
        F.count("*").alias("n_years"), F.avg("year_mean").alias("mean_importance"),
        F.stddev_pop("year_mean").alias("std_importance"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("test_year", "year_mean")))).alias("by_year"))


def top_features_by_year(importances: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` features with the highest mean importance in each test year (ties: feature name)."""
    per_year = importances.groupBy("test_year", "feature").agg(F.avg("importance").alias("mean_importance"))
    w = Window.partitionBy("test_year").orderBy(F.col("mean_importance").desc(), "feature")
    return (per_year.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select(F.col("test_year").alias("year"), F.col("rank").cast("int").alias("rank"), "feature",
                    "mean_importance"))


def regression_metrics(pred: DataFrame, label_col: str, pred_col: str) -> DataFrame:
    """n, RMSE and R^2 of predictions."""
    err = F.col(pred_col) - F.col(label_col)
    agg = pred.agg(F.count("*").alias("n_test"), F.sqrt(F.avg(err * err)).alias("rmse"),
                   F.sum(err * err).alias("_sse"), F.var_pop(label_col).alias("_var"))
    return agg.select("n_test", "rmse",
                      F.when(F.col("_var") > 0, 1 - F.col("_sse") / (F.col("_var") * F.col("n_test"))).alias("r2"))


def time_split_prepare(rows: DataFrame, features: list[str], split_year: int):
    # The forest reads its input several times; compute the modelling rows once.
    rows = materialize(rows)
    train = rows.filter(F.col("year") < split_year)
    test = rows.filter(F.col("year") >= split_year)
    stats = stats_of(fill_and_scale(unpivot(train, [], features), []).collect())
    missing = [f for f in features if f not in stats]
    for f in missing:
        stats[f] = (0.0, 0.0, 1.0)
    return train, test, stats


def dividend_growth_model(annual: DataFrame, features: list[str], split_year: int = 2021,
                          num_trees: int = 100, seed: int = 42) -> DataFrame:
    """Forest regressor of next-year dividend growth against a same-as-last-year baseline."""
    target = "next_year_dividend_growth"
    w = Window.partitionBy("instrument_id").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag(target).over(w))
    rows = (annual.withColumn("baseline", F.coalesce(prev.cast("double"), F.lit(0.0)))
            .filter(F.col(target).isNotNull()).withColumn("y", F.col(target).cast("double")))
    train, test, stats = time_split_prepare(rows, features, split_year)
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    reg = RandomForestRegressor(featuresCol="features", labelCol="y", numTrees=num_trees, seed=seed)
    model = reg.fit(assembler.transform(apply_scaling(train, stats, features)))
    pred = model.transform(assembler.transform(apply_scaling(test, stats, features)))
    forest = regression_metrics(pred, "y", "prediction").select(F.lit("forest").alias("model"), "*")
    base = regression_metrics(test, "y", "baseline").select(F.lit("baseline").alias("model"), "*")
    return forest.unionByName(base)


def dividend_increase_model(annual: DataFrame, features: list[str], split_year: int = 2021,
                            **forest) -> DataFrame:
    """Forest classifier of ``dividend_increased`` against an always-increase baseline."""
    rows = (annual.filter(F.col("dividend_increased").isNotNull())
            .withColumn("label", F.col("dividend_increased").cast("int")))
    train, test, stats = time_split_prepare(rows, features, split_year)
    _, scored = fit_and_score(train, test, features, stats, **forest)
    scored = scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int")).withColumn("model", F.lit("forest"))
    base = test.select("label", F.lit(1.0).alias("score"), F.lit(1).alias("predicted"),
                       F.lit("always_increase").alias("model"))
    both = scored.select("label", "score", "predicted", "model").unionByName(base)
    counts = both.groupBy("model").agg(F.count("*").alias("n_test"))
    return counts.join(classification_metrics(both, ["model"]), "model")

