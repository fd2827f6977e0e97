"""Predict home win, draw or away win from what was known before kick-off.

Features of a rated match: both sides' Elo ratings before it (from the
fixed-point solve in ``plans.ratings``) and each side's form over its
previous five played matches (mean goals for and against, and how many
such matches there were). A multinomial logistic regression is trained on
the earlier matches and scored on the latest ones (a time split, so no
future information leaks into training); the report gives held-out
accuracy and log loss next to always predicting the most frequent class.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.lookback import trailing_window
from touchline.plans.ratings import rated_matches, solve_elo
from touchline.plans.snapshots import team_match_rows
from touchline.session import new_run_folder

FORM_GAMES = 5
FEATURES = ["home_before", "away_before", "rating_gap",
            "home_prior_games", "home_prior_for", "home_prior_against",
            "away_prior_games", "away_prior_for", "away_prior_against"]


def prior_form(feed: DataFrame, games: int = FORM_GAMES) -> DataFrame:
    """Per team and fixture: mean goals for and against over the team's
    previous ``games`` played matches (0 when there are none)."""
    rows = team_match_rows(feed).where(F.col("result").isNotNull()).select(
        "team_id", "fixture_id", "kickoff_epoch", "goals_for", "goals_against")
    window = trailing_window(rows, "team_id", ["kickoff_epoch", "fixture_id"], "kickoff_epoch", games + 1,
                             {"_n": ("count", "fixture_id"), "_for": ("sum", "goals_for"),
                              "_against": ("sum", "goals_against")})
    prior = F.col("_n") - 1
    return window.select(
        "team_id", "fixture_id", prior.cast("double").alias("prior_games"),
        F.coalesce((F.col("_for") - F.col("goals_for")) / F.when(prior > 0, prior), F.lit(0.0))
        .alias("prior_for"),
        F.coalesce((F.col("_against") - F.col("goals_against")) / F.when(prior > 0, prior), F.lit(0.0))
        .alias("prior_against"))


def match_features(spark: SparkSession, feed: DataFrame) -> DataFrame:
    matches = rated_matches(feed)
    elo = solve_elo(spark, feed).select("fixture_id", "home_before", "away_before")
    form = prior_form(feed)

    def side(name: str) -> DataFrame:
        return form.select(F.col("team_id").alias(f"{name}_team_id"), "fixture_id",
                           *[F.col(c).alias(f"{name}_{c}") for c in ("prior_games", "prior_for", "prior_against")])

    label = F.when(F.col("s") == 1.0, 0.0).when(F.col("s") == 0.5, 1.0).otherwise(2.0)
    return (matches.join(elo, "fixture_id")
            .join(side("home"), ["home_team_id", "fixture_id"])
            .join(side("away"), ["away_team_id", "fixture_id"])
            .withColumn("rating_gap", F.col("home_before") - F.col("away_before"))
            .withColumn("label", label))


def fit_outcome_model(spark: SparkSession, feed: DataFrame, holdout: float = 0.2):
    """Features, the time split and the fitted pipeline: (model, features,
    train, test, majority label of the training part). The features are
    written to the shared work folder once, because fitting and scoring
    read them several times."""
    path = new_run_folder(spark, "outcome-features")
    match_features(spark, feed).write.parquet(path)
    data = spark.read.parquet(path)
    cutoffs = data.approxQuantile("kickoff_epoch", [1.0 - holdout], 0.001)
    if not cutoffs:  # no rated matches: nothing to learn or to hold out
        return None, data, data, data, None
    cutoff = cutoffs[0]
    train = data.where(F.col("kickoff_epoch") <= cutoff)
    test = data.where(F.col("kickoff_epoch") > cutoff)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(family="multinomial", regParam=0.01, maxIter=100, featuresCol="features"),
    ])
    model = pipeline.fit(train)
    majority = train.groupBy("label").count().orderBy(F.col("count").desc(), "label").first()["label"]
    return model, data, train, test, majority


def match_outcome_model(spark: SparkSession, feed: DataFrame, holdout: float = 0.2) -> DataFrame:
    """Held-out evaluation of the outcome model: one row per split with
    matches, accuracy, log loss and the majority-class accuracy."""
    model, _, train, test, majority = fit_outcome_model(spark, feed, holdout)
    rows = []
    for name, part in (("train", train), ("holdout", test)):
        n = part.count()
        if n == 0:
            rows.append((name, 0, None, None, None))
            continue
        scored = model.transform(part)
        acc = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored)
        loss = MulticlassClassificationEvaluator(metricName="logLoss").evaluate(scored)
        base = part.agg(F.avg((F.col("label") == majority).cast("double"))).first()[0]
        rows.append((name, n, float(acc), float(loss), float(base)))
    return spark.createDataFrame(
        rows, "split string, matches bigint, accuracy double, log_loss double, majority_accuracy double")


OUTCOMES = ("home_win", "draw", "away_win")


def match_outcome_predictions(spark: SparkSession, feed: DataFrame, holdout: float = 0.2) -> DataFrame:
    """Per held-out match: the model's probabilities of a home win, a draw
    and an away win, the predicted outcome and the actual one."""
    model, _, _, test, _ = fit_outcome_model(spark, feed, holdout)
    if model is None:
        return spark.createDataFrame([], (
            "fixture_id bigint, home_team_id bigint, away_team_id bigint, p_home_win double, p_draw double, "
            "p_away_win double, predicted string, actual string"))
    probs = vector_to_array("probability")
    names = F.array(*[F.lit(o) for o in OUTCOMES])
    scored = model.transform(test)
    return scored.select(
        "fixture_id", "home_team_id", "away_team_id",
        probs[0].alias("p_home_win"), probs[1].alias("p_draw"), probs[2].alias("p_away_win"),
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted"),
        F.element_at(names, F.col("label").cast("int") + 1).alias("actual"))
