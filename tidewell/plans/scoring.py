"""Score the risk of default with a model that brings its own preparation."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidewell.functions.numeric import clean_double
from tidewell.operators.cleaning import group_medians
from tidewell.operators.models import exact_split
from tidewell.operators.ranking import running_sum
from tidewell.plans.outputs import RunOutputs
from tidewell.plans.risk import FEATURES
from tidewell.session import cut_lineage, read_table


def fit_preparation(train: DataFrame, features: list[str]) -> SQLTransformer:
    """Fill each feature with its median over ``train`` and scale it to mean 0 and deviation 1 there.

    The figures are part of the returned step, which adds a column
    ``ready_<feature>`` for each and can be saved with a model.  A feature
    without any known value, or without spread, becomes 0.
    """
    known = train.select(*[clean_double(f).alias(f) for f in features])
    found = group_medians(known, features, []).first()
    medians = {f: (found[f"__med_{f}"] if found is not None else None) or 0.0 for f in features}
    filled = known.fillna(medians)
    moments = filled.agg(*[F.avg(f).alias(f"mean_{f}") for f in features], *[F.stddev_pop(f).alias(f"std_{f}") for f in features]).first()
    columns = [f"(coalesce(nanvl({f}, NULL), {medians[f]!r}D) - {moments[f'mean_{f}'] or 0.0!r}D) / {moments[f'std_{f}'] or 1.0!r}D AS ready_{f}" for f in features]
    return SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__")


def fit_default_model(train: DataFrame, features: list[str], label: str, c: float = 1.0) -> PipelineModel:
    """Preparation and an L2-penalised logistic regression of ``label`` (0 or 1), fitted on ``train`` alone."""
    steps = [fit_preparation(train, features), VectorAssembler(inputCols=[f"ready_{f}" for f in features], outputCol="features")]
    rows = train.withColumn("label", F.col(label).cast("double"))
    for step in steps:
        rows = step.transform(rows)
    rows = rows.select("features", "label").cache()
    model = LogisticRegression(regParam=1.0 / (c * max(rows.count(), 1)), elasticNetParam=0.0, standardization=False, maxIter=500, tol=1e-10).fit(rows)
    rows.unpersist()
    return PipelineModel([*steps, model])


def area_under_roc(df: DataFrame, score: str, positive: Column) -> float | None:
    """Chance that a positive row scores higher than another one, ties counting half; None without both kinds.

    Equal scores are counted first and then summed in order, over range partitions.
    """
    counts = df.groupBy(score).agg(F.count_if(positive).cast("double").alias("yes"), F.count_if(~positive).cast("double").alias("no"))
    ordered = running_sum(counts, [score], "no", "up_to")
    won, yes, no = ordered.agg(F.sum(F.col("yes") * (F.col("up_to") - F.col("no") / 2)), F.sum("yes"), F.sum("no")).first()
    return won / (yes * no) if yes and no else None


def score_default_risk(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Probability of default of every observation.

    A fifth of the rows is held out from the fit and all of its statistics.
    The model is saved in ``model`` and read back to score; accuracy and area
    under the ROC curve on the held-out rows are reported.
    """
    out = RunOutputs(spark, "score_default_risk", out_dir)
    rows = cut_lineage(exact_split(read_table(spark, data_dir, "risk_factors").select("obs_id", "defaulted", *FEATURES), "obs_id", 0.2, 42))
    fit_default_model(rows.where("split = 'train'"), FEATURES, "defaulted").save(out.path("model"))
    scored = PipelineModel.load(out.path("model")).transform(rows).withColumn("chance", vector_to_array("probability")[1])
    out.table("scores", scored.select("obs_id", "split", F.col("chance").alias("probability"), (F.col("chance") >= 0.5).cast("int").alias("predicted"), "defaulted"))
    scores = out.read("scores")
    test = scores.where("split = 'test'")
    out.metric("accuracy", test.agg(F.avg((F.col("predicted") == F.col("defaulted")).cast("int"))).first()[0])
    out.metric("area_under_roc", area_under_roc(test, "probability", F.col("defaulted") == 1))
    out.flush()
    return scores.drop("defaulted")
