"""Logistic regression model that predicts which employee records have data quality issues.

Features are limited to record metadata: person types, record start date and department. The values validated by the
review are never used as features.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, floor, lit, year

from musterroll.functions.columns import is_set
from musterroll.operators.review import has_issue
from musterroll.scale.ordering import latest_per_key
from musterroll.scale.staging import staged_and_measured, temporary_folder
from musterroll.scale.together import create_single_row_df

# Bucket the start year at two granularities so that sparse periods share signal with adjacent ones.
PERIOD_YEARS = {"short_period": 4, "long_period": 8}
FEATURES = ("person_types", "organization_id", *PERIOD_YEARS)
# L2 (ridge) penalty. Shrinks the coefficients of small departments toward zero and weakens as the training set grows.
SHRINKAGE = 4.0
HASH_BUCKETS = 1 << 14
# Convergence tolerance on the loss, and the iteration limit. Reaching the limit raises an error.
TOLERANCE, DIVERGENCE_STEPS = 1e-6, 10_000


def build_features(
    review: DataFrame, people: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return one row per reviewed person with the ``has_issue`` label and the feature columns."""
    start_year = year(F.min("effective_start_date"))
    start_periods_df = people.groupBy("person_id").agg(
        *(floor(start_year / years).alias(name) for name, years in PERIOD_YEARS.items())
    )
    primary_df = assignments.filter(is_set("primary_flag")).select(
        "person_id", "effective_start_date", "organization_id"
    )
    departments_df = latest_per_key(
        primary_df.dropna(), ["person_id"], ["effective_start_date"]
    )
    return (
        review.join(start_periods_df, "person_id", "left")
        .join(departments_df, "person_id", "left")
        .select("person_id", has_issue().alias("has_issue"), *FEATURES)
    )


def score_risk(features_df: DataFrame, hold_out_every: int = 5) -> DataFrame:
    """Fit a logistic regression and return each record's ``risk_score``, the predicted probability of an issue.

    Records whose ``person_id`` is a multiple of ``hold_out_every`` form the holdout set: they are scored but excluded
    from training. All features are categorical, so the model trains on distinct combinations weighted by row count.
    Missing and unseen categories have no effect.
    """
    split_df = features_df.withColumn(
        "is_holdout", col("person_id") % hold_out_every == 0
    )
    split_df, train_count = staged_and_measured(
        split_df, "risk-records", count_if(~col("is_holdout"))
    )
    counts_df = (
        split_df.filter(~col("is_holdout")).groupBy(*FEATURES, "has_issue").count()
    )
    # A pseudocount of 0.5 per class keeps the fit well defined when one or both classes are absent.
    prior_df = create_single_row_df(
        features_df.sparkSession,
        explode(lit([False, True])).alias("has_issue"),
        lit(0.5).alias("count"),
    )
    train_df = counts_df.unionByName(prior_df, allowMissingColumns=True).withColumn(
        "label", col("has_issue").cast("int")
    )

    hasher = FeatureHasher(
        inputCols=FEATURES,
        categoricalCols=FEATURES,
        numFeatures=HASH_BUCKETS,
        outputCol="vector",
    )
    reg_param = SHRINKAGE / (train_count + 1)
    regression = LogisticRegression(
        featuresCol="vector",
        weightCol="count",
        regParam=reg_param,
        standardization=False,
    )
    model = (
        regression.setTol(TOLERANCE)
        .setMaxIter(DIVERGENCE_STEPS)
        .fit(hasher.transform(train_df))
    )
    if model.summary.totalIterations >= DIVERGENCE_STEPS:
        raise RuntimeError(
            f"The risk model did not converge in {DIVERGENCE_STEPS} steps"
        )
    # Save and reload: a newly fitted model references its training data and session, so it can't be serialized to tasks.
    model_path = temporary_folder(features_df.sparkSession, "risk-model")
    model.save(model_path)
    scored_df = LogisticRegressionModel.load(model_path).transform(
        hasher.transform(split_df)
    )
    return scored_df.select(
        "person_id",
        "has_issue",
        "is_holdout",
        vector_to_array("probability")[1].alias("risk_score"),
    )
