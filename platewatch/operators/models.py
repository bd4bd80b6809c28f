"""Spark ML models that predict inspection failure risk and classify violation severity from comment text."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import FeatureHasher, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    log,
    lower,
    month,
    regexp_extract_all,
    upper,
    when,
)

from platewatch.files import Scratch
from platewatch.functions.labels import severity_tier
from platewatch.functions.parsing import date_literal
from platewatch.functions.text import default_if_empty
from platewatch.operators.history import failed
from platewatch.rules import CORE_TIER, DEFAULT_RULES, MISSING_CODE, Rules

# Hold out one in every N coded citations to evaluate the severity model.
HOLDOUT_MODULUS = 5


def score_failure_risk(mart: DataFrame, cutoff_date: date) -> DataFrame:
    """Fit a logistic regression on the mart's visits before ``cutoff_date`` and score those on or after it.

    To avoid target leakage, all features are known before the inspection: its type, month and zip code, and the
    establishment's risk level, category and prior results.
    """
    prior_failures = col("cumulative_prior_failures")
    prior_non_failures = col("inspection_visit_number") - 1 - prior_failures
    features = {
        "type": col("inspection_type"),
        "risk": col("risk_level"),
        "category": col("facility_category"),
        "zip": col("zip_code"),
        "month": month("inspection_date").cast("string"),
        "failed_last_time": col("prev_was_failure").cast("string"),
        "recent_failure_rate": col("rolling_3_prior_failure_rate"),
        # Historical log odds of failure, smoothed towards a 25% failure rate for short histories.
        "record": log((prior_failures + 2) / (prior_non_failures + 6)),
    }
    output_columns = (
        "inspection_id",
        "establishment_key",
        "inspection_date",
        "is_failure",
    )
    examples = mart.select(
        *output_columns, *(value.alias(name) for name, value in features.items())
    )
    examples = Scratch(mart.sparkSession, "risk-examples").keep(examples)

    hashed = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=2**12
    ).transform(examples)
    is_training = col("inspection_date") < date_literal(cutoff_date)
    train_df = hashed.where(is_training).withColumn("label", failed().cast("double"))
    scoring_df = hashed.where(~is_training)

    train_count, failure_count = (
        examples.where(is_training).agg(count("*"), count_if(failed())).first()
    )
    if failure_count in (0, train_count):
        # The training set is empty or has a single class, so fall back to the Laplace-smoothed failure rate.
        return scoring_df.select(
            *output_columns,
            lit((failure_count + 1) / (train_count + 2)).alias("failure_probability")
        )

    # Regularization acts as a fixed prior on the weights, so its strength decreases as the training set grows.
    estimator = LogisticRegression(
        regParam=20 / train_count, standardization=False, maxIter=30, tol=1e-5
    )
    probability = vector_to_array(col("probability"))[1].alias("failure_probability")
    return (
        estimator.fit(train_df)
        .transform(scoring_df)
        .select(*output_columns, probability)
    )


def suggest_severity(violations: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Train on the comments of coded citations and predict severity tiers for uncoded and holdout citations.

    Uses a bag-of-words naive Bayes classifier, which trains in a single pass.
    """
    code = col("violation_code")
    is_uncoded = coalesce(code, lit(MISSING_CODE)) == MISSING_CODE
    is_holdout = col("violation_id") % HOLDOUT_MODULUS == 0
    # Uncoded entries store their text in the description column.
    text = default_if_empty(
        "inspector_comment", when(is_uncoded, col("violation_description"))
    )
    citations = violations.where(text != "").select(
        "violation_id",
        when(is_uncoded, "uncoded")
        .when(is_holdout, "holdout")
        .otherwise("training")
        .alias("row_kind"),
        when(~is_uncoded, severity_tier(code, rules)).alias("code_tier"),
        regexp_extract_all(upper(lower(text)), lit(r"[\p{L}\p{N}]+"), 0).alias("words"),
    )
    examples = HashingTF(
        inputCol="words", outputCol="features", numFeatures=2**17, binary=True
    ).transform(citations)

    is_training = col("row_kind") == "training"
    train_df = examples.where(is_training)
    scoring_df = examples.where(~is_training)
    output_columns = ("violation_id", "row_kind", "code_tier")
    tiers = sorted(train_df.agg(collect_set("code_tier")).first()[0])
    if len(tiers) < 2:
        return scoring_df.select(
            *output_columns,
            lit(tiers[0] if tiers else CORE_TIER).alias("predicted_tier")
        )

    labeled_df = train_df.withColumn(
        "label", array_position(lit(tiers), col("code_tier")) - 1
    )
    # Most hash buckets are empty, so add-one smoothing would outweigh the term counts of the rarer tiers.
    model = NaiveBayes(smoothing=0.01).fit(labeled_df)
    predicted_tier = lit(tiers)[col("prediction").cast("int")]
    return model.transform(scoring_df).select(
        *output_columns, predicted_tier.alias("predicted_tier")
    )
