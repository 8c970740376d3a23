"""Anomaly flags, customer features and a light claim-propensity model."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import session
from tidewater.operators.anomalies import flag_iqr_outliers
from tidewater.plans.curated import CuratedBuild
from tidewater.sources.sinks import build_table

FEATURE_AS_OF = _dt.date(2025, 1, 1)


def premium_anomalies(policies: DataFrame) -> DataFrame:
    p = policies.select("policy_number", "policy_type", "annual_premium")
    return flag_iqr_outliers(p, "annual_premium", "policy_type").select(
        "policy_number", "policy_type", "annual_premium", "is_anomaly")


def claim_amount_anomalies(claims: DataFrame) -> DataFrame:
    c = claims.select("claim_id", "claim_type", "total_incurred")
    return flag_iqr_outliers(c, "total_incurred", "claim_type").select(
        "claim_id", "claim_type", "total_incurred", "is_anomaly")


def customer_features_table(policies: DataFrame, claims: DataFrame, as_of: _dt.date = FEATURE_AS_OF) -> DataFrame:
    """Per customer of the curated policies: book size, premium, claims, payouts,
    loss ratio and tenure. Each side is aggregated per customer before the join."""
    p = policies.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("policies"),
        F.count_if(F.col("is_active").eqNullSafe(True)).alias("active_policies"),
        F.sum("annual_premium").cast("decimal(22,2)").alias("total_premium"),
        F.min("effective_date").alias("__first"),
    )
    c = claims.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("total_incurred").alias("total_incurred"),
        F.sum("total_paid").alias("total_paid"),
    )
    j = p.join(c, "customer_id", "left")
    zero = F.lit(0).cast("decimal(24,2)")
    total_paid = F.coalesce(F.col("total_paid"), zero).cast("decimal(24,2)")
    return j.select(
        "customer_id", "policies", "active_policies", "total_premium",
        F.coalesce(F.col("claims"), F.lit(0)).cast("bigint").alias("claims"),
        F.coalesce(F.col("total_incurred"), zero).cast("decimal(24,2)").alias("total_incurred"),
        total_paid.alias("total_paid"),
        F.when(F.col("total_premium") != 0, total_paid.cast("double") / F.col("total_premium").cast("double"))
        .alias("loss_ratio"),
        F.datediff(F.lit(as_of), F.col("__first")).cast("int").alias("tenure_days"),
    )


def is_test_policy(policy_number: str = "policy_number"):
    """Held-out split: the digits after 'POL', as a number, divisible by 5."""
    n = F.regexp_extract(F.col(policy_number), r"\A\s*POL([0-9]+)\s*\z", 1)
    return F.when(n != "", (n.cast("decimal(38,0)") % 5) == 0).otherwise(F.lit(False))


def propensity_frame(policies: DataFrame, claims: DataFrame) -> DataFrame:
    claimed = claims.select("policy_number").distinct().withColumn("__has", F.lit(True))
    return policies.join(claimed, "policy_number", "left").select(
        "policy_number",
        F.coalesce(F.col("__has"), F.lit(False)).alias("has_claim"),
        F.coalesce(F.col("policy_type"), F.lit("NONE")).alias("policy_type"),
        F.coalesce(F.col("payment_frequency"), F.lit("NONE")).alias("payment_frequency"),
        F.coalesce(F.col("renewal_flag").cast("string"), F.lit("NONE")).alias("renewal"),
        F.col("annual_premium").cast("double").alias("premium"),
        F.col("policy_term_days").cast("double").alias("term_days"),
        F.coalesce(F.col("is_active").cast("double"), F.lit(0.0)).alias("active"),
        F.year("effective_date").cast("double").alias("start_year"),
        is_test_policy().alias("__test"),
    )


def train_and_score(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Logistic regression on policy attributes, trained on the non-test split only;
    returns one scored row per test policy."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    spark = policies.sparkSession
    # Model fitting makes several passes; materialise the frame once in the shared
    # folder so the passes read it instead of recomputing the curated layer.
    path = session.new_run_dir(spark, "propensity-frame")
    labelled = propensity_frame(policies, claims).withColumn("label", F.col("has_claim").cast("double"))
    labelled.write.mode("overwrite").parquet(path)
    frame = spark.read.parquet(path)
    train = frame.filter(~F.col("__test"))
    test = frame.filter(F.col("__test"))
    cats = ["policy_type", "payment_frequency", "renewal"]
    nums = ["premium", "term_days", "active", "start_year"]
    stages = [StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                            handleInvalid="keep"),
              Imputer(inputCols=nums, outputCols=[f"{c}_im" for c in nums], strategy="median"),
              VectorAssembler(inputCols=[f"{c}_im" for c in nums], outputCol="__nums"),
              StandardScaler(inputCol="__nums", outputCol="__nums_s", withMean=True, withStd=True),
              VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + ["__nums_s"], outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    return scored.select("policy_number", "has_claim",
                         vector_to_array("probability")[1].cast("double").alias("score"))


# ---- jobs over a data folder -------------------------------------------------------------

def flag_premium_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return premium_anomalies(CuratedBuild(spark, data_dir).policies())


def flag_claim_amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return claim_amount_anomalies(CuratedBuild(spark, data_dir).claims())


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    b = CuratedBuild(spark, data_dir)
    return customer_features_table(b.policies(), b.claims())


def claim_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    b = CuratedBuild(spark, data_dir)
    return build_table("claim_scores", train_and_score(b.policies(), b.claims()))
