"""Churn risk per account from models that never saw the account."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.profile import fill_missing
from tessera.plans.churn import typed_accounts_from
from tessera.session import pinned

NUMBERS = ["SeniorCitizen", "tenure", "log_tenure", "MonthlyCharges", "TotalCharges"]


def churn_risk_scores(acc: DataFrame, folds: int = 5) -> DataFrame:
    """customerID, churned and churn_probability of every account, by cross-fitting.

    Accounts are dealt to ``folds`` groups by a hash of their id.  Each group
    is scored by a logistic regression fitted on all other groups, so no
    account's outcome plays a part in its own estimate.  Text columns become
    indicator features by hashing, which needs no dictionary and takes values
    that were never seen before.  Where the other groups lack one of the two
    outcomes nothing can be fitted, and their smoothed churn share is given.
    """
    typed = typed_accounts_from(acc).withColumn("log_tenure", F.log1p("tenure"))
    traits = [c for c, dtype in typed.dtypes if dtype == "string" and c not in ("customerID", "Churn")]
    known = typed.withColumn("TotalCharges", F.coalesce("TotalCharges", F.col("tenure") * F.col("MonthlyCharges")))
    filled = fill_missing(known, dict.fromkeys(NUMBERS, 0) | dict.fromkeys(traits, ""))
    features = FeatureHasher(inputCols=[*traits, *NUMBERS], outputCol="features", numFeatures=1024)
    data = pinned(features.transform(filled).select(
        "customerID", (F.col("Churn") == "Yes").alias("churned"),
        (F.col("Churn") == "Yes").cast("double").alias("label"), "features",
        F.pmod(F.xxhash64("customerID"), F.lit(folds)).alias("fold")))
    outcomes = {(r.fold, r.churned): r["count"] for r in data.groupBy("fold", "churned").count().collect()}
    scored = []
    for fold in range(folds):
        own, others = data.where(F.col("fold") == fold), data.where(F.col("fold") != fold)
        stayed, churned = (sum(n for (f, c), n in outcomes.items() if f != fold and c == outcome)
                           for outcome in (False, True))
        if stayed and churned:
            model = LogisticRegression(maxIter=50, regParam=0.001).fit(others)
            risk = vector_to_array("probability")[1]
            own = model.transform(own)
        else:
            risk = F.lit((churned + 1) / (churned + stayed + 2))
        scored.append(own.select("customerID", "churned", risk.alias("churn_probability")))
    return reduce(DataFrame.unionByName, scored)
