"""What each house should have sold for, from models that never saw the house."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import pinned

SIZES = ["sqft_living", "sqft_lot", "sqft_above", "sqft_basement", "sqft_living15", "sqft_lot15"]
COUNTS = ["bedrooms", "bathrooms", "floors", "waterfront", "view", "condition", "grade", "lat", "long"]


def house_price_estimates(sales: DataFrame, folds: int = 5) -> DataFrame:
    """id, date, price and estimated_price of every sale, by cross-fitting.

    Houses are dealt to ``folds`` groups by a hash of their id, so all sales
    of a house are in one group. Each group is estimated by a linear
    regression of the logarithm of price fitted on the other groups. An
    estimate stays within the prices that its model has seen. A missing number
    takes the column's mean and sets a mark of its own. Where no other house
    has a price above 0, nothing can be learned and the estimate is 1.
    """
    means = sales.agg(*[F.avg(c).alias(c) for c in COUNTS]).first()
    known = {c: F.coalesce(F.col(c).cast("double"), F.lit(means[c] or 0.0)) - F.lit(means[c] or 0.0) for c in COUNTS}
    numbers = known | {f"log_{c}": F.log1p(F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)).cast("double")) for c in SIZES} | {
        f"no_{c}": F.col(c).isNull().cast("double") for c in COUNTS}
    numbers |= {
        "age": (2020 - F.coalesce("yr_built", F.lit(1970))) / 100.0, "renovated": (F.coalesce("yr_renovated", F.lit(0)) > 0).cast("double"),
        "grade_squared": known["grade"] ** 2}
    texts = {"zip": F.coalesce(F.col("zipcode").cast("string"), F.lit("")), "month": F.coalesce(F.substring("date", 1, 6), F.lit(""))}
    traits = sales.select("id", "date", "price", *[c.alias(f"f_{name}") for name, c in (numbers | texts).items()])
    hasher = FeatureHasher(inputCols=[c for c in traits.columns if c.startswith("f_")], outputCol="features", numFeatures=1024)
    data = pinned(hasher.transform(traits).select(
        "id", "date", "price", "features", F.when(F.col("price") > 0, F.ln("price")).alias("label"),
        F.pmod(F.xxhash64("id"), F.lit(folds)).alias("fold")))
    seen = {r.fold: r for r in data.where("label is not null").groupBy("fold").agg(F.min("label").alias("low"), F.max("label").alias("high")).collect()}
    estimated = []
    for fold in range(folds):
        own, others = data.where(F.col("fold") == fold), [r for f, r in seen.items() if f != fold]
        estimate = F.lit(1.0)
        if others:
            model = LinearRegression(solver="normal", regParam=1e-4).fit(data.where((F.col("fold") != fold) & F.col("label").isNotNull()))
            own = model.transform(own)
            low, high = min(r.low for r in others), max(r.high for r in others)
            estimate = F.exp(F.least(F.greatest("prediction", F.lit(low)), F.lit(high)))
        estimated.append(own.select("id", "date", "price", estimate.alias("estimated_price")))
    return reduce(DataFrame.unionByName, estimated)
