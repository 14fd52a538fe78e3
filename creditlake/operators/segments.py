"""Customer segments by how recently, how often and how much customers spend."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.operators.dedupe import distinct_transactions

FIGURES = ["recency_days", "transaction_count", "total_spend"]


def spending_habits(tx: DataFrame) -> DataFrame:
    """Per customer with a dated transaction: days since the latest one, count and exact total.

    Days are counted to the latest date of all these customers.
    """
    held = distinct_transactions(
        tx.where("cust_ssn is not null").select("transaction_id", "cust_ssn", "transaction_date", "transaction_value")
    )
    habits = held.groupBy("cust_ssn").agg(
        F.max("transaction_date").alias("latest"),
        F.count("*").alias("transaction_count"),
        F.coalesce(F.sum("transaction_value"), F.lit(0)).cast("decimal(28,2)").alias("total_spend"),
    ).where("latest is not null")
    newest = tx.where("cust_ssn is not null").agg(F.max("transaction_date")).scalar()
    return habits.select("cust_ssn", F.datediff(newest, "latest").alias("recency_days"), "transaction_count", "total_spend")


def customer_segments(tx: DataFrame, segments: int = 5, seed: int = 7) -> DataFrame:
    """Group customers by k-means over their three habits, each scaled to mean 0 and deviation 1.

    ``segment`` is a number from 0; the numbers have no order.
    """
    habits = spending_habits(tx).persist()
    scale = habits.agg(*[f(c).alias(f"{name}_{c}") for c in FIGURES for name, f in (("mean", F.avg), ("dev", F.stddev_pop))]).first()
    if scale[f"mean_{FIGURES[0]}"] is None:
        return habits.withColumn("segment", F.lit(None).cast("int"))
    scaled = habits.withColumns({
        f"{c}_scaled": (F.col(c).cast("double") - float(scale[f"mean_{c}"])) / (float(scale[f"dev_{c}"]) or 1.0) for c in FIGURES
    })
    steps = [
        VectorAssembler(inputCols=[f"{c}_scaled" for c in FIGURES], outputCol="features"),
        KMeans(k=segments, seed=seed, maxIter=300, tol=1e-6, predictionCol="segment"),
    ]
    return Pipeline(stages=steps).fit(scaled).transform(scaled).select("cust_ssn", *FIGURES, "segment")
