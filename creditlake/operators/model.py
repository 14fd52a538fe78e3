"""Loan approval model: a logistic regression over applicant attributes, trained with MLlib.

Categorical attributes are indexed and one-hot encoded (unseen values get
their own slot), numeric ones are imputed with the median, and the label is
approval ('Y' versus 'N'); other statuses are not used for training. Fitting
and scoring run on the executors like any other Spark job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ["gender", "married", "dependents", "education", "self_employed", "property_area"]
NUMERIC = ["credit_history", "income", "loan_amount"]


def labelled(apps: DataFrame) -> DataFrame:
    """Decided applications ('Y' or 'N') with a 0/1 label and numeric features as doubles."""
    decided = apps.where(F.col("application_status").isin("Y", "N"))
    return _features_in(decided).withColumn(
        "label", (F.col("application_status") == "Y").cast("double")
    )


def _features_in(apps: DataFrame) -> DataFrame:
    return apps.select(
        "*", *[F.col(c).cast("double").alias(f"{c}_num") for c in NUMERIC]
    )


def held_out_split(data: DataFrame, test_fraction: float = 0.2, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Split by a hash of the application id, so the split never depends on row order.

    A recomputed partition (after a lost executor, say) puts every row on the
    same side again, which a random split over unordered rows does not promise.
    """
    bucket = F.pmod(F.xxhash64(F.col("application_id"), F.lit(seed)), F.lit(1000))
    test = bucket < int(test_fraction * 1000)
    return data.where(~test), data.where(test)


def approval_estimator(reg_param: float = 0.01, max_iter: int = 100) -> Pipeline:
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    imputer = Imputer(inputCols=[f"{c}_num" for c in NUMERIC],
                      outputCols=[f"{c}_imp" for c in NUMERIC], strategy="median")
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORICAL] + [f"{c}_imp" for c in NUMERIC],
        outputCol="features",
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[indexer, encoder, imputer, assembler, lr])


def fit_approval_model(apps: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit the approval estimator on decided applications."""
    data = labelled(apps).persist()
    model = approval_estimator(reg_param).fit(data)
    data.unpersist()
    return model


def score_applications(model: PipelineModel, apps: DataFrame) -> DataFrame:
    """Approval probability per application (any status), with the predicted decision."""
    scored = model.transform(_features_in(apps))
    return scored.select(
        "application_id",
        "application_status",
        vector_to_array("probability")[1].alias("approval_probability"),
        (F.col("prediction") == 1.0).alias("predicted_approval"),
    )


def evaluate(model: PipelineModel, test: DataFrame) -> DataFrame:
    """One row: held-out rows, accuracy, area under ROC, and the majority-class accuracy."""
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    return scored.agg(
        F.count("*").alias("test_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.greatest(F.avg("label"), 1 - F.avg("label")).alias("majority_accuracy"),
    ).withColumn("auc", F.lit(auc))
