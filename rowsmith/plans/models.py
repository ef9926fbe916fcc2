"""Learned fills and predictions on top of the cleaning jobs (Spark ML).

* Income: a regression on the other application fields replaces the
  group-mean fill of missing incomes.
* Purpose: a text classifier trained on the rule-labelled purposes labels
  the texts no rule matches (other spellings, other cases).
* Ticket resolution: a regression from a ticket's first day of log activity
  to the hours until it first reaches ``resolved``, for tickets that are still
  open after that day.

All fitting is distributed Spark ML (no collection of training data); each
job returns the scored rows.  ``holdout`` keeps a seeded share of labelled
rows out of training and reports their error next to a simple baseline.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    FeatureHasher, HashingTF, IDF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler,
)
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.plans import loans as L
from rowsmith.plans import tickets as T

SEED = 17


def category(c) -> F.Column:
    """Categorical text: NULL and empty text get names of their own."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull(), "(null)").when(col == "", "(empty)").otherwise(col)


def fit_cached(pipeline: Pipeline, training: DataFrame) -> PipelineModel:
    """Fit with the training rows cached for the iterations, then release them."""
    training = training.persist()
    try:
        return pipeline.fit(training)
    finally:
        training.unpersist()


def _feature_stages(numeric: list[str], categories: list[str], slots: int) -> list:
    """Numbers as they are and categories hashed, so no list of values is built, however many there are."""
    return [FeatureHasher(inputCols=list(categories), outputCol="hashed", numFeatures=slots),
            VectorAssembler(inputCols=[*numeric, "hashed"], outputCol="features", handleInvalid="keep")]


# Income ---------------------------------------------------------------------

INCOME_PENALTY = 30000.0
INCOME_CATEGORIES = ("EDUCATION_N", "FAMILY_STATUS_N", "GENDER_N", "INCOME_TYPE_N", "DEBT_N", "PURPOSE_CATEGORY_N")


def finite(c) -> F.Column:
    """The value as DOUBLE when it is a finite number, else NULL."""
    col = (F.col(c) if isinstance(c, str) else c).cast("double")
    return F.when(~F.isnan(col) & (F.abs(col) < F.lit(float("inf"))), col)


def income_features(clean: DataFrame) -> DataFrame:
    """Numeric features are finite with 0 plus a missing flag for gaps."""
    days = finite("DAYS_EMPLOYED")
    return clean.withColumns({
        "children_f": F.coalesce(finite("CHILDREN"), F.lit(0.0)),
        "children_missing": finite("CHILDREN").isNull().cast("double"),
        "employed_years": F.coalesce(F.abs(days) / 365.0, F.lit(0.0)),
        "employed_missing": days.isNull().cast("double"),
        "pensioner_days": F.coalesce((days > 0).cast("double"), F.lit(0.0)),
        "age_f": F.coalesce(finite(F.trim("DOB_YEARS").try_cast("double")), F.lit(0.0)),
        **{c: category(F.lower(F.trim(c[:-2]))) for c in INCOME_CATEGORIES},
    })


def income_pipeline() -> Pipeline:
    numeric = ["children_f", "children_missing", "employed_years", "employed_missing", "pensioner_days", "age_f"]
    return Pipeline(stages=[
        *_feature_stages(numeric, INCOME_CATEGORIES, 1024),
        LinearRegression(featuresCol="features", labelCol="income", predictionCol="predicted", regParam=INCOME_PENALTY,
                         elasticNetParam=0.0)])


def fit_income_model(clean: DataFrame) -> PipelineModel:
    """Fitted to incomes themselves: the mean of their logarithms would predict too little."""
    known = income_features(clean).withColumn("income", finite("TOTAL_INCOME")).where(F.col("income") > 0)
    return fit_cached(income_pipeline(), known)


def predicted_income() -> F.Column:
    return F.greatest(F.col("predicted"), F.lit(0.0))


def impute_income_with_model(clean: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """Cleaned rows whose missing incomes are filled with model predictions."""
    model = model or fit_income_model(clean)
    scored = model.transform(income_features(clean))
    return scored.select(*[c for c in L.CLEAN_COLUMNS if c != "TOTAL_INCOME2"],
                         F.coalesce(F.col("TOTAL_INCOME").cast("double"), predicted_income()).cast("float")
                         .alias("TOTAL_INCOME2"),
                         F.col("TOTAL_INCOME").isNull().alias("INCOME_IMPUTED"))


def income_holdout_errors(clean: DataFrame, fraction: float = 0.2) -> dict:
    """RMSE on held-out known incomes: model vs the income-type mean."""
    known = clean.where(F.col("TOTAL_INCOME") > 0).withColumn("__u", F.rand(SEED))
    train, test = known.where(F.col("__u") >= fraction), known.where(F.col("__u") < fraction)
    model = fit_income_model(train)
    pred = model.transform(income_features(test)).withColumn("p", predicted_income())
    means = train.groupBy("INCOME_TYPE").agg(F.avg("TOTAL_INCOME").alias("m"))
    base = test.join(means, test["INCOME_TYPE"].eqNullSafe(means["INCOME_TYPE"]), "left")
    err = pred.agg(F.sqrt(F.avg((F.col("p") - F.col("TOTAL_INCOME")) ** 2))).first()[0]
    berr = base.agg(F.sqrt(F.avg((F.col("m") - F.col("TOTAL_INCOME")) ** 2))).first()[0]
    return {"model_rmse": err, "baseline_rmse": berr}


# Purpose ----------------------------------------------------------------------

def purpose_pipeline() -> Pipeline:
    """Character 4-grams of the lower-cased text, TF-IDF, multinomial logistic
    regression.  The label index is fitted apart so scoring needs no label."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="purpose_text", outputCol="chars", pattern="", gaps=True, minTokenLength=1),
        NGram(n=4, inputCol="chars", outputCol="grams"),
        HashingTF(inputCol="grams", outputCol="tf", numFeatures=1 << 14),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="applications", maxIter=50, regParam=0.001),
    ])


def _purpose_text(df: DataFrame) -> DataFrame:
    return df.withColumn("purpose_text", F.concat(F.lit(" "), F.lower(F.trim("PURPOSE")), F.lit(" ")))


def fit_purpose_model(clean: DataFrame) -> tuple[PipelineModel, list[str]]:
    """The fitted text model and its category labels (index order).

    Each text is learned once, weighted by the applications that give it."""
    labelled = _purpose_text(clean.where(F.col("PURPOSE_CATEGORY").isNotNull())).groupBy(
        "purpose_text", "PURPOSE_CATEGORY").agg(F.count(F.lit(1)).cast("double").alias("applications"))
    indexer = StringIndexer(inputCol="PURPOSE_CATEGORY", outputCol="label").fit(labelled)
    return fit_cached(purpose_pipeline(), indexer.transform(labelled)), list(indexer.labels)


def label_purposes_with_model(clean: DataFrame, fitted=None) -> DataFrame:
    """Rule categories kept; texts no rule matches get the model's category."""
    model, labels = fitted or fit_purpose_model(clean)
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    todo = _purpose_text(clean.where(F.col("PURPOSE_CATEGORY").isNull() & F.col("PURPOSE").isNotNull()))
    scored = to_text.transform(model.transform(todo))
    predicted = scored.select(*L.CLEAN_COLUMNS, F.col("predicted_category").alias("MODEL_CATEGORY"))
    ruled = clean.where(F.col("PURPOSE_CATEGORY").isNotNull() | F.col("PURPOSE").isNull()).withColumn(
        "MODEL_CATEGORY", F.lit(None).cast("string"))
    both = ruled.unionByName(predicted)
    return both.withColumns({
        "CATEGORY_SOURCE": F.when(F.col("PURPOSE_CATEGORY").isNotNull(), "rule")
                            .when(F.col("MODEL_CATEGORY").isNotNull(), "model"),
        "FINAL_CATEGORY": F.coalesce("PURPOSE_CATEGORY", "MODEL_CATEGORY"),
    }).drop("MODEL_CATEGORY")


def purpose_holdout_accuracy(clean: DataFrame, folds: int = 3) -> dict:
    """Share of distinct texts labelled right by a model that has not seen them, next to
    always naming the most frequent category."""
    labelled = _purpose_text(clean.where(F.col("PURPOSE_CATEGORY").isNotNull())).withColumn(
        "__fold", F.pmod(F.xxhash64("purpose_text"), F.lit(folds)))
    right = usual = texts = 0
    for fold in range(folds):
        train, test = labelled.where(F.col("__fold") != fold), labelled.where(F.col("__fold") == fold)
        model, labels = fit_purpose_model(train)
        top = train.groupBy("PURPOSE_CATEGORY").count().orderBy(F.desc("count"), "PURPOSE_CATEGORY").first()[0]
        scored = IndexToString(inputCol="prediction", outputCol="pred", labels=labels).transform(
            model.transform(test.select("purpose_text", "PURPOSE_CATEGORY").distinct()))
        got = scored.agg(F.count_if(F.col("pred") == F.col("PURPOSE_CATEGORY")),
                         F.count_if(F.col("PURPOSE_CATEGORY") == top), F.count(F.lit(1))).first()
        right, usual, texts = right + got[0], usual + got[1], texts + got[2]
    return {"model": right / texts, "baseline": usual / texts}


# Ticket resolution ----------------------------------------------------------

RESOLVED = "resolved"
DAY = 86400


def ticket_first_day_features(log: DataFrame) -> DataFrame:
    """Per ticket that its first 24 hours did not resolve: their activity, and the hours
    to its first 'resolved' status (NULL when never resolved).

    Rows meet their ticket by calendar day, so a ticket with a large share of the log
    is spread over its days.
    """
    rows = log.dropDuplicates(list(T.LOG_COLUMNS))
    name = F.lower("fieldname")
    first = rows.groupBy("objectid").agg(
        F.min("restime").alias("first_restime"),
        F.min(F.when((name == "status") & (F.col("fieldvalue") == RESOLVED), F.col("restime"))).alias("resolved_at"))
    first = first.where(F.col("resolved_at").isNull() | (F.col("resolved_at") >= F.col("first_restime") + F.lit(DAY)))
    day_of = lambda c: F.floor(F.col(c) / F.lit(DAY))
    days = first.select("objectid", "first_restime", F.explode(
        F.array(day_of("first_restime"), day_of("first_restime") + 1)).alias("day"))
    day = rows.withColumn("day", day_of("restime")).join(days, ["objectid", "day"]).where(
        F.col("restime") < F.col("first_restime") + F.lit(DAY))
    feats = day.groupBy("objectid").agg(
        F.count(F.lit(1)).alias("rows_day1"),
        F.count_if(name == "status").alias("status_rows"),
        F.count_if(name == "gname2").alias("group_rows"),
        F.count_if(name == "comment").alias("comment_rows"),
        F.count_if(name == "priority").alias("priority_rows"),
        F.count_if(name == "assignee").alias("assignee_rows"),
        F.countDistinct("fieldvalue").alias("distinct_values"),
        (F.max("restime") - F.min("restime")).alias("span_s"),
        F.min(F.when(name == "status", F.struct("restime", "fieldvalue"))).getField("fieldvalue").alias("first_status"),
        F.max(F.when(name == "priority", F.struct("restime", "fieldvalue"))).getField("fieldvalue").alias("priority"),
        F.max(F.when(name == "gname2", F.struct("restime", "fieldvalue"))).getField("fieldvalue").alias("group_day1"))
    out = feats.join(first, "objectid").withColumn(
        "resolved_hours", (F.col("resolved_at") - F.col("first_restime")) / F.lit(3600.0))
    return out.withColumnRenamed("objectid", "ticket_id").withColumns({
        c: category(c) for c in ("first_status", "priority", "group_day1")})


def resolution_pipeline() -> Pipeline:
    numeric = ["rows_day1", "status_rows", "group_rows", "comment_rows", "priority_rows", "assignee_rows",
               "distinct_values", "span_s"]
    return Pipeline(stages=[
        *_feature_stages(numeric, ["first_status", "priority", "group_day1"], 64),
        GBTRegressor(featuresCol="features", labelCol="log_hours", predictionCol="log_pred", lossType="absolute",
                     maxIter=10, maxDepth=2, stepSize=0.1, minInstancesPerNode=20, seed=SEED)])


def fit_resolution_model(features: DataFrame) -> PipelineModel:
    known = features.where(F.col("resolved_hours").isNotNull()).withColumn(
        "log_hours", F.log1p(F.col("resolved_hours")))
    return fit_cached(resolution_pipeline(), known)


def predict_resolution(features: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    model = model or fit_resolution_model(features)
    scored = model.transform(features)
    return scored.select("ticket_id", "rows_day1", "status_rows", "group_rows", "first_status",
                         "resolved_hours", F.expm1("log_pred").alias("predicted_hours"))


def resolution_holdout_errors(features: DataFrame, fraction: float = 0.2) -> dict:
    known = features.where(F.col("resolved_hours").isNotNull()).withColumn("__u", F.rand(SEED))
    train, test = known.where(F.col("__u") >= fraction), known.where(F.col("__u") < fraction)
    model = fit_resolution_model(train)
    median = train.agg(F.percentile_approx("resolved_hours", 0.5, 10000)).first()[0]
    pred = predict_resolution(test, model)
    mae = pred.agg(F.avg(F.abs(F.col("predicted_hours") - F.col("resolved_hours")))).first()[0]
    base = test.agg(F.avg(F.abs(F.lit(median) - F.col("resolved_hours")))).first()[0]
    return {"model_mae": mae, "baseline_mae": base}


# Jobs ---------------------------------------------------------------------

def income_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impute_income_with_model(L.clean_applications(L.read_applications(spark, tables_dir)))


def purpose_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_purposes_with_model(L.clean_applications(L.read_applications(spark, tables_dir)))


def resolution_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predict_resolution(ticket_first_day_features(T.read_log(spark, tables_dir)))
