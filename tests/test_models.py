"""Learning jobs: checked on held-out rows against simple baselines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowsmith.plans import loans as L
from rowsmith.plans import models as MD
from rowsmith.plans import tickets as T


@pytest.fixture(scope="module")
def clean(spark, sf_dir):
    return L.clean_applications(L.read_applications(spark, sf_dir)).cache()


def test_income_model_not_worse_than_group_mean(clean):
    errors = MD.income_holdout_errors(clean)
    assert errors["model_rmse"] <= errors["baseline_rmse"] * 1.01, errors


def test_income_model_fills_every_missing_income(clean):
    out = MD.impute_income_with_model(clean)
    assert out.count() == clean.count()
    assert out.where(F.col("TOTAL_INCOME2").isNull()).count() == 0
    kept = out.where(~F.col("INCOME_IMPUTED")).where(F.col("TOTAL_INCOME2") != F.col("TOTAL_INCOME")).count()
    assert kept == 0


def test_purpose_model_labels_texts_it_has_not_seen(clean):
    right = MD.purpose_holdout_accuracy(clean)
    assert right["model"] >= 0.85 > right["baseline"], right


def test_purpose_model_labels_other_spellings(spark, clean):
    out = MD.label_purposes_with_model(clean)
    assert out.count() == clean.count()
    rows = {r.PURPOSE: r.FINAL_CATEGORY for r in out.where(F.col("CATEGORY_SOURCE") == "model").collect()}
    upper_car = [p for p in rows if p and "АВТОМОБИЛ" in p.upper() and "авто" not in p]
    assert upper_car and all(rows[p] == "операции с автомобилем" for p in upper_car)


def test_resolution_model_is_near_the_median(spark, sf_dir):
    feats = MD.ticket_first_day_features(T.read_log(spark, sf_dir)).cache()
    errors = MD.resolution_holdout_errors(feats)
    assert errors["model_mae"] <= errors["baseline_mae"] * 1.05, errors
    pred = MD.predict_resolution(feats)
    assert pred.count() == feats.count() and pred.where(F.col("predicted_hours").isNull()).count() == 0
