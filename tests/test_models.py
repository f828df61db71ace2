"""Valuation-error models and shopper segments, worked out again with NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from tablewright.operators.linear import grow, products
from tablewright.plans import acquisition, property_config, property_models, property_pipeline, shoppers

FEATURES = property_config.MODEL_FEATURES


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sales(spark, request):
    """Prepared sales as a pandas table, with their split."""
    rows = property_pipeline.engineer_property_features(spark, data_dir(request.param)).toPandas()
    rows = rows.reindex(columns=["parcelid", "logerror", *FEATURES]).astype("float64").dropna().drop_duplicates()
    part = rows["parcelid"].astype("int64") % 25
    return request.param, rows.assign(split=np.select([part < 14, part < 20], ["train", "validate"], "test"))


def fitted(rows, features):
    x = np.column_stack([np.ones(len(rows)), (rows[features] - rows[features].mean()) / rows[features].std(ddof=0).replace(0, 1)])
    weights = np.linalg.lstsq(x, rows["logerror"], rcond=None)[0]
    return lambda other: np.column_stack([np.ones(len(other)), (other[features] - rows[features].mean())
                                          / rows[features].std(ddof=0).replace(0, 1)]) @ weights


def test_estimates(spark, sales):
    name, rows = sales
    predict = fitted(rows[rows["split"] == "train"], FEATURES)
    held = property_models.estimate_property_errors(spark, data_dir(name)).toPandas()
    homes = property_models.single_family_records(spark, data_dir(name)).toPandas().set_index("id")
    assert sorted(held["id"]) == sorted(homes.index)
    h = homes.loc[held["id"]]
    with np.errstate(all="ignore"):
        x = h.assign(bathrooms=h.bathroomcnt, bedrooms=h.bedroomcnt, area=h.calculatedfinishedsquarefeet, tax_amount=h.taxamount,
                     garagetotalsqft=h.garagetotalsqft.fillna(0), poolcnt=h.poolcnt.fillna(0), age=2022 - h.yearbuilt,
                     openness=h.calculatedfinishedsquarefeet / (h.bathroomcnt + h.bedroomcnt),
                     tax_per_sqft=h.structuretaxvaluedollarcnt / h.calculatedfinishedsquarefeet,
                     est_tax_rate=h.taxamount / h.taxvaluedollarcnt,
                     val_per_sqft=h.taxvaluedollarcnt / h.calculatedfinishedsquarefeet)[FEATURES].astype("float64")
        want = predict(x.replace([np.inf, -np.inf], np.nan))
    np.testing.assert_allclose(held["estimated_logerror"].to_numpy("float64"), want, rtol=1e-6, atol=1e-10)
    scores = property_models.error_model_scores(spark, data_dir(name)).toPandas().set_index("split")
    for split in ("validate", "test"):
        own = rows[rows["split"] == split]
        assert scores["sales"][split] == len(own)
        assert scores["model_rmse"][split] == pytest.approx(np.sqrt(((own["logerror"] - predict(own)) ** 2).mean()))
        mean = rows["logerror"][rows["split"] == "train"].mean()
        assert scores["mean_rmse"][split] == pytest.approx(np.sqrt(((own["logerror"] - mean) ** 2).mean()))


def test_selected_features(spark, sales):
    name, rows = sales
    steps = property_models.select_error_features(spark, data_dir(name)).toPandas()
    assert steps["step"].tolist() == list(range(15)) and sorted(steps["feature"][1:]) == sorted(FEATURES)
    assert (steps["train_rmse"].diff().dropna() <= 0).all()
    train, validate, test = (rows[rows["split"] == s] for s in ("train", "validate", "test"))
    own = []
    for row in steps.itertuples():
        own += [row.feature] if row.feature else []

        def error(other, features):
            return np.sqrt(((other["logerror"] - fitted(train, features)(other)) ** 2).mean())
        assert row.validate_rmse == pytest.approx(error(validate, own), rel=1e-7)
        others = [error(validate, [*own[:-1], f]) for f in FEATURES if own and f not in own]
        assert all(row.validate_rmse <= e * (1 + 1e-7) for e in others)
    best = steps["validate_rmse"].idxmin()
    assert steps["chosen"].tolist() == [i == best for i in range(15)]
    assert steps["test_rmse"][best] == pytest.approx(error(test, own[:best]))


def test_dependent_features_get_no_weight(spark):
    rows = [("a", float(i), 2.0 * i + 1, 5.0, i % 3 * 1.0, 3.0 * i - (i % 3) + 1e6) for i in range(50)] + [("b", None, 1.0, 1.0, 1.0, 1.0)]
    held = products(spark.createDataFrame(rows, "s string, x double, twice double, same double, z double, y double"),
                    ["x", "twice", "same", "z", "y"], "s")
    model = held.model("a", ["x", "twice", "same", "z"], "y")
    assert model.weights == pytest.approx([3, 0, 0, -1]) and held.rows("b") == 0
    assert grow(held, ["x"], "y", "a", "b") == [] and held.model("b", ["x"], "y").intercept is None


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_kept_sales_are_the_acquired_ones(spark, name):
    kept = acquisition.trace_sale_acquisition(spark, data_dir(name)).where("outcome = 'kept'").select("parcelid").distinct()
    acquired = acquisition.acquire_latest(spark, data_dir(name)).select("parcelid").distinct()
    assert sorted(kept.collect()) == sorted(acquired.collect())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_segments(spark, name):
    held = shoppers.segment_shoppers(spark, data_dir(name)).toPandas()
    table = spark.read.parquet(f"{data_dir(name)}/shoppers.parquet").toPandas()
    used = table.dropna(subset=["annual_income", "spending_score"]).set_index("customer_id")
    assert sorted(held["customer_id"]) == sorted(used.index)
    x = held[["annual_income", "spending_score"]].astype("float64")
    q1, q3 = (table[x.columns].astype("float64").quantile(q) for q in (.25, .75))
    core = (x <= q3 + 1.5 * (q3 - q1)).all(axis=1)
    scaled = (x - x[core].min()) / (x[core].max() - x[core].min())
    centres = scaled[core].groupby(held["segment"][core]).mean()
    assert centres.index.tolist() == [0, 1, 2, 3, 4] and centres["annual_income"].is_monotonic_increasing
    far = ((scaled.to_numpy()[:, None] - centres.to_numpy()[None]) ** 2).sum(axis=2)
    assert (far[np.arange(len(x)), held["segment"]] <= far.min(axis=1) + 1e-9).all()
    profile = shoppers.segment_profile(spark, data_dir(name)).toPandas()
    assert profile["members"].tolist() == held.groupby("segment").size().tolist()
    assert profile["annual_income"].to_numpy() == pytest.approx(x.groupby(held["segment"])["annual_income"].mean().to_numpy())
