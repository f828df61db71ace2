"""Models of the valuation error: estimates for every home, and which features matter.

The models learn from the engineered sales of each parcel's latest sale. Sales are
split by parcel, so that re-loaded records and repeated sales of one home never
stand on both sides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.missing import col, present
from tablewright.operators.clean import fill_missing
from tablewright.operators.columns import rename_columns
from tablewright.operators.features import add_age
from tablewright.operators.linear import LinearModel, Products, grow, products
from tablewright.plans import property_config as cfg
from tablewright.plans.property_pipeline import TARGET, add_property_ratios, engineer_property_features
from tablewright.plans.shoppers import modulo_split
from tablewright.sources.tables import read_table


def model_sales(engineered: DataFrame) -> DataFrame:
    """Sales with the error and every feature present, repeats once, with their ``split`` by parcel."""
    names = [TARGET, *cfg.MODEL_FEATURES]
    if not set(names) <= set(engineered.columns):  # a feature was too sparse to keep, so no sale has it
        engineered = engineered.withColumns({c: F.lit(None).cast("double") for c in names if c not in engineered.columns})
    whole = F.lit(True)
    for c in names:
        whole = whole & present(engineered, c)
    return (engineered.where(whole).select("parcelid", *names).distinct()
            .withColumn("split", modulo_split(col("parcelid"))))


def home_features(records: DataFrame) -> DataFrame:
    """Property records with the features that engineered sales have, made by the same formulas."""
    filled = fill_missing(records, {c: v for c, v in cfg.FILL_DEFAULTS.items() if c in ("garagetotalsqft", "poolcnt")})
    named = rename_columns(add_age(filled, "yearbuilt", cfg.AGE_AS_OF_YEAR), cfg.RENAMES)
    return add_property_ratios(named, cfg.MODEL_FEATURES)


def single_family_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property records whose land use is a single-family residence, re-loads included."""
    uses = read_table(spark, data_dir, "propertylandusetype").where(col("propertylandusedesc").isin(cfg.SINGLE_FAMILY_LABELS))
    return read_table(spark, data_dir, "property_records").join(uses, "propertylandusetypeid", "left_semi")


@dataclass
class ErrorModel:
    """A fitted model and the sums it was fitted from."""
    model: LinearModel
    held: Products

    def scores(self, spark: SparkSession) -> DataFrame:
        """(split, sales, model_rmse, mean_rmse) on held-out sales, beside always guessing the training mean."""
        rows = []
        for split in ("validate", "test"):
            errors = [self.held.error(split, f, TARGET, self.held.solve("train", f, TARGET)) if self.held.rows("train") else None
                      for f in (cfg.MODEL_FEATURES, [])]
            rows.append((split, self.held.rows(split), *errors))
        return spark.createDataFrame(rows, "split string, sales bigint, model_rmse double, mean_rmse double")


def fit_error_model(spark: SparkSession, data_dir: str) -> ErrorModel:
    """Least squares of the valuation error on all features, over the training sales."""
    held = products(model_sales(engineer_property_features(spark, data_dir)), [*cfg.MODEL_FEATURES, TARGET], "split")
    return ErrorModel(held.model("train", cfg.MODEL_FEATURES, TARGET), held)


def estimate_property_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valuation error to expect of every single-family property, sold or not; null where a feature is missing."""
    homes = home_features(single_family_records(spark, data_dir))
    model = fit_error_model(spark, data_dir).model
    return homes.select("id", "parcelid", model.predict(homes).alias("estimated_logerror"))


def error_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the model of ``estimate_property_errors`` does on sales that it has not seen."""
    return fit_error_model(spark, data_dir).scores(spark)


def select_error_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features an error model needs: one row for each size of a model grown feature by feature.

    Models are fitted on training sales; validation sales pick the next feature and the
    best size, whose error on test sales is the estimate to report.
    """
    held = fit_error_model(spark, data_dir).held
    steps = grow(held, cfg.MODEL_FEATURES, TARGET, "train", "validate")
    least = min((s.choice_error for s in steps), default=0.0)
    best = next((s for s in steps if s.choice_error <= least * (1 + 1e-9)), None)
    rows = [(i, s.feature, s.fit_error, s.choice_error, s is best,
             held.error("test", s.features, TARGET, held.solve("train", s.features, TARGET)) if s is best else None)
            for i, s in enumerate(steps)]
    return spark.createDataFrame(
        rows, "step int, feature string, train_rmse double, validate_rmse double, chosen boolean, test_rmse double")
