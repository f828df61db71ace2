"""Physical plans: lookups broadcast, filters pushed into scans, no single-partition windows,
no Python evaluation below aggregates."""

from __future__ import annotations

from conftest import data_dir

from tablewright.plans import acquisition, property_exploration, property_records, shoppers


def plan_of(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_acquisition_plan(spark):
    plan = plan_of(acquisition.acquire_latest(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan
    assert plan.count("BroadcastHashJoin") >= 7
    assert "IsNotNull(parcelid)" in plan


def test_projection_reaches_the_scan(spark):
    plan = plan_of(property_records.enrich_property_descriptions(spark, data_dir("sf0.01")))
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "regionidzip" in line]
    assert not scan
    plan = plan_of(property_records.global_stats(spark, data_dir("sf0.01")))
    schemas = [line.split("struct<", 1)[1] for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all(s.count(":") == 2 for s in schemas)


def test_unique_records_are_not_shuffled_whole(spark):
    tree = plan_of(property_records.drop_duplicate_properties(spark, data_dir("sf0.01"))).split("\n\n")[0].splitlines()
    anti, semi = (next(i for i, line in enumerate(tree) if kind in line) for kind in ("LeftAnti", "LeftSemi"))
    shuffles = [i for i, line in enumerate(tree) if "Exchange" in line and "Broadcast" not in line]
    assert shuffles and all(anti < i < semi for i in shuffles)


def test_split_has_no_global_window(spark):
    from tablewright.operators.sampling import three_way_split
    df = shoppers.shoppers(spark, data_dir("sf0.01"))
    plan = plan_of(three_way_split(df, "customer_id", 514, bucket_bits=6))
    assert "SinglePartition" not in plan


def test_positions_have_no_global_window(spark):
    plan = plan_of(property_records.sort_properties(spark, data_dir("sf0.01")))
    assert "SinglePartition" not in plan and "Window" not in plan


def test_no_python_below_aggregates(spark):
    for df in (property_exploration.corr_matrix(spark, data_dir("sf0.01")),
               property_records.describe_numeric(spark, data_dir("sf0.01"))):
        plan = plan_of(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_p_values_run_after_aggregation(spark):
    plan = plan_of(property_exploration.pearson_age_error_by_county(spark, data_dir("sf0.01")))
    tree = plan.split("\n\n")[0]
    lines = tree.splitlines()
    python_at = [i for i, line in enumerate(lines) if "ArrowEvalPython" in line]
    agg_at = [i for i, line in enumerate(lines) if "HashAggregate" in line]
    assert python_at and agg_at and max(python_at) < min(agg_at)
