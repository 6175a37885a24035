"""Test the physical plan properties that jobs need to scale to large tables."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.operators import cleaning, history, indicators, promotions
from shelfprice.plans.extraction import extract_listings
from shelfprice.plans.inputs import Inputs
from shelfprice.scaling.ordering import with_row_number
from shelfprice.sources import storage
from shelfprice.sources.tables import repartition_if_needed


def explain_plan(df: DataFrame) -> str:
    query_execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        query_execution, "formatted"
    )


def find_plan_nodes(df: DataFrame, node_type: str) -> list[str]:
    return re.findall(
        rf"^\(\d+\) {node_type}\b.*?\n\n", explain_plan(df), re.MULTILINE | re.DOTALL
    )


@pytest.fixture
def inputs(spark, tiny_dir):
    return Inputs(spark, tiny_dir)


def test_cleaning_deduplicates_before_its_only_shuffle(inputs):
    clean_df = cleaning.clean_listings(inputs.table("raw_listings"))
    assert len(find_plan_nodes(clean_df, "Exchange")) == 1
    assert "Partial" in find_plan_nodes(clean_df, "WindowGroupLimit")[0]
    assert "Python" not in explain_plan(clean_df)


def test_filters_do_not_reparse_text(inputs):
    filters = find_plan_nodes(
        history.daily_prices(inputs.table("raw_listings")), "Filter"
    )
    assert filters and not any("RLIKE" in condition for condition in filters)


def test_item_windows_share_one_shuffle(inputs):
    daily_df = history.daily_prices(inputs.table("raw_listings"))
    for analysis in (history.price_intervals, promotions.promotion_spells):
        assert (
            len(find_plan_nodes(analysis(daily_df), "Exchange"))
            == len(find_plan_nodes(daily_df, "Exchange")) + 1
        )


def test_extracted_listings_are_written_once(spark, tiny_dir, tmp_path):
    scratch_glob = f"{storage.get_shared_folder(spark)}/{{*,*/rdd-*}}"
    paths_before = set(storage.glob_paths(spark, scratch_glob))
    assert not extract_listings(spark, tiny_dir, tmp_path).isEmpty()
    assert set(storage.glob_paths(spark, scratch_glob)) <= paths_before


def test_indicator_filter_is_pushed_down_and_valid_xml_is_not_shuffled(inputs):
    values_df = inputs.indicator_values([318], "01/01/2025", None)
    assert (
        "EqualTo(codigo_indicador,318)" in find_plan_nodes(values_df, "Scan parquet")[0]
    )
    assert len(find_plan_nodes(values_df, "ArrowEvalPython")) == 1
    assert not any(
        "xml_body" in shuffle for shuffle in find_plan_nodes(values_df, "Exchange")
    )

    parsed_df = indicators.parse_responses(inputs.table("indicator_responses"))
    assert not find_plan_nodes(parsed_df, "Exchange")
    assert parsed_df.filter("problem IS NULL AND xml_body IS NOT NULL").isEmpty()


def test_row_numbering_uses_one_task_per_range(spark, as_if_large):
    numbered_df = with_row_number(spark.range(4000), "n", ["id"])
    partition_stats = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("n"))
        .collect()
    )
    assert len(partition_stats) == 4 and all(
        row_count < 1400 for _, row_count, _ in partition_stats
    )


def test_repartitions_only_when_partitions_are_too_few(spark):
    assert not find_plan_nodes(
        repartition_if_needed(spark.range(100, numPartitions=8)), "Exchange"
    )
    assert find_plan_nodes(
        repartition_if_needed(spark.range(100, numPartitions=1)), "Exchange"
    )


def test_iterate_keeps_only_final_state_in_shared_folder(spark):
    state_glob = f"{storage.get_shared_folder(spark)}/state-*"
    paths_before = set(storage.glob_paths(spark, state_glob))
    final_df = storage.iterate(
        spark.range(1),
        lambda state: state.selectExpr("id + 1 AS id"),
        until=lambda state: state.first().id == 3,
    )
    (state_path,) = set(storage.glob_paths(spark, state_glob)) - paths_before
    assert final_df.collect() == spark.read.parquet(state_path).collect() == [(3,)]


def test_shared_folder_must_be_configured_on_cluster():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.get_shared_folder(cluster_session)
