"""Tests for rebuilding, maintaining and querying the star schema."""

import pytest

from flowguard.operators import star
from flowguard.queries.common import read_stored_dimensions
from flowguard.sources import fetch
from flowguard.sources.tables import read_table
from tests.support import get_physical_plan, rows


@pytest.mark.parametrize("label", ["DDoS' OR '1' = '1", "{facts} :label \\", "ddos"])
def test_fetch_treats_parameter_as_literal(spark, tiny, label):
    facts_df = read_table(spark, tiny, "stored_facts")
    labels_df = read_table(spark, tiny, "stored_labels")
    assert fetch.fetch_flows_of_class(facts_df, labels_df, label).isEmpty()


def test_fetch_pushes_down_filters_and_prunes_columns(spark, tiny):
    flows_df = read_table(spark, tiny, "typed_flows")
    assert fetch.fetch_table(flows_df).count() == flows_df.count()
    plan = get_physical_plan(
        fetch.fetch_table(flows_df, ["label"], "source_port > 5", 3, ["flow_id"])
    )
    assert "GreaterThan(source_port,5)" in plan
    assert "struct<flow_id:bigint,source_port:int,label:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_dimension_id_lookups_do_not_shuffle_flows(spark, tiny):
    plan = get_physical_plan(
        star.look_up_dimension_ids(
            read_table(spark, tiny, "typed_flows"), read_stored_dimensions(spark, tiny)
        )
    )
    assert plan.count("BroadcastHashJoin") == 4
    assert "Exchange hashpartitioning" not in plan
