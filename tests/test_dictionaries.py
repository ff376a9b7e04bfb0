"""Tests for order-preserving dictionary encoding and the merchant rollup that uses it."""

import pytest

from stepwell import ONBOARDING
from stepwell.operators.dictionaries import OrderedCodes
from stepwell.operators.progress import (
    compute_merchant_progress,
    compute_merchant_progress_encoded,
)
from stepwell.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.plan_shapes import collect_executed_nodes
from tests.tables import SIGNUP, make_event, table

# Sorted by UTF-8 bytes, as in Spark. UTF-16 ordering would swap the last two values.
SORTED_VALUES = ["", " ", "A", "A ", "a", "é", "z" * 2000, "é", "～", "\U0001f600"]


def channels(*values):
    return table(
        "onboarding_events",
        [
            make_event(event_id, "a", SIGNUP, 0, channel=value)
            for event_id, value in enumerate(values)
        ],
    )


def test_encoding_preserves_spark_sort_order_and_round_trips():
    events_df = channels(None, *reversed(SORTED_VALUES), "A")
    codes = OrderedCodes.of(events_df, ["channel", "device"])
    assert codes.texts == {"channel": SORTED_VALUES, "device": []}
    sorted_by_value, sorted_by_code = (
        df.orderBy("channel", "event_id").select("event_id")
        for df in (events_df, codes.encode(events_df))
    )
    assert sorted_by_code.collect() == sorted_by_value.collect()
    assert_same_rows(
        codes.decode(codes.encode(events_df)).collect(), events_df.collect()
    )


def test_encode_raises_on_value_missing_from_dictionary():
    codes = OrderedCodes.of(channels("A"), ["channel"])
    with pytest.raises(Exception, match="channel holds a value"):
        codes.encode(channels("A", "B")).collect()


@pytest.mark.parametrize(("max_bytes", "sorts"), [(2**20, False), (100, True)])
def test_rollup_uses_sort_aggregate_only_if_dictionary_is_too_large_to_broadcast(
    spark, awkward_dir, max_bytes, sorts
):
    events_df = read_table(spark, awkward_dir, "onboarding_events")
    rollup_df = compute_merchant_progress_encoded(events_df, ONBOARDING, max_bytes)
    node_names = [node.nodeName() for node in collect_executed_nodes(rollup_df)]
    assert (
        ("SortAggregate" in node_names)
        == ("Sort" in node_names)
        == ("BroadcastExchange" not in node_names)
        == sorts
    )
    assert node_names.count("Exchange") == 1
    assert_same_rows(
        rollup_df.collect(), compute_merchant_progress(events_df, ONBOARDING).collect()
    )


def test_empty_event_log_yields_no_merchants():
    assert compute_merchant_progress_encoded(channels(), ONBOARDING).isEmpty()
