"""Test the physical plan properties required to scale to large tables."""

import re

import pytest

from riskloom.features.cards import roll_up_cards
from riskloom.features.installments import roll_up_payments
from riskloom.features.pos import roll_up_loans
from riskloom.incremental.loads import Load
from riskloom.scoring.ensemble import STANDARD_SCORERS, Ensemble
from riskloom.sources.inputs import Inputs
from tests.comparing import get_physical_plan


@pytest.fixture
def inputs(spark, small_dir, as_if_large, configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    return Inputs(spark, small_dir)


@pytest.mark.parametrize(
    ("name", "roll_up", "shuffles", "unread"),
    [
        ("installments_payments", roll_up_payments, 1, "num_instalment_number"),
        ("credit_card_balance", roll_up_cards, 2, "amt_balance"),
        ("pos_cash_balance", roll_up_loans, 2, "cnt_instalment_future"),
    ],
)
def test_history_is_scanned_once_and_partially_aggregated_before_shuffles(
    inputs, name, roll_up, shuffles, unread
):
    plan = get_physical_plan(roll_up(inputs[name]))
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert (
        plan.count("Exchange")
        == len(re.findall(r"Exchange.*\n.*HashAggregate.*partial_", plan))
        == shuffles
    )
    assert unread not in plan and "received_at" not in plan


def test_load_bounds_are_pushed_down_to_scan(inputs):
    payments_df = inputs["installments_payments"]
    plan = get_physical_plan(Load.named("2023-01-01..2023-04-01").of(payments_df))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(received_at.*LessThan\(received_at", plan
    )


@pytest.mark.parametrize("partitions", [8, 200])
def test_scoring_avoids_python_udfs_and_shuffling_saved_features(
    trained, inputs, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    plan = get_physical_plan(
        Ensemble.load(trained.models).score(inputs["application_test"])
    )
    assert plan.count("FileScan") == 6 and plan.count("Bucketed: true") == 4
    # Current and previous applications are each shuffled once. The joined rows need
    # another shuffle if the bucket count differs from the shuffle partition count.
    assert plan.count("Exchange") == 2 + (partitions != 8)
    assert not re.search("Python|Broadcast|Cartesian", plan)


@pytest.mark.parametrize("kind", STANDARD_SCORERS)
def test_small_id_filter_is_pushed_down_to_scan(trained, inputs, kind):
    plan = get_physical_plan(trained.score_ids(kind, [1, "2"]))
    assert (
        plan.count("FileScan")
        == len(re.findall(r"PushedFilters: \[.*In\(sk_id_curr, \[1,2\]\)", plan))
        == 1
    )
