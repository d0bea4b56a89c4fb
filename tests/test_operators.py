"""Tests for generic DataFrame operators against pure Python reference implementations."""

import random
import statistics
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from closebook.functions.money import exact_sum
from closebook.operators.components import connected_components
from closebook.operators.history import build_version_history
from closebook.operators.medians import exact_medians
from closebook.operators.ordered import assign_range_slices, with_running_total
from tests import brute_force


@pytest.fixture
def chance() -> random.Random:
    return random.Random(3)


def test_exact_sum_is_independent_of_summation_order(spark, chance):
    cents = [chance.randrange(-(10**8), 10**8) for _ in range(2000)]
    groups = {"mixed": cents, "cancelling": cents + [-cent for cent in cents]}
    amounts = [(name, cent / 100) for name, group in groups.items() for cent in group]
    df = spark.createDataFrame(
        [*amounts, ("unknown", None)], "name string, amount double"
    )
    for num_partitions in (1, 7):
        sums_df = (
            df.repartition(num_partitions).groupBy("name").agg(exact_sum("amount"))
        )
        assert dict(sums_df.collect()) == {
            "mixed": sum(cents) / 100,
            "cancelling": 0,
            "unknown": None,
        }


def test_medians_are_exact_across_distributions(spark, chance, many_partitions):
    groups = {
        "one": [4.2],
        "two_far_apart": [-1e300, 3.0],
        "all_equal": [0.1] * 50,
        "around_zero": [-0.0, 0.0, -5e-324, 5e-324, 0.0],
        "cents": [round(chance.lognormvariate(5, 2), 2) for _ in range(3000)],
        "neighbouring_doubles": [1 + step * 2**-52 for step in range(1001)]
        + [0.999, 1.001],
        "negative": [-chance.random() for _ in range(400)],
    }
    values = [
        (name, value) for name, group in groups.items() for value in [*group, None]
    ]
    df = spark.createDataFrame(values, "name string, amount double")
    medians = exact_medians(df, ["name"], F.col("amount"), "median").collect()
    assert {name: (size, median) for name, size, median in medians} == {
        name: (len(group), statistics.median(group)) for name, group in groups.items()
    }


def test_running_total_accumulates_across_slices_and_partitions(
    spark, chance, many_partitions
):
    amounts = [chance.randrange(-5, 100) for _ in range(5000)]
    shuffled_rows = chance.sample(list(enumerate(amounts, start=1)), len(amounts))
    df = spark.createDataFrame(shuffled_rows, "place int, amount int")
    sliced_df = assign_range_slices(df, ["place"])
    assert sorted(with_running_total(sliced_df, ["place"], "amount").collect()) == [
        (position, amount, position, running_total, sum(amounts))
        for position, (amount, running_total) in enumerate(
            zip(amounts, accumulate(amounts)), start=1
        )
    ]


def test_version_history_handles_hot_key_spanning_all_partitions(
    spark, many_partitions
):
    states = ["a"] * 700 + [None] * 3 + ["b", "a"] + ["c"] * 400 + ["a"]
    observations = [
        ("hot", event_time, state) for event_time, state in enumerate(states)
    ]
    df = spark.createDataFrame(observations, "id string, moment int, name string")
    changes = [next(run) for _, run in groupby(observations, key=lambda row: row[2])]
    end_times = [event_time for _, event_time, _ in changes[1:]] + [None]
    assert sorted(
        build_version_history(df, "id", ["name"], ["moment"], "moment").collect()
    ) == [
        ("hot", version, state, start, end, end is None)
        for version, ((_, start, state), end) in enumerate(
            zip(changes, end_times), start=1
        )
    ]


def test_connected_components_span_partitions(
    spark, chance, configure, many_partitions, monkeypatch
):
    monkeypatch.setattr("closebook.operators.components._UNITED_BATCHES", 1)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    nodes = [chance.randrange(-(2**63), 2**63) for _ in range(500)]
    chain_nodes = nodes[:150]
    star_nodes = nodes[150:400]
    sparse_nodes = nodes[400:]
    edges = [*pairwise(chain_nodes), *((star_nodes[0], node) for node in star_nodes)]
    edges += [tuple(chance.sample(sparse_nodes, 2)) for _ in range(50)]

    components_df = connected_components(
        spark.createDataFrame(edges, "node bigint, other bigint")
    )
    members = components_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert all(component in group for component, group in members)
    expected = brute_force.merge_overlapping(map(set, edges))
    assert sorted(sorted(group) for _, group in members) == sorted(
        map(sorted, expected)
    )
