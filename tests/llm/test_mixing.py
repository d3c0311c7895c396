import random
from collections import Counter
from fractions import Fraction
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtraffic.llm.mixing import (
    min_cost_flow,
    plan_mix,
    select_documents,
    allocate_quotas,
)
from airtraffic.llm.queries import alternating_weights
from tests.compare import assert_same_rows, records, to_sorted_tuples
from tests.llm.made_up import create_df, with_conflicting_columns

DOC_SIZE_SCHEMA = "doc_id long, source string, size long"
PATTERNS = [("a",), ("a", "b"), ("b", "c"), ("c",)]


def test_excess_quota_is_redistributed_until_all_targets_are_within_limits():
    limits = {"a": 30, "b": 300, "c": 2000, "d": 900, "e": 9}
    targets = allocate_quotas(Fraction(1000), {"a": 5, "b": 2, "c": 1, "d": 2}, limits)
    assert targets == pytest.approx(
        {"a": 30, "b": 300, "c": 670 / 3, "d": 1340 / 3, "e": 0}
    )


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.integers(0, 2), min_size=4, max_size=4),
    st.lists(st.integers(0, 4), min_size=3, max_size=3),
)
def test_min_cost_flow_matches_brute_force_optimum(pattern_sizes, quota_sizes):
    capacities = dict(zip(PATTERNS, pattern_sizes))
    quotas = dict(zip("abc", quota_sizes))
    arcs = [(pattern, source) for pattern in PATTERNS for source in pattern]

    def score_flow(arc_flows):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), flow in zip(arcs, arc_flows):
            outflow[pattern] += flow
            inflow[source] += flow
        if any(
            outflow[pattern] > 2 * capacities[pattern] for pattern in PATTERNS
        ) or not inflow <= Counter(quotas):
            return -1, 0
        return sum(arc_flows), -sum(
            max(outflow[pattern] - capacities[pattern], 0) for pattern in PATTERNS
        )

    flows = min_cost_flow(capacities, quotas, max_epochs=2)
    flow_ranges = (
        range(min(2 * capacities[pattern], quotas[source]) + 1)
        for pattern, source in arcs
    )
    assert score_flow([flows[pattern][source] for pattern, source in arcs]) == max(
        map(score_flow, product(*flow_ranges))
    )


def test_multi_source_documents_are_allocated_to_minimise_repetition(spark):
    patterns = [["big"]] * 600 + [["small", "big", "big"]] * 300 + [["small"]] * 100
    docs = create_df(
        spark,
        [(doc_id, sources, 10) for doc_id, sources in enumerate(patterns)],
        DOC_SIZE_SCHEMA.replace("string", "array<string>"),
    )
    plan = plan_mix(docs, {"big": 7, "small": 3})
    assert plan.flows[("big", "small")] == {"big": 1000, "small": 2000}
    selected = records(select_documents(docs, plan))
    assert Counter(tuple(row["credited"]) for row in selected) == {
        ("big",): 700,
        ("small",): 300,
    }


def test_whole_document_sampling_approximates_targets_regardless_of_partitioning(
    spark, setting
):
    rng = random.Random(0)
    sources = ["hot"] * 9000 + ["Z"] * 10 + ["a"] * 2000 + [None] * 800
    docs = create_df(
        spark,
        [
            (doc_id, source, int(rng.lognormvariate(5, 1.5)))
            for doc_id, source in enumerate(sources)
        ],
        DOC_SIZE_SCHEMA,
    )
    plan = plan_mix(docs, alternating_weights)
    assert (
        plan.targets["Z"] == 3 * plan.source_sizes["Z"]
        and plan.targets[None] == 3 * plan.source_sizes[None]
    )
    selected = select_documents(docs, plan).toArrow()
    for source, target in plan.targets.items():
        source_rows = [
            row for row in records(selected) if row["source"] == source and row["size"]
        ]
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            target, rel=1e-4
        )
        assert all(row["taken"] == row["copies"] * row["size"] for row in source_rows)
        assert all(
            abs(row["copies"] - target / plan.source_sizes[source]) < 1
            for row in source_rows
        )

    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "333")
    assert_same_rows(select_documents(docs.repartition(5), plan), selected)
    assert to_sorted_tuples(select_documents(docs, plan, seed=1)) != to_sorted_tuples(
        selected
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *[(1, "a", 10)] * 20_000,
        *[(None, None, 10)] * 10_000,
        (2, "a", None),
        (3, "wordless", 0),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, DOC_SIZE_SCHEMA), "taken", "copies", "words"
    )
    plan = plan_mix(docs, {"a": 1, None: 5, "wordless": 1})
    assert plan.targets == {"a": 50_000, None: 250_000, "wordless": 0}
    result = select_documents(docs, plan).groupBy("doc_id", "copies", "row").count()
    expected = [
        (1, 0, 15_000),
        (1, 1, 5000),
        (None, 2, 5000),
        (None, 3, 5000),
        (2, 0, 1),
        (3, 0, 1),
    ]
    assert_same_rows(
        result, [(doc_id, copies, "other", count) for doc_id, copies, count in expected]
    )
    assert (
        to_sorted_tuples(select_documents(docs.limit(0), plan_mix(docs.limit(0), {})))
        == []
    )
    with pytest.raises(ValueError, match="patterns"):
        plan_mix(docs, {}, max_patterns=2)
