"""Test shared operators against brute-force results, using multi-partition data with one hot key."""

import random
from itertools import accumulate, combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarterclose.operators import similarity
from quarterclose.operators.components import find_component_roots, link_by_shared_key
from quarterclose.operators.frames import (
    MissingColumnsError,
    union_by_name,
    require_columns,
)
from quarterclose.operators.ordering import with_row_numbers, with_running_total
from quarterclose.operators.outliers import find_sigma_clip_outliers
from quarterclose.operators.statistics import compute_summary_stats
from quarterclose.plans.formulas import flatten
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def make_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows)).repartition(5)


def make_skewed_rows(n_rows, value_fn):
    rng = random.Random(3)
    groups = ["hot"] * 6 + ["a", "b", "", None]
    return [
        {"group": rng.choice(groups), "id": i, "value": value_fn(rng)}
        for i in rng.sample(range(-n_rows, n_rows), n_rows)
    ]


@pytest.mark.parametrize("rows_per_file", ["0", "70"])
def test_row_numbers_and_running_totals_continue_across_files(
    spark, configure, rows_per_file
):
    configure({"spark.sql.files.maxRecordsPerFile": rows_per_file})
    rows = make_skewed_rows(1500, lambda rng: rng.randrange(5))
    expected_positions, expected_totals = [], []
    for group_rows in brute_force.group_rows(
        sorted(rows, key=lambda row: -row["id"]), "group"
    ).values():
        running_totals = list(accumulate(row["value"] for row in group_rows))
        expected_positions += [
            {**row, "position": n} for n, row in enumerate(group_rows, 1)
        ]
        expected_totals += [
            {**row, "running_total": total, "group_total": running_totals[-1]}
            for row, total in zip(group_rows, running_totals)
        ]
    assert_same_rows(
        with_row_numbers(make_df(spark, rows), ["group"], [F.desc("id")], "position"),
        expected_positions,
    )
    assert_same_rows(
        with_running_total(make_df(spark, rows), ["group"], [F.desc("id")], "value"),
        expected_totals,
    )


def test_summary_stats_are_exact(spark):
    rows = make_skewed_rows(
        2000,
        lambda rng: rng.choice([None, 7.0, float(rng.randrange(9)), rng.gauss(0, 5)]),
    )
    rows += [
        {"group": "four", "id": 0, "value": value} for value in (1.0, 2.0, 3.0, 10.0)
    ]
    rows += [
        {"group": "one", "id": 0, "value": 1.0},
        {"group": "none", "id": 0, "value": None},
    ]
    expected = [
        {"group": group, **brute_force.describe(row["value"] for row in group_rows)}
        for (group,), group_rows in brute_force.group_rows(rows, "group").items()
    ]
    assert_same_rows(compute_summary_stats(make_df(spark, rows), ["group"]), expected)


def test_sigma_clipping_matches_brute_force(spark):
    rows = [
        row
        for row in make_skewed_rows(900, lambda rng: rng.gauss(0, 1) ** 3)
        if row["group"] is not None
    ]
    edge_cases = {
        "flat": [0.1] * 30,
        "single": [5.0],
        "ladder": [0.1] * 40 + [1e3, 1e9, -1e15, 1e20],
    }
    rows += [
        {"group": g, "id": i, "value": v}
        for g, values in edge_cases.items()
        for i, v in enumerate(values)
    ]
    expected = [
        {**group_rows[index], "round_no": round_no}
        for group_rows in brute_force.group_rows(rows, "group").values()
        for index, round_no in brute_force.clip(
            [row["value"] for row in group_rows]
        ).items()
    ]
    assert max(row["round_no"] for row in expected) > 4
    assert_same_rows(
        find_sigma_clip_outliers(make_df(spark, rows), "group", "value", 3), expected
    )


def test_connected_components_handle_long_chains_and_hot_key(spark):
    nodes = random.Random(5).sample(range(-5000, 5000), 1500)
    chain = nodes[:600]
    cycle = nodes[600:700]
    hot_key_nodes = nodes[700:]
    sorted_chain = list(range(6000, 6200))
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *zip(sorted_chain, sorted_chain[1:]),
    ]
    memberships = [
        {"node": node, "key": key} for key, edge in enumerate(edges) for node in edge
    ]
    memberships += [{"node": node, "key": -1} for node in hot_key_nodes]
    expected = [
        (node, min(group))
        for group in (chain, cycle, hot_key_nodes, sorted_chain)
        for node in group
        if node > min(group)
    ]
    roots_df = find_component_roots(link_by_shared_key(make_df(spark, memberships)))
    assert collect_sorted_tuples(roots_df, "node", "parent") == sorted(expected)


def test_finds_all_similar_pairs_at_any_text_length(spark):
    rng = random.Random(7)
    alphabet = "abcdeé " + chr(0x1F600)
    length_limit = 64

    def apply_random_edit(text):
        pos = rng.randrange(len(text) + 1)
        return (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + text[pos + rng.randint(0, 1) :]
        )

    base_texts = [
        "".join(rng.choices(alphabet, k=n))
        for n in (
            2,
            8,
            9,
            20,
            length_limit - 1,
            length_limit,
            length_limit + 1,
            length_limit + 2,
            120,
        )
    ]
    texts = {
        apply_random_edit(apply_random_edit(base))
        for base in base_texts + ["a" * length_limit]
        for _ in range(12)
    } | {"", *base_texts}
    expected = [
        (text_a, text_b, distance)
        for text_a, text_b in combinations(sorted(texts), 2)
        if abs(len(text_a) - len(text_b)) <= 2
        and (distance := brute_force.edit_distance(text_a, text_b)) <= 2
    ]
    pairs_df = similarity.find_similar_pairs(
        make_df(spark, [{"text": text} for text in [*texts, *base_texts]])
    )
    assert collect_sorted_tuples(pairs_df, "text_a", "text_b", "distance") == expected


@pytest.mark.parametrize("n_texts", [2, 12])
def test_finds_all_similar_pairs_in_repetitive_texts(spark, n_texts):
    rng = random.Random(n_texts)
    groups = [
        {"".join(rng.choices("ab", k=rng.randrange(7))) for _ in range(n_texts)}
        for _ in range(400)
    ]
    affixes = [chr(0x4E00 + i) * 3 for i in range(400)]
    groups = [
        sorted(affix + text + affix for text in group)
        for affix, group in zip(affixes, groups)
    ]
    candidates = [pair for group in groups for pair in combinations(group, 2)]
    pairs_df = similarity.find_similar_pairs(
        make_df(spark, [{"text": text} for group in groups for text in group])
    )
    assert collect_sorted_tuples(pairs_df, "text_a", "text_b") == [
        pair for pair in candidates if brute_force.edit_distance(*pair) <= 2
    ]


def test_common_prefix_length_does_not_affect_candidate_count(spark):
    numbers = random.Random(3).sample(range(10**7, 10**8), 8000)

    def count_candidates(prefix):
        return similarity.generate_candidate_pairs(
            make_df(spark, [{"text": f"{prefix} {n}", "id": n} for n in numbers])
        ).count()

    assert count_candidates(
        "associação beneficente de assistência à saúde dos servidores"
    ) == count_candidates("saúde")


def test_error_lists_missing_columns_in_sorted_order(spark):
    with pytest.raises(MissingColumnsError, match="alfa, zeta"):
        require_columns(spark.range(1), ["zeta", "id", "alfa"])


def test_union_matches_columns_by_name(spark):
    dfs = [make_df(spark, [{"a": 1, "b": 2}] * 2), make_df(spark, [{"c": 3, "a": 4}])]
    assert collect_sorted_tuples(union_by_name(dfs), "a", "b", "c") == [
        (1, 2, None),
        (1, 2, None),
        (4, None, 3),
    ]


def test_flattens_formulas_nested_beyond_recursion_limit():
    formulas = {f"m{n}": {f"m{n - 1}": -1, "311": 2} for n in range(5000, 0, -1)}
    deepest = flatten(formulas)["m5000"]
    assert (deepest.depth, deepest.weights) == (5000, {"m0": 1, "311": 0})
