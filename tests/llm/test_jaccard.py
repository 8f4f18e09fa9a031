from fractions import Fraction
from itertools import combinations

import numpy as np
from hypothesis import given, settings, strategies

from conclave.llm import jaccard, set_trie
from conclave.llm.components import connected_components
from conclave.runtime.scratch import Scratch
from conclave.runtime.workspace import create_small_dataframe
from tests.llm.samples import (
    ascii_lower,
    by_id,
    documents,
    make_edge_case_texts,
    generate_words,
    with_null_and_duplicate_ids,
    split_words,
)


def corpus() -> dict[int, str]:
    """Build a near-duplicate cluster, a chain of overlapping texts, exact duplicates and texts sharing only boilerplate."""
    rng = np.random.default_rng(0)
    base = generate_words(0, 120)
    texts = []
    for _ in range(60):
        words = base[: 120 - rng.choice([0, 0, 0, 8, 20])]
        for position in rng.integers(0, 25, rng.integers(0, 5)) * 4:
            words[position] = f"edit{rng.integers(2)}"
        texts.append(" ".join(words))
    chain_words = generate_words(1, 300)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 80, 4)]
    texts += [
        " ".join(generate_words(2, 60) + generate_words(seed, 30))
        for seed in range(100, 130)
    ]
    texts += [texts[-1].replace("k", "K").replace(" ", "\t\n")] * 10
    texts += ["one", "One two", "one  TWO", "two one", "Ñ", "ñ"]
    # Pairs with 9 vs. 10 and 8 vs. 10 shingles fall exactly on the Jaccard thresholds.
    texts += [" ".join(generate_words(3, 12)[:size]) for size in (11, 12)] + [
        " ".join(generate_words(4, 14)[:size]) for size in (12, 14)
    ]
    return (
        dict(zip((rng.permutation(len(texts)) * 3 - 50).tolist(), texts))
        | make_edge_case_texts()
    )


TEXTS = corpus()


def find_component_roots(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def brute_force_similar_pairs(shingle_size, threshold):
    shingles = {}
    for doc_id, text in TEXTS.items():
        words = split_words(ascii_lower(text))
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
            if words
        }
    pairs = (
        (a, b)
        for a, b in combinations(sorted(shingles), 2)
        if shingles[a] & shingles[b]
    )
    return shingles, [
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b]) >= threshold * len(shingles[a] | shingles[b])
    ]


small_sets = strategies.lists(
    strategies.sets(strategies.integers(0, 7), min_size=1), min_size=1, max_size=12
)


@settings(deadline=None)
@given(
    small_sets,
    small_sets,
    strategies.fractions(Fraction(1, 10), 1, max_denominator=10),
    strategies.integers(0, 2),
)
def test_trie_join_emits_each_pair_once_across_tasks(
    indexed, probes, threshold, n_unshared
):
    sides = [
        set_trie.EncodedSets(
            [np.array(sorted(elements)) for elements in side],
            np.array([len(elements) + n_unshared for elements in side]),
        )
        for side in (indexed, probes)
    ]
    tasks = (
        set_trie.join(*sides, threshold, np.arange(8) % 2 == task_id)
        for task_id in (0, 1)
    )
    assert sorted(
        tuple(row) for task in tasks for rows in task for row in rows.tolist()
    ) == [
        (i, j, len(a & b))
        for i, a in enumerate(indexed)
        for j, b in enumerate(probes)
        if len(a & b) >= threshold * (len(a | b) + 2 * n_unshared)
    ]


def test_groups_and_link_counts_match_brute_force(monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 8)
    groups_df = jaccard.near_duplicate_groups(
        documents(with_null_and_duplicate_ids(TEXTS)), 3, 0.9, count_links=True
    )
    shingles, edges = brute_force_similar_pairs(3, Fraction(9, 10))
    roots = find_component_roots(shingles, edges)
    expected = {
        d: [d, len(shingles[d]), roots[d], sum(d in edge for edge in edges)]
        for d in TEXTS
    }
    assert {
        doc_id: list(row.values()) for doc_id, row in by_id(groups_df).items()
    } == expected


def test_drop_near_duplicates_keeps_one_row_per_group(monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 8)
    docs_df = documents(with_null_and_duplicate_ids(TEXTS))
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    roots = set(
        find_component_roots(*brute_force_similar_pairs(5, Fraction(8, 10))).values()
    )
    assert {doc_id: row["text"] for doc_id, row in by_id(deduplicated_df).items()} == {
        root: TEXTS[root] for root in roots
    }
    assert deduplicated_df.columns == docs_df.columns


def test_similar_pairs_and_members_match_brute_force():
    pairs_df, members_df = jaccard.similar_pairs(documents(TEXTS), 2, 0.45)
    (shingles, edges), set_id_by_doc = brute_force_similar_pairs(
        2, Fraction(45, 100)
    ), {d: row["set_id"] for d, row in by_id(members_df).items()}
    set_pairs = {
        tuple(sorted((set_id_by_doc[a], set_id_by_doc[b])))
        for a, b in edges
        if shingles[a] != shingles[b]
    }
    expected = [
        (
            a,
            b,
            len(shingles[a] & shingles[b]),
            len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]),
        )
        for a, b in set_pairs
    ]
    assert sorted(map(tuple, pairs_df.collect())) == sorted(expected)


def test_trie_input_scales_linearly_with_cluster_size(spark, monkeypatch):
    """Compare two near-duplicate clusters, one four times as large, each with a few outliers that do not match the hub."""
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 16)
    texts = {}
    for first_id, size in (0, 200), (1000, 800):
        base = generate_words(first_id, 200)
        texts |= {first_id + i: " ".join([*base, f"own{i}"]) for i in range(size)}
        texts |= {
            first_id
            + size
            + i: " ".join([*base, *generate_words(first_id + i + 1, 22)])
            for i in range(6)
        }
    with Scratch(spark, "test") as scratch:
        join = jaccard._SimilarityJoin(documents(texts), 3, 0.9, scratch)
        assignments_df = join.seats()
        trie_input_df = join.tiles(assignments_df, join.hub_links(assignments_df))
        small_count, large_count = trie_input_df.selectExpr(
            "count_if(set_id < 1000)", "count_if(set_id >= 1000)"
        ).first()
        assert (
            assignments_df.count() >= len(texts)
            and small_count <= 206
            and large_count <= 806
        )
        assert join.tiles(assignments_df, None).count() > 30 * len(texts)


def test_connected_components_of_path_and_star_graphs(spark):
    path = np.random.default_rng(0).permutation(40).tolist()
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 130)),
        (7, 7),
        (500, 100),
    ]
    with Scratch(spark, "test") as scratch:
        actual = connected_components(
            create_small_dataframe("a long, b long", edges).coalesce(2), scratch
        ).collect()
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_empty_table():
    assert jaccard.near_duplicate_groups(documents([])).count() == 0
