import random
from collections import Counter
from itertools import combinations

import pytest

from paychron.llm import cliques, frames, jaccard_join
from paychron.llm.components import find_connected_components
from paychron.llm.count_min import CountMin
from paychron.llm.jaccard_join import drop_near_duplicates, jaccard_components
from paychron.llm.routing import Route
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    smallest_reachable,
    split,
    with_conflicting_columns,
)
from tests.support import collect_tuples

RESULT_COLUMNS = ["doc_id", "n_shingles", "n_links", "component_id"]


def brute_force_jaccard_join(texts, width=5, min_percent=80):
    def build_shingles(words):
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [build_shingles(split(ascii_lower(text))) for text in texts]
    links = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and 100 * len(x & y) >= min_percent * len(x | y)
    ]
    degrees = Counter(node for link in links for node in link)
    roots = smallest_reachable(range(len(texts)), links)
    return [(n, len(shingle_sets[n]), degrees[n], roots[n]) for n in range(len(texts))]


def generate_mutated_corpus(seed):
    """Generate texts by making small edits to earlier ones, so similarities straddle any threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text(f"{seed}/{n}", length)
        for n, length in enumerate([3, 9, 40, 60, 90, 200])
    ]
    footer = generate_text(seed, 30)
    while len(texts) < 250:
        words = rng.choice(texts).split()
        for _ in range(rng.randrange(3)):
            words.insert(rng.randrange(len(words) + 1), f"W{rng.randrange(5)}")
        texts.append(" ".join(words + [footer] * (rng.random() < 0.1)))
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two words",
        generate_text(1, 9_000),
        generate_text(1, 10_000),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "measure, cost",
    [
        ({}, {}),
        ({}, {"group_members": 3, "block_bytes": 20_000}),
        ({}, {"block_bytes": 20_000, "sketch": CountMin(Route(10, 3), line_bits=11)}),
        ({"width": 2, "min_percent": 45}, {"group_members": 20, "block_bytes": 50_000}),
    ],
)
def test_links_and_components_match_brute_force(spark, measure, cost):
    texts = generate_mutated_corpus(len(measure) + len(cost))
    components_df = jaccard_components(
        with_conflicting_columns(documents(spark, texts)), **measure, **cost
    )
    assert collect_tuples(components_df, *RESULT_COLUMNS) == brute_force_jaccard_join(
        texts, **measure
    )


def test_threshold_is_inclusive_and_hot_keys_are_salted(spark, monkeypatch):
    monkeypatch.setattr(frames, "MIN_SALTED_ROWS", 10)
    texts = [
        generate_text(1, 84),
        generate_text(1, 104),
        generate_text(2, 83),
        generate_text(2, 104),
        *[generate_text(3, 20)] * 60,
    ]
    actual = collect_tuples(
        jaccard_components(documents(spark, texts)), *RESULT_COLUMNS
    )
    assert actual[:4] == [(0, 80, 1, 0), (1, 100, 1, 0), (2, 79, 0, 2), (3, 100, 0, 3)]
    assert actual[-1] == (63, 16, 59, 4)
    assert actual == brute_force_jaccard_join(texts)


def generate_near_duplicates(text, n_copies, edit_counts):
    """Return copies of `text`, each with a number of words replaced, drawn from `edit_counts`."""
    rng = random.Random(n_copies)
    copies = [text.split() for _ in range(n_copies)]
    for copy_index, words in enumerate(copies):
        for position in rng.sample(range(len(words)), rng.choice(edit_counts)):
            words[position] = f"edit{copy_index}"
    return [" ".join(words) for words in copies]


@pytest.mark.parametrize("broadcast", [True, False])
def test_preserves_links_between_cliques_and_to_non_members(
    spark, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(cliques, "MAX_BROADCAST_TOKENS", 0)
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(frames, "MIN_SALTED_ROWS", 30)
    texts = generate_near_duplicates(
        generate_text(1, 200), 90, [0, 1, 1, 2, 3, 4, 6]
    ) + generate_near_duplicates(generate_text(1, 226), 50, [1, 2])
    texts += generate_near_duplicates(
        generate_text(2, 240), 60, [1]
    ) + generate_near_duplicates(generate_text(2, 272), 40, [1, 1, 3])
    random.Random(0).shuffle(texts)
    components_df = jaccard_components(documents(spark, texts), group_members=8)
    assert collect_tuples(components_df, *RESULT_COLUMNS) == brute_force_jaccard_join(
        texts
    )


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    original_meetings = jaccard_join._SimilarityJoin.meetings
    counts = []

    def meetings_spy(join, groups):
        candidates_df = original_meetings(join, groups)
        counts.extend([groups.count(), candidates_df.count()])
        return candidates_df

    monkeypatch.setattr(jaccard_join._SimilarityJoin, "meetings", meetings_spy)
    components_df = jaccard_components(
        documents(spark, generate_near_duplicates(generate_text(1, 200), 1000, [1])),
        group_members=10,
    )
    assert collect_tuples(components_df, *RESULT_COLUMNS) == [
        (n, 196, 999, 0) for n in range(1000)
    ]
    n_groups, n_candidates = counts
    assert n_groups >= 100 and n_candidates <= 3 * n_groups


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_keeps_one_row_per_component(spark, monkeypatch, broadcast_ids):
    monkeypatch.setattr(jaccard_join, "MAX_BROADCAST_IDS", broadcast_ids)
    first = generate_text(1, 50)
    second = generate_text(2, 50)
    rows = [(7, first), (5, first + " end"), (3, second), (3, second), (9, second)]
    rows += [(None, second), (1, None), (2, None)]
    ids, texts = zip(*rows)
    docs = with_conflicting_columns(documents(spark, texts, ids))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (2,),
        (3,),
        (5,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_connected_components_of_path_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr(frames, "MIN_SALTED_ROWS", 30)
    path = random.Random(1).sample(range(24), 24)
    links = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 150)),
        (5000, 5000),
    ]
    components_df = find_connected_components(
        spark.createDataFrame(links, "a long, b long")
    )
    expected = dict.fromkeys(path, 0) | dict.fromkeys([*range(100, 150), 999], 100)
    assert dict(collect_tuples(components_df, "node", "component_id")) == expected
