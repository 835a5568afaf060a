"""Test the graph algorithms and the edit-distance join against brute-force results."""

import random
from collections import defaultdict
from itertools import combinations, pairwise, product

from cardwarden.operators import graphs, similarity
from cardwarden.operators.frames import create_literal_df
from cardwarden.operators.graphs import connected_components, find_nearest_origins
from cardwarden.operators.similarity import find_similar_pairs
from cardwarden.sources.scratch import materialize
from tests.support.by_hand import distances_from, edit_distance
from tests.support.comparison import assert_rows_equal, collect_rows


def make_links(spark, node_groups):
    """Build a (node, link) DataFrame in which each group of nodes shares one link."""
    rows = [
        (node, str(link)) for link, nodes in enumerate(node_groups) for node in nodes
    ]
    return create_literal_df(spark, rows, "node string, link string")


def test_connected_components_of_long_chain_star_and_ring(spark):
    chain = [f"chain{i:04d}" for i in range(1500)]
    star = ["hub", *(f"spoke{i}" for i in range(700))]
    ring = ["a", "b", "c"]
    edges = [*pairwise(chain), *(("hub", spoke) for spoke in star), *pairwise(ring * 2)]
    clique = [f"holder{i}" for i in range(900)]
    components = defaultdict(list)
    for node, label in collect_rows(
        connected_components(make_links(spark, [*edges, clique, ["alone"]]))
    ):
        components[label].append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, ring, clique])
    )


def test_nearest_origin_search_converges_in_few_iterations_on_long_chains(
    spark, monkeypatch
):
    length, calls = 3000, []
    monkeypatch.setattr(
        graphs, "materialize", lambda df: calls.append(1) or materialize(df)
    )
    chain = ["b", *(f"long{i}" for i in range(1, length)), "a"]
    loop = ["c", "knot", "left", "far", "right", "knot"]
    ring = ["out", "of", "reach", "out"]
    links = make_links(
        spark, [*pairwise(chain), *pairwise(loop), *pairwise(ring), ("c", "knot")]
    )
    expected = [
        *(
            (node, *min((index, "b"), (length - index, "a")))
            for index, node in enumerate(chain)
        ),
        *((node, distance, "c") for node, distance in zip(loop, (0, 1, 2, 3, 2))),
    ]
    assert_rows_equal(
        find_nearest_origins(
            links, create_literal_df(spark, zip("abc"), "node string")
        ),
        expected,
    )
    assert len(calls) < 25


def test_nearest_origins_match_brute_force_on_random_graph(spark):
    rng = random.Random(5)
    links = {(f"n{rng.randrange(200)}", f"l{rng.randrange(130)}") for _ in range(300)}
    origins = [f"n{i}" for i in range(0, 200, 25)] + ["alone"]
    neighbours = defaultdict(set)
    for (node, link), (other, other_link) in combinations(links, 2):
        if link == other_link:
            neighbours[node].add(other)
            neighbours[other].add(node)
    candidates_by_node = defaultdict(list)
    for origin in origins:
        for node, distance in distances_from(origin, neighbours).items():
            candidates_by_node[node].append((distance, origin))

    actual = find_nearest_origins(
        create_literal_df(spark, links, "node string, link string"),
        create_literal_df(spark, zip(origins), "node string"),
    )
    assert_rows_equal(
        actual,
        [(node, *min(candidates)) for node, candidates in candidates_by_node.items()],
    )


def test_finds_all_similar_pairs_with_rare_and_frequent_segments(spark):
    rng = random.Random(3)

    def random_word(min_length: int, max_length: int) -> str:
        return "".join(
            rng.choices("abя\U0001d400", k=rng.randint(min_length, max_length))
        )

    blocks = {
        "short": {random_word(0, 7) for _ in range(200)},
        "common start": {"namename" + random_word(3, 5) for _ in range(500)},
        "common end": {
            random_word(4, 4) + "ovich" + random_word(0, 1) for _ in range(350)
        },
    }
    rows = [(block, text) for block, texts in blocks.items() for text in texts]
    expected = [
        (block, a, b, distance)
        for block, texts in blocks.items()
        for a, b in combinations(sorted(texts), 2)
        if (distance := edit_distance(a, b)) <= 2
    ]
    texts = create_literal_df(spark, rows + rows[:20], "group string, name string")
    assert_rows_equal(find_similar_pairs(texts, "group", "name"), expected)


def test_deletion_keys_at_branch_points_alone_find_all_similar_pairs(
    spark_at_scale, monkeypatch
):
    monkeypatch.setattr(similarity, "_CROWDED", 0)
    words = [
        "".join(letters) for size in range(7) for letters in product("\0я", repeat=size)
    ]
    # Put each pair in its own block so that no third string adds a branch point.
    pairs = list(enumerate(combinations(sorted(words), 2)))
    rows = [(block, text) for block, pair in pairs for text in pair]
    distances = [(block, *pair, edit_distance(*pair)) for block, pair in pairs]
    texts = create_literal_df(spark_at_scale, rows, "group int, name string")
    assert_rows_equal(
        find_similar_pairs(texts, "group", "name"),
        [row for row in distances if row[-1] <= 2],
    )


def test_deletion_key_count_does_not_grow_with_name_length(spark):
    def count_keys(padding: str) -> int:
        rows = [(0, f"{padding}{i:03d}{padding}", 0) for i in range(200)]
        texts = create_literal_df(
            spark, rows, "block int, text string, odd_letters long"
        )
        return similarity._with_deletion_keys(texts).count()

    assert count_keys("name") == count_keys("name" * 100) < 200 * 20
