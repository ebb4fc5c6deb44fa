"""Tests for the conversation prefix trie. All conversations are synthetic."""

import hashlib
import random

import numpy as np
import pytest

from morrowcast.llm.parentheses import BalancedParentheses, encode_paths
from morrowcast.llm.prefix_trie import build_trie, with_ending_checksums
from tests.builders import make_df
from tests.llm.plain import reference_trie

SCHEMA = "conv_id long, turn long, role string, text string"
CONFLICTING_COLUMNS = ("depth", "path", "step", "part", "shard", "spine", "n_convs")


@pytest.fixture
def several_ranges(spark):
    """Disable AQE partition coalescing so small test inputs keep one range per shuffle partition."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def make_turns_df(spark, conversations: dict):
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]
    return make_df(spark, SCHEMA, random.Random(0).sample(rows, len(rows))).repartition(
        3
    )


def assert_matches_reference_trie(trie, conversations: dict) -> None:
    expected = reference_trie(conversations)
    for node in expected:
        ending_conv_ids = node.pop("ends")
        node |= {
            "n_ends": len(ending_conv_ids),
            "ends_sha256": hashlib.sha256(
                ",".join(map(str, ending_conv_ids)).encode()
            ).hexdigest(),
        }
    actual = (
        with_ending_checksums(trie).orderBy("conv_id", "depth").toArrow().to_pylist()
    )
    assert actual == sorted(expected, key=lambda node: (node["conv_id"], node["depth"]))


def test_balanced_parentheses_navigation():
    # Encode the paths a, ab, ac and d.
    encoded = encode_paths(np.array([1, 2, 2, 1]), np.array([0, 1, 1, 0]))
    tree = BalancedParentheses(encoded, 5)
    assert (
        "".join(
            ")("[bit]
            for bit in np.unpackbits(np.frombuffer(encoded, np.uint8), count=10)
        )
        == "((()())())"
    )
    assert tree.find_close(tree.opens).tolist() == [9, 6, 3, 5, 8]
    assert tree.enclose(tree.opens).tolist() == [-1, 0, 1, 1, 0]
    assert tree.rank(tree.opens).tolist() == [0, 1, 2, 3, 4]
    assert tree.leaf_rank(tree.find_close(tree.opens)).tolist() == [3, 2, 1, 2, 3]


@pytest.mark.parametrize("shard_turns", [1, 9, 60, 100_000])
def test_trie_matches_reference_regardless_of_shard_size(
    spark, several_ranges, shard_turns
):
    rng = random.Random(shard_turns)
    turns = [("user", "hi"), ("assistant", "hi"), ("user", "grüß dich"), ("", "")]
    conversations = {
        conv_id: rng.choices(turns, [8, 3, 1, 1], k=rng.randint(0, 7))
        for conv_id in [*rng.sample(range(-500, 5000), 400), -(2**63), 2**63 - 1]
    }
    conv_ids_df = make_df(
        spark, "conv_id long", [(conv_id,) for conv_id in conversations]
    )
    assert_matches_reference_trie(
        build_trie(make_turns_df(spark, conversations), conv_ids_df, shard_turns),
        conversations,
    )


def test_heavily_duplicated_conversation_is_spread_across_shards(spark, several_ranges):
    system_prompt = ("system", "Be brief.")
    conversations = {
        i: [system_prompt, ("user", str(i) if i % 3 else "hello")] for i in range(3000)
    }
    trie = build_trie(make_turns_df(spark, conversations), shard_turns=100)
    assert_matches_reference_trie(trie, conversations)
    assert trie.endings.selectExpr(
        "max(size(conv_ids))", "sum(size(conv_ids))"
    ).first() == (50, 3000)


def test_very_long_conversations(spark):
    turns_df = spark.range(60_000).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'user' AS role", "'abc' AS text"
    )
    nodes_df = build_trie(turns_df.filter("turn > 0"), shard_turns=1000).nodes
    root = nodes_df.filter("depth = 0").first()
    assert (nodes_df.count(), root.n_convs, root.n_leaves, root.saved_bytes) == (
        30_001,
        2,
        1,
        3 * 29_999,
    )


def test_handles_nulls_ties_duplicate_rows_and_conflicting_columns(spark):
    long_text = "🙂 word" * 200_000
    rows = [
        (1, 0, "user", "b"),
        (1, None, None, "a"),
        (2, 7, "", "a"),
        (2, 8, "user", None),
        (None, 0, "user", "x"),
    ]
    rows += [(3, 0, "user", long_text)] * 2 + [(4, 0, "user", "b"), (4, 0, "", "a")]
    rows += [(5, 0, "ab", "c"), (6, 0, "a", "bc")]
    turns_df = make_df(spark, SCHEMA, rows).selectExpr(
        "*", *(f"map(1, 2) AS {name}" for name in CONFLICTING_COLUMNS)
    )
    expected = {
        1: [("", "a"), ("user", "b")],
        2: [("", "a"), ("user", "")],
        3: [("user", long_text)] * 2,
    }
    assert_matches_reference_trie(
        build_trie(turns_df),
        expected | {4: expected[1], 5: [("ab", "c")], 6: [("a", "bc")]},
    )


def test_turns_with_same_number_and_role_are_ordered_deterministically(spark):
    rows = [
        (1, 0, "user", "x"),
        (1, 0, "user", "y"),
        (2, 5, "user", "y"),
        (2, 5, "user", "x"),
    ]
    assert [
        node.n_convs
        for node in build_trie(make_df(spark, SCHEMA, rows)).nodes.collect()
    ] == [2, 2, 2]


def test_empty_table_has_no_root_unless_conversation_ids_are_provided(spark):
    turns_df = make_df(spark, SCHEMA, [])
    assert_matches_reference_trie(build_trie(turns_df), {})
    assert_matches_reference_trie(
        build_trie(turns_df, make_df(spark, "conv_id int", [(4,), (4,), (3,)])),
        {3: [], 4: []},
    )
