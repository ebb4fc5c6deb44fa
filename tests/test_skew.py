import pytest

from morrowcast.operators import skew
from tests.builders import make_df


def test_split_hot_keys_isolates_only_hot_keys_and_preserves_all_rows(spark):
    df = spark.range(9 * skew.CROWDED_ROWS).selectExpr(
        "if(id % 3 = 0, NULL, id % 1000) AS key"
    )
    regular_df, hot_df = skew.split_off_crowded(df, ["key"])
    assert (regular_df.count(), hot_df.count()) == (
        6 * skew.CROWDED_ROWS,
        3 * skew.CROWDED_ROWS,
    )
    assert hot_df.filter("key IS NOT NULL").isEmpty()
    assert skew.split_off_crowded(regular_df, ["key"])[1] is None


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "salted"])
def test_lookup_join_matches_left_join(spark, capsys, threshold):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    df = spark.range(300).selectExpr("id", "if(id < 200, 0, nullif(id % 5, 4)) AS key")
    lookup_df = make_df(
        spark, "key bigint, fact string", [(0, "hot"), (1, "cold"), (9, "unused")]
    )
    joined_df = skew.lookup_join(df, lookup_df, ["key"], salt_by=["id"])
    joined_df.explain()
    assert ("_salt" in capsys.readouterr().out) == (threshold == "-1")
    assert (
        joined_df.orderBy("id").collect()
        == df.join(lookup_df, "key", "left").orderBy("id").collect()
    )


@pytest.mark.parametrize("limit", [3, 1_500])
def test_top_rows_below_and_above_window_group_limit_threshold(spark, limit):
    df = spark.range(4_002).selectExpr("id", "id < 4000 AS is_hot")
    actual = skew.top_rows(df, ["is_hot"], "id DESC", limit, rank="place").collect()
    assert {row.id: row.place for row in actual} == {4001: 1, 4000: 2} | {
        4000 - n: n for n in range(1, limit + 1)
    }


def test_rank_descending_matches_dense_rank_across_buckets(spark):
    df = spark.range(95).selectExpr("id % 2 AS key", "id DIV 3 AS value")
    ranked_df = skew.rank_descending(df, "key", "value", "value DIV 10", "place")
    rank_pairs = ranked_df.selectExpr(
        "place", "dense_rank() OVER (PARTITION BY key ORDER BY value DESC)"
    ).collect()
    assert len(rank_pairs) == 95
    assert all(actual == expected for actual, expected in rank_pairs)


def test_distinct_rows_partition_count_scales_with_input_size(spark):
    small, large = (
        skew.distinct_rows(spark.range(count)).rdd.getNumPartitions()
        for count in (1 << 19, 3 << 19)
    )
    assert large == 3 * small


def test_distinct_rows_deduplicates_regular_and_hot_keys(spark):
    df = spark.range(9 * skew.CROWDED_ROWS).selectExpr(
        "if(id % 3 = 0, NULL, id % 1000) AS key", "'a' AS `odd.name`"
    )
    actual = skew.distinct_rows(df).collect()
    assert len(actual) == 1_001 and {row.key for row in actual} == {None, *range(1_000)}
