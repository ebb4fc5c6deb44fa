import pytest
from pyspark.sql.functions import lit

from morrowcast import DataError, Frequency, SettingsError
from morrowcast.operators import quality
from morrowcast.operators.frames import where_equal
from morrowcast.operators.rules import RULE_KINDS, Rule, count_violations, enforce_rules
from tests.builders import (
    INF,
    NAN,
    SALES,
    SALES_SCHEMA,
    day_at,
    day,
    make_df,
    make_sales_df,
    make_sales_rows,
)


def test_null_and_nan_count_as_missing_and_infinity_is_counted_separately(spark):
    history = make_sales_df(
        spark, {"a": [None, NAN, 1], "b": [-INF, NAN], None: [None]}
    )
    actual = {
        row[0]: tuple(row[1:])
        for row in quality.missing_values(history, SALES).collect()
    }
    assert actual == {"shop": (6, 1, 0, 0), "day": (6, 0, 0, 0), "sold": (6, 4, 1, 2)}


def test_duplicate_times_counts_every_row_in_a_duplicate_group(spark):
    history = make_df(
        spark,
        SALES_SCHEMA,
        [("a", day_at(minutes / 1440), 1) for minutes in (0, 0, 0, 20, 25, 50, 70)],
    )
    actual = quality.duplicate_times(
        history, SALES, {"quarter": Frequency("min", 15), "hour": Frequency("H")}
    )
    assert tuple(actual.first()) == ("a", 7, 3, 5, 6)


def test_missing_ranges_extend_to_latest_period_in_table(spark):
    rows = [
        *make_sales_rows({"whole": [1] * 7, "holes": [1]}),
        ("holes", day_at(3), None),
        ("holes", day_at(3.5), 1),
    ]
    actual = quality.missing_ranges(make_df(spark, SALES_SCHEMA, rows), SALES).collect()
    assert sorted(map(tuple, actual)) == [
        ("holes", day(1), day(2), 2, False),
        ("holes", day(4), day(6), 3, True),
    ]


def test_grid_mismatches_reports_wrong_ranges_and_gaps(spark):
    rows = [
        *make_sales_rows(
            {"exact": [1] * 3, "short": [1] * 2, "long": [1] * 4, "holed": [1]}
        ),
        ("holed", day_at(2), 1),
    ]
    actual = quality.grid_mismatches(
        make_df(spark, SALES_SCHEMA, rows), SALES, lit(day(0)), 3
    ).collect()
    assert {row.shop: row.reason for row in actual} == {
        "short": "wrong_range",
        "long": "wrong_range",
        "holed": "gap",
    }


def test_unknown_series_detects_new_combinations_of_known_identifiers(spark):
    known_df = make_df(spark, "store int, item int", [(1, 1), (2, 2), (3, None)])
    new_df = make_df(
        spark, "store int, item int", [(1, 1), (1, 2), (1, 2), (3, 1), (None, 9)]
    )
    actual = quality.unknown_series(
        new_df, known_df, ["store", "item"], rows="count(*)"
    )
    actual = actual.select(
        "store", "item", "rows", "store_known", "item_known"
    ).collect()
    assert sorted(map(tuple, actual)) == [(1, 2, 2, True, True), (3, 1, 1, False, True)]


def test_where_equal_treats_special_characters_literally(spark):
    names = ["it's", "back\\slash", "${spark.master}", "plain"]
    history = make_sales_df(spark, {name: [1, 2] for name in names})
    assert where_equal(history, {}).count() == 8
    for name in names:
        assert [
            row.shop
            for row in where_equal(history, {"shop": name, "day": day_at(1)}).collect()
        ] == [name]


RULES_AND_COUNTS = [
    (Rule("filled", "exists", "label"), (4, 2)),
    (Rule("listed", "in", "tags", ["a", "b"]), (3, 1)),
    (Rule("unlisted", "not_in", "label", ["12"]), (3, 1)),
    (Rule("equal", "eq", "x", 1), (3, 2)),
    (Rule("above", "sup", "x", 1), (3, 2)),
    (Rule("below", "inf", "x", 2), (3, 2)),
    (Rule("at_least", "sup_eq", "x", 1), (3, 1)),
    (Rule("at_most", "inf_eq", "x", 1), (3, 2)),
    (Rule("closed", "between", "x", (1, 2)), (3, 2)),
    (Rule("open", "between_strict", "x", (1, 2)), (3, 3)),
    (Rule("typed", "is_type", "x", "int"), (3, 3)),
    (Rule("numeral", "is_castable", "label", "int"), (3, 2)),
    (Rule("prefixed", "match", "label", "or|1"), (3, 2)),
    (Rule("within", "is_subset", "tags", ["a"]), (3, 1)),
    (Rule("own", "custom", ["x", "label"], "x < length(label)"), (3, 2)),
]


@pytest.fixture(scope="module")
def mixed(spark):
    rows = [
        (1, "north", ["a"]),
        (NAN, "12", []),
        (INF, "", ["a", "z"]),
        (None, None, None),
    ]
    return make_df(spark, "x double, label string, tags array<string>", rows)


def test_counts_violations_for_every_rule_kind(mixed):
    rules = [rule for rule, _ in RULES_AND_COUNTS]
    assert tuple(rule.kind for rule in rules) == RULE_KINDS
    actual = {
        name: tuple(counts)
        for name, *counts in count_violations(mixed, rules).collect()
    }
    assert actual == {rule.name: counts for rule, counts in RULES_AND_COUNTS}


def test_rule_violations_raise_data_error_with_rule_messages(mixed):
    enforce_rules(mixed, [Rule("text", "is_type", "label", "str")])
    with pytest.raises(
        DataError, match=r"x must be above 1 \(2 of 3 rows fail\); Name it"
    ):
        enforce_rules(
            mixed,
            [
                Rule("above", "sup", "x", 1),
                Rule("filled", "exists", "label", message="Name it"),
            ],
        )


def test_unknown_rule_kind_raises_settings_error():
    with pytest.raises(SettingsError, match="kind"):
        Rule("odd", "is_prime", "x")
