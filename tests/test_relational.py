"""Tests for relational operators, global ordering, salting, key validation and text functions."""

import random
from itertools import accumulate

import pytest

from domigrid.functions import text
from domigrid.operators import relational
from domigrid.operators.keys import KeyViolationError, check_primary_key
from domigrid.operators.ordering import with_exclusive_prefix_sum, with_row_number
from domigrid.operators.skew import salted_join
from tests.brute_force.addresses import house_value
from tests.brute_force.basics import fold, is_sound, is_zero
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows


def evaluate_sql(spark, sql: str, values: list) -> list:
    df = spark.createDataFrame(list(enumerate(values)), "n int, value string")
    return [result for _, result in sorted(df.selectExpr("n", sql).collect())]


def test_update_assignments_read_original_values(spark):
    df = spark.sql("VALUES (1, 2), (3, 4), (NULL, 6) AS t(a, b)")
    swapped = relational.update_where(df, {"a": "b", "b": "a"}, "a < 2")
    assert_same_rows(collect_rows(swapped), [(2, 1), (3, 4), (None, 6)])


def test_update_from_writes_matched_nulls_and_preserves_unmatched_rows(spark):
    target = spark.sql(
        "VALUES ('a', 1), ('b', 2), ('c', 3), (NULL, 4) AS t(key, value)"
    )
    source = spark.sql("VALUES ('a', NULL), ('b', 9), (NULL, 9) AS s(key, value)")
    updated = relational.update_from(target, source, ["key"], {"value": "source.value"})
    assert dict(collect_rows(updated)) == {"a": None, "b": 9, "c": 3, None: 4}


def test_columns_are_added_only_if_absent(spark):
    df = spark.sql("VALUES (1, 2) AS t(kept, obsolete)")
    evolved = relational.evolve_columns(
        df, {"kept": "string", "new": "date"}, ["obsolete", "gone"]
    )
    assert evolved.dtypes == [("kept", "int"), ("new", "date")] and collect_rows(
        evolved
    ) == [(1, None)]


def test_append_conforms_to_first_schema_and_preserves_leading_zeros(spark):
    first = spark.sql("SELECT '01000' cp, 'a' via")
    second = spark.sql("SELECT 7 extra, 2000 CP")
    appended = relational.append_conforming([first, second])
    assert sorted(collect_rows(appended)) == [("01000", "a"), ("2000", None)]


def test_flatten_expands_nested_structs_but_not_arrays(spark):
    nested = spark.sql(
        "SELECT struct(1 AS b, struct(2 AS d) AS c) AS a, array(struct(3)) AS e"
    )
    assert relational.flatten_nested(nested).columns == ["a_b", "a_c_d", "e"]


def test_top_n_per_key_applies_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 3 AS key", "id")
    top_df = relational.top_n_per_key(df, ["key"], ["id DESC"])
    assert dict(collect_rows(top_df)) == {0: 99, 1: 97, 2: 98}
    assert "Partial" in get_physical_plan(top_df)


def test_prefix_sum_accumulates_across_range_partitions(spark, settings):
    settings({"spark.sql.shuffle.partitions": 7, "spark.sql.adaptive.enabled": False})
    amounts = [random.Random(n).randrange(5) for n in range(500)]
    df = spark.createDataFrame(list(enumerate(amounts))[::-1], "n int, amount int")
    totals = with_exclusive_prefix_sum(df, ["n"], "amount", "before").select(
        "n", "before"
    )
    assert sorted(collect_rows(totals)) == list(
        enumerate(accumulate(amounts[:-1], initial=0))
    )
    assert "SinglePartition" not in get_physical_plan(totals)


def test_natural_sort_compares_digit_runs_as_numbers(spark):
    names = [
        "-1",
        "0",
        "01a",
        "1a",
        "2",
        "10",
        "9" * 30,
        "1" + "0" * 30,
        "a",
        "a2b",
        "a10b",
        "ab",
    ]
    df = spark.createDataFrame([(name,) for name in sorted(names)], "name string")
    ranked = with_row_number(df, [text.natural_sort_key("name"), "name"])
    assert dict(collect_rows(ranked)) == {
        name: rank for rank, name in enumerate(names, 1)
    }


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, settings, how
):
    settings({"spark.sql.shuffle.partitions": 8, "spark.sql.adaptive.enabled": False})
    facts = spark.range(6000).selectExpr(
        "id", "IF(id % 4 > 0, 7, nullif(id % 50, 0)) AS key"
    )
    lookup = spark.range(30).selectExpr("id AS key", "id * 10 AS value")
    joined = salted_join(facts, lookup, ["key"], how, ["id"], rows_per_salt=100)
    assert_same_rows(collect_rows(joined), collect_rows(facts.join(lookup, "key", how)))
    partition_sizes = (
        joined.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(count for _, count in collect_rows(partition_sizes)) < 2000


@pytest.mark.parametrize("values", ["(1), (2), (1)", "(1), (NULL)"])
def test_duplicate_or_null_primary_key_raises(spark, values):
    with pytest.raises(KeyViolationError):
        check_primary_key(spark.sql(f"VALUES {values} AS t(gid)"), "gid")


def test_normalise_text_handles_unicode(spark):
    # Synthetic strings with deliberately unusual whitespace and accents.
    values = [
        " Peñón \t\r\nde  ÁLAMO\n",
        "güero",
        "straße",
        "a b",
        "́ x",
        "Øł",
        "",
        None,
    ]
    assert evaluate_sql(spark, text.normalise_text("value"), values) == list(
        map(fold, values)
    )


def test_postcode_checks_match_entire_string(spark):
    values = [
        "0",
        "00000",
        "00000\n",
        "01000",
        "01000\n",
        "1000",
        "0100001",
        "٠١٠٠٠",
        "",
        " 0",
    ]
    assert evaluate_sql(spark, text.is_zero_postcode("value"), values) == list(
        map(is_zero, values)
    )
    assert evaluate_sql(spark, text.is_valid_postcode("value"), values) == list(
        map(is_sound, values)
    )


def test_parsed_house_numbers_have_at_most_six_digits(spark):
    values = ["012-A", "S/N", "0", "999999", "1000000", "0" * 30 + "7", "A1", "", None]
    assert evaluate_sql(spark, text.parse_house_number("value"), values) == list(
        map(house_value, values)
    )
