"""Tests for the generic DataFrame operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import product

import duckdb
import pyarrow as pa
import pytest

from parcelproof.functions import fill_template, literal
from parcelproof.operators import joins
from parcelproof.operators.components import connected_components
from parcelproof.operators.joins import key_join, lookup_join, pair_join, semi_join
from parcelproof.operators.ranges import Range, range_lookup
from parcelproof.operators.ranking import add_row_number, top_n_per_group
from parcelproof.operators.similarity import one_edit_pairs
from parcelproof.operators.skew import HOT_KEY_ROWS, find_hot_keys, with_row_id
from parcelproof.operators.statistics import exact_percentiles, trim_outliers
from parcelproof.session import session_conf
from tests.support import brute_force
from tests.support.compare import assert_same_rows


def make_df(spark, columns: str, rows):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=columns.split())
    )


@pytest.fixture
def uncoalesced(spark, as_if_large):
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def max_partition_fraction(df) -> float:
    sizes = Counter(
        row[0] for row in df.selectExpr("spark_partition_id()", "*").collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, uncoalesced, how):
    key_expr = (
        "CASE id % 6 WHEN 0 THEN 2 WHEN 1 THEN 3 WHEN 2 THEN NULL ELSE id END AS key"
    )
    df = spark.range(900).selectExpr(key_expr, "id")
    lookup_df = spark.range(0, 900, 2).selectExpr("id AS key", "-id AS found")
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("payload", ["id", "0"], ids=["different rows", "exact copies"])
def test_lookup_join_spreads_hot_key_across_partitions(spark, uncoalesced, payload):
    df = spark.range(0, 8000, 1, 1).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", f"{payload} AS x"
    )
    lookup_df = spark.range(8000).selectExpr("id AS key").groupBy("key").count()
    assert max_partition_fraction(df.join(lookup_df, "key", "left")) > 0.5
    assert max_partition_fraction(lookup_join(df, lookup_df, ["key"])) < 0.25


def test_find_hot_keys_returns_all_keys_above_per_partition_threshold(spark):
    df = spark.range(0, 31_000, 1, 2).selectExpr("IF(id < 30000, id % 1500, id) AS key")
    with session_conf(
        spark, {HOT_KEY_ROWS: "10", "spark.sql.shuffle.partitions": "400"}
    ):
        assert len(find_hot_keys(df, ["key"]).hashes) == 1500
    with session_conf(spark, {HOT_KEY_ROWS: "10"}):
        assert not find_hot_keys(df, ["key"])


def test_dimension_join_skips_broadcast_above_byte_threshold(spark, as_if_large):
    df = spark.range(50).toDF("key")

    def is_broadcast(width):
        dimension_df = spark.range(10).selectExpr(
            "id AS key", f"repeat('x', {width}) AS note"
        )
        joined_df = joins.dimension_join(df, dimension_df, ["key"])
        return "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()

    with session_conf(spark, {joins.DIMENSION_BROADCAST_BYTES: "2000"}):
        assert is_broadcast(width=10) and not is_broadcast(width=1000)


def test_row_ids_are_independent_of_row_order_within_partition(spark):
    rows = [("a", None), (None, "a"), ("b", "c"), ("b", "c"), (None, None), ("", "")]
    original_df, reversed_df = (
        make_df(spark, "x y", data).coalesce(1) for data in (rows, rows[::-1])
    )
    assert_same_rows(with_row_id(original_df), with_row_id(reversed_df))


def test_pair_join_handles_hot_keys_on_either_or_both_sides(spark, uncoalesced):
    left = spark.range(240).selectExpr("IF(id < 120, id % 2, id) AS key", "id AS a")
    right = spark.range(240).selectExpr(
        "IF(id % 3 = 0, id, IF(id < 99, 1, 200)) AS key", "id AS b"
    )
    expected_df = key_join(left, right, ["key"], "inner", "a != b")
    assert_same_rows(pair_join(left, right, ["key"], "a != b"), expected_df)


@pytest.mark.parametrize("words", [1, 1000], ids=["saturated filter", "roomy filter"])
def test_semi_join_is_exact_regardless_of_bloom_filter_size(
    spark, as_if_large, monkeypatch, words
):
    monkeypatch.setattr(joins, "_BLOOM_WORDS", words)
    df = spark.range(3000).selectExpr(
        "id", "nullif(IF(id < 1000, 7, id % 900), 14) AS key"
    )
    keys_df = spark.range(0, 900, 7).toDF("key")
    assert_same_rows(semi_join(df, keys_df), df.filter("key % 7 = 0"))


def test_range_lookup_selects_latest_overlapping_range(spark):
    rng = random.Random(1)
    starts = rng.sample(list(product("ab", range(0, 30, 3), range(-20, 300, 20))), 60)
    lookup_rows = [
        (
            key,
            day,
            rng.choice([day + 8, day, day - 1, None]),
            low,
            low + n * 37 % 200,
            n,
        )
        for n, (key, day, low) in enumerate(starts)
    ]
    rows = list(product("abc", [*range(-1, 38, 2), None], [*range(-21, 500, 13), None]))
    actual_df = range_lookup(
        make_df(spark, "key day pounds", rows),
        make_df(spark, "key opens closes low high rate", lookup_rows),
        ["key"],
        [Range("day", "opens", "closes"), Range("pounds", "low", "high")],
        {"rate": "best.rate", "fitting": "size(matches)"},
    )

    def compute_expected(key, day, weight):
        matches = [
            (start_day, low, rate)
            for lookup_key, start_day, end_day, low, high, rate in lookup_rows
            if None not in (day, weight, end_day)
            if lookup_key == key
            and start_day <= day <= end_day
            and low <= weight <= high
        ]
        return (max(matches)[2], len(matches)) if matches else (None, None)

    assert Counter(map(tuple, actual_df.collect())) == Counter(
        (*row, *compute_expected(*row)) for row in rows
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_add_row_number_is_consecutive_across_partitions(spark, uncoalesced, keys):
    df = spark.range(0, 3000, 1, 6).selectExpr(
        "CASE id % 4 WHEN 0 THEN 'hot' WHEN 1 THEN NULL WHEN 2 THEN 'copies' "
        "ELSE STRING(id div 12) END AS key",
        "IF(id % 4 = 2, 5, pmod(hash(id), 400)) AS place",
    )
    groups = defaultdict(list)
    for row in add_row_number(df, keys, "place", "number").collect():
        groups[row.key if keys else ()].append((row.number, row.place))
    assert sum(map(len, groups.values())) == 3000
    for group in groups.values():
        assert sorted(group) == list(
            enumerate(sorted(sort_key for _, sort_key in group), 1)
        )


@pytest.mark.parametrize("count", [3, 1200])
def test_top_n_per_group(spark, count):
    df = spark.range(2002).selectExpr("IF(id < 2000, NULL, 'few') AS key", "id")
    top_rows = top_n_per_group(
        df, ["key"], "-id", count, "rank", size="count(*)"
    ).collect()
    expected = [(None, 2000 - rank, rank, 2000) for rank in range(1, count + 1)]
    expected += [("few", 2001, 1, 2), ("few", 2000, 2, 2)]
    assert Counter(map(tuple, top_rows)) == Counter(expected)


def test_connected_components(spark, as_if_large):
    rng = random.Random(2)
    chain_edges = [(f"c{n:03}", f"c{n + 1:03}") for n in range(300)]
    star_edges = [("hub", f"spoke{n}") for n in range(150)]
    random_edges = [
        (f"é{rng.randrange(250)}", f"é{rng.randrange(250)}") for _ in range(120)
    ]
    edges = [
        *chain_edges,
        *star_edges,
        *random_edges,
        *star_edges[:5],
        ("", "blank"),
        ("alone", "alone"),
    ]

    groups = defaultdict(set)
    edges_df = make_df(spark, "a b", [*edges, (None, "loose")])
    for node, component in connected_components(edges_df).collect():
        groups[component].add(node)
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert set(map(frozenset, groups.values())) == {
        group for group in expected if len(group) > 1
    }
    assert all(component in members for component, members in groups.items())


def test_one_edit_pairs_returns_all_pairs_at_levenshtein_distance_one(spark):
    words = [
        "".join(letters) for size in range(5) for letters in product("ab_", repeat=size)
    ]
    left, right = words[::2], words[::3]
    expected_pairs = duckdb.execute(
        "FROM unnest(?) l(a), unnest(?) r(b) WHERE levenshtein(a, b) = 1", [left, right]
    ).fetchall()

    def to_multibyte(word):
        return word.replace("_", "📦")

    actual_df = one_edit_pairs(
        make_df(spark, "a", zip(map(to_multibyte, left))),
        make_df(spark, "b", zip(map(to_multibyte, right))),
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        (to_multibyte(a), to_multibyte(b)) for a, b in expected_pairs
    )


def test_exact_percentiles(spark):
    rows = (
        [("even", n) for n in range(1, 21)]
        + [(None, 7)] * 19
        + [(None, 9)] * 2
        + [("one", 4)]
    )
    actual_df = exact_percentiles(
        make_df(spark, "key value", rows),
        ["key"],
        "value",
        {"p50": 50, "p95": 95},
        size="count(*)",
    )
    expected = {("even", 20, 10, 19), (None, 21, 7, 9), ("one", 1, 4, 4)}
    assert set(map(tuple, actual_df.collect())) == expected


def test_trim_outliers(spark):
    rng = random.Random(3)
    groups = {
        "exactly three deviations": [100] * 9 + [107],
        "just over": [100] * 10 + [101],
        "one at a time": [1] * 40 + [8**power for power in range(1, 12)],
        "largest amounts": [10**12 - 1] * 50 + [10**12 - 2, 1],
        "single": [5],
    }
    for n in range(30):
        groups[f"random {n}"] = [
            int(9 * rng.paretovariate(1)) for _ in range(5 + 4 * n)
        ]
    rows = [(key, value) for key, values in groups.items() for value in values]

    inliers, iterations = defaultdict(list), Counter()
    for row in trim_outliers(
        make_df(spark, "key value", rows), ["key"], "value", 3
    ).collect():
        inliers[row.key] += [] if row.dropped_in else [row.value] * row.frequency
        iterations[row.key] = max(iterations[row.key], row.dropped_in or 0)
    for key, values in groups.items():
        assert (
            sorted(inliers[key]),
            iterations[key],
        ) == brute_force.reference_trim_outliers(sorted(values)), key
    assert (iterations["exactly three deviations"], iterations["one at a time"]) == (
        0,
        11,
    )


@pytest.mark.parametrize(
    "text", ["", "it's", "back\\slash", "${spark.app.name}", "a\nb 📦 %_"]
)
def test_string_literals_round_trip(spark, text):
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text


def test_templates_keep_decimal_places_and_propagate_null(spark):
    df = spark.sql("VALUES (5.20), (NULL) AS t(usd)").selectExpr(
        fill_template("{usd} owed")
    )
    assert [row[0] for row in df.collect()] == ["5.20 owed", None]
