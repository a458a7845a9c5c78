"""Chains of shifted rows against a comparison of all keys in plain Python."""

from collections import Counter

import pandas as pd
import pytest

from tallyframe.operators.links import connected_components
from tallyframe.operators.ordering import assign_group_folds
from tallyframe.plans import value, value_jobs


def joined(n, links):
    """The smallest number that each of n numbers reaches."""
    group = list(range(n))
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    return group


def matched_rows(table, groups):
    """Pairs of rows of which one is the other moved forward, by keys that occur once."""
    cells = [[list(r) for r in table[g].itertuples(index=False)] for g in groups]
    for lag in range(value.TEST_CUTOFF):
        heads = [tuple(v for g in cells for v in g[i][: -lag - 2]) for i in range(len(table))]
        tails = [tuple(v for g in cells for v in g[i][lag + 2 :]) for i in range(len(table))]
        once = [{k for k, n in Counter(keys).items() if n == 1} for keys in (heads, tails)]
        at = {k: i for i, k in enumerate(tails) if k in once[1]}
        yield from ((i, at[k]) for i, k in enumerate(heads) if k in once[0] and k in at)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_chains_equal_comparing_all_keys(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = value_jobs.value_series_chains(spark, data_dir).toPandas()
    groups = value.group_lists(value.column_groups(spark, data_dir))
    for split, name in value.SPLIT_TABLES.items():
        table = pd.read_parquet(f"{data_dir}/{name}.parquet")
        group = joined(len(table), matched_rows(table, groups))
        members = pd.DataFrame({"ID": table["ID"], "group": group}).groupby("group")["ID"]
        expected = {i: (c, n) for i, c, n in zip(table["ID"], members.transform("min"), members.transform("size"), strict=True)}
        found = rows[rows["split"] == split]
        assert {r.ID: (r.chain, r.chain_rows) for r in found.itertuples()} == expected
        if split == "test":
            assert found["fold"].isna().all()
        else:
            assert (found.groupby("chain")["fold"].nunique() == 1).all()
            sizes = [int((found["fold"] == k).sum()) for k in range(value.FOLDS)]
            assert sum(sizes) == len(table) and max(sizes) - min(sizes) <= found["chain_rows"].max()


def test_components_of_long_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200), (202, 201), (201, 202)]
    df = spark.createDataFrame([*links, (None, 3)], "a long, b long")
    group = joined(203, links)
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert {r["node"]: r["component"] for r in connected_components(df).collect()} == {x: group[x] for x in linked}
    assert connected_components(df.limit(0)).count() == 0


def test_folds_of_groups_are_balanced(spark):
    for sizes in ([9, 1, 1, 1], [5, 5, 5, 4, 4, 1, 1], [3], [2] * 11):
        groups = spark.createDataFrame(list(enumerate(sizes)), "key long, size long")
        folds = [0] * 3
        for r in assign_group_folds(groups, "key", "size", 3).collect():
            folds[r["fold"]] += r["size"]
        assert sum(folds) == sum(sizes) and max(folds) - min(folds) <= max(sizes)


def assert_not_broadcast(capsys, found, rows):
    found.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert found.count() == rows


def test_components_are_joined_without_broadcasts(spark, capsys):
    links = spark.range(1, 40).selectExpr("id AS a", "id - 1 AS b")
    assert_not_broadcast(capsys, connected_components(links), 40)


def test_matches_are_joined_without_broadcasts(spark, capsys):
    rows = spark.range(40).selectExpr("string(id) AS ID", "'test' AS split", "id AS position")
    matches = spark.range(1, 40).selectExpr("'test' AS split", "id", "id - 1 AS source", "int(0) AS lag", "1D AS recovered")
    assert_not_broadcast(capsys, value.compiled(rows, matches), 40)
    assert_not_broadcast(capsys, value.per_lag(rows, matches, [0]), 40)
    assert_not_broadcast(capsys, value.with_ids(rows, matches), 39)
