"""Ordered column groups found from cells, against the listed groups and a made-up table."""

import random

import pytest

from tallyframe.operators.column_order import discover_column_groups
from tallyframe.plans import value, value_jobs


@pytest.mark.parametrize(("folder", "least"), [("sf0.01", 0.8), ("sf0.1", 0.95)])
def test_listed_groups_are_found(spark, data_root, folder, least):
    data_dir = f"{data_root}/{folder}"
    listed = value.group_lists(value.column_groups(spark, data_dir))
    found = {}
    for r in value_jobs.column_groups_discover(spark, data_dir).orderBy("group_no", "position").collect():
        found.setdefault(r["group_no"], []).append(r["column"])
    neighbours = {pair for columns in found.values() for pair in zip(columns, columns[1:], strict=False)}
    true = [pair for columns in listed for pair in zip(columns, columns[1:], strict=False)]
    assert sum(pair in neighbours for pair in true) >= least * len(true)
    returned = [c for columns in found.values() for c in columns]
    assert len(set(returned)) == len(returned)
    assert len(set(returned) - {c for columns in listed for c in columns}) <= 0.05 * len(returned)
    assert len(set(found[0]) & set(listed[0])) > 0.9 * len(listed[0])


def test_groups_of_different_widths_among_noise(spark):
    """Made-up series of two widths, shuffled columns, repeated rows, and cells that are zero or missing."""
    draw, widths, rows = random.Random(5), (18, 12), []
    names = [[f"{g}{i}" for i in range(w)] for g, w in zip("ab", widths, strict=True)]
    noise = [f"n{i}" for i in range(8)]
    for _ in range(150):
        series = [[draw.choice([0.0, draw.randrange(1, 10**6)]) if g else float(draw.randrange(1, 10**6)) for _ in range(60)] for g in (0, 1)]
        for start in draw.sample(range(2, 12), 3):
            row = {c: float(s[start + i]) for cols, s in zip(names, series, strict=True) for i, c in enumerate(cols)}
            row |= {c: draw.choice([None, 0.0, float(draw.randrange(1, 50))]) for c in noise}
            rows.append(row | {"target": series[0][start - 2], "split": "train"})
    features = [c for cols in names for c in cols] + noise
    draw.shuffle(features)
    schema = "split string, target double, " + ", ".join(f"{c} double" for c in features)
    data = [tuple(r[c] for c in ("split", "target", *features)) for r in rows + rows[:1] * 200]
    df = spark.createDataFrame(data, schema)
    assert discover_column_groups(df, "split", "target", features) == names
    assert discover_column_groups(df.limit(0), "split", "target", features) == []
