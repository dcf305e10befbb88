"""Zones grouped by the course of their trips: every zone lies nearest to its own group's mean."""

import math

import pytest

from citypulse.plans import taxi_zones


def means_of(rows, values):
    groups = {}
    for r in rows:
        groups.setdefault(r["zone_group"], []).append([r[v] for v in values])
    return {g: [sum(c) / len(c) for c in zip(*members)] for g, members in groups.items()}


@pytest.mark.parametrize("different", [0, 1, 3, 9])
def test_groups_hold_their_nearest_curves(spark, different):
    rows = [(i, float(i % different), float((i % different) ** 2)) for i in range(40 * min(different, 1))]
    curves = spark.createDataFrame(rows, "id int, a double, b double")
    got = taxi_zones.group_curves(curves, ["a", "b"], 4).collect()
    assert len(got) == len(rows)
    means = means_of(got, ["a", "b"])
    assert len(means) == min(4, different)
    for r in got:
        apart = {g: math.dist((r["a"], r["b"]), m) for g, m in means.items()}
        assert r["distance"] == pytest.approx(apart[r["zone_group"]], abs=1e-9)
        assert r["distance"] <= min(apart.values()) * 1.01 + 1e-9


def test_every_zone_has_a_group(spark, tables):
    got = taxi_zones.zone_recovery_groups(spark, tables).collect()
    assert len({r["pu_location_id"] for r in got}) == len(got) > 100
    assert {r["zone_group"] for r in got} == {0, 1, 2, 3}
