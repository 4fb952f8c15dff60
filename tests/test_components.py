"""Connected components on chains in several orders, stars and isolated nodes."""

import random

import numpy as np
import pandas as pd
import pytest

from civiclake.operators.components import connected_components, link_components


def test_star_and_isolated_node(spark):
    star = [(f"s{i:02d}", "hub") for i in range(30)]
    df = spark.createDataFrame(star + [("z", "own"), ("z", "own")], "node string, key string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert all(got[f"s{i:02d}"] == "s00" for i in range(30))
    assert got["z"] == "z"


def chain(order):
    return list(zip(order, order[1:]))


@pytest.mark.parametrize("order", ["ascending", "shuffled", "two smallest at opposite ends"])
def test_long_chain(spark, order):
    ids = list(range(300))
    if order == "shuffled":
        random.Random(5).shuffle(ids)
    elif order != "ascending":
        ids = [0, *range(2, 300), 1]
    df = spark.createDataFrame(chain(ids) + [(None, 3), (500, 500)], "a long, b long")
    got = {r.node: r.component for r in link_components(df).collect()}
    assert got == {**{i: 0 for i in range(300)}, 500: 500}


def test_links_that_change_when_computed_again(spark):
    """Links may come from a function that joins each group by other pairs every time."""

    def joined_at_random(batches):
        rng = np.random.default_rng()
        for part in batches:
            order = rng.permutation(part["id"].to_numpy())
            yield pd.DataFrame({"a": order[:-1], "b": order[1:]})

    links = spark.range(0, 60, 1, 1).mapInPandas(joined_at_random, "a long, b long")
    found = {r.node: r.component for r in link_components(links).collect()}
    assert found == dict.fromkeys(range(60), 0)


def test_each_link_is_computed_once(spark):
    calls = spark.sparkContext.accumulator(0)

    def counted(batches):
        for part in batches:
            calls.add(len(part))
            yield pd.DataFrame({"a": part["id"], "b": part["id"] + 1})

    link_components(spark.range(0, 5, 1, 1).mapInPandas(counted, "a long, b long")).count()
    assert calls.value == 5
