"""Generic operators and the warehouse's storage rules."""

from pyspark.sql import functions as F

from civiclake.operators import first_per_group, top_k, top_k_per_group
from civiclake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from civiclake.sources.warehouse import Warehouse


def test_first_and_top_k_per_group(spark):
    df = spark.createDataFrame(
        [("a", 3, 1), ("a", 5, 2), ("a", 5, 1), (None, 1, 1), (None, 2, 2), ("b", 9, 9)], "k string, v int, t int"
    )
    first = {r.k: (r.v, r.t) for r in first_per_group(df, ["k"], [F.col("v").desc(), F.col("t")]).collect()}
    assert first == {"a": (5, 1), None: (2, 2), "b": (9, 9)}
    top = sorted((r.k or "", r.rank, r.v) for r in top_k_per_group(df, ["k"], [F.col("v").desc(), F.col("t")], 2).collect())
    assert top == [("", 1, 2), ("", 2, 1), ("a", 1, 5), ("a", 2, 5), ("b", 1, 9)]
    best = [(r.rank, r.v) for r in top_k(df, [F.col("v").desc(), F.col("t")], 3).orderBy("rank").collect()]
    assert best == [(1, 9), (2, 5), (3, 5)]


def _rows(spark, batch, n):
    recs = []
    for seq in range(n):
        r = dict.fromkeys(BRONZE_COLUMNS)
        r.update(permitnumber=f"P{batch}-{seq}", geom="null", geo_point_2d="null", _batch_id=batch, _seq=seq)
        recs.append(tuple(r[c] for c in BRONZE_COLUMNS))
    return spark.createDataFrame(recs, BRONZE_SCHEMA)


def test_reloaded_batches_replace_seed_rows(spark, tmp_path):
    seed = _rows(spark, 1, 3).unionByName(_rows(spark, 2, 3))
    wh = Warehouse(spark, str(tmp_path / "wh"), {"permit_records": seed})
    wh.load_batches(_rows(spark, 2, 5))
    counts = {r._batch_id: r["count"] for r in wh.bronze().groupBy("_batch_id").count().collect()}
    assert counts == {1: 3, 2: 5}
    assert wh.own_batch_ids() == [2]
    plan = wh.bronze()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_a_load_can_ignore_its_own_earlier_attempt(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.append("t", spark.createDataFrame([("a",)], "k string"), "load1")
    wh.append("t", spark.createDataFrame([("b",)], "k string"), "load2")
    assert sorted(r.k for r in wh.table("t").collect()) == ["a", "b"]
    assert sorted(r.k for r in wh.table("t", exclude_load="load2").collect()) == ["a"]
    wh.append("t", spark.createDataFrame([("c",)], "k string"), "load2")
    assert sorted(r.k for r in wh.table("t").collect()) == ["a", "c"]
