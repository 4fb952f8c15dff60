"""Scalar cleaning, key, list, date and location expressions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civiclake import functions as C


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("o'brien-SMITH 3rd a_b", "O'Brien-Smith 3rd A_B"),
        ("st. ives's hill", "St. Ives'S Hill"),
        ("RENOVATION", "Renovation"),
        (" renovation ", " Renovation "),
        ("josé ÉCOLE", "José École"),
        ("", ""),
        (None, None),
        ("a\tb\nc", "A\tB\nC"),
    ],
)
def test_title_case(spark, raw, expected):
    assert one(spark, C.title_case("x"), raw) == expected


@pytest.mark.parametrize(
    "raw, label, lookup",
    [(" renovation ", "Renovation", "Renovation"), (" ", "Unknown", ""), ("", "Unknown", ""), (None, "Unknown", "Unknown"),
     ("\tx", "\tX", "\tX")],
)
def test_labels(spark, raw, label, lookup):
    assert one(spark, C.dimension_label("x"), raw) == label
    assert one(spark, C.lookup_label("x"), raw) == lookup


@pytest.mark.parametrize(
    "raw, expected",
    [("o'brien & sons", "OBrien  Sons"), ("josé", "Jos"), ("o'brien", "OBrien"), ("obrien", "Obrien"),
     ("***", ""), ("N/A", "NA"), (None, None), ("  unknown ", "Unknown")],
)
def test_clean_party_name(spark, raw, expected):
    assert one(spark, C.clean_party_name("x"), raw) == expected


@pytest.mark.parametrize(
    "raw, tokens",
    [("{}", []), ('{""}', []), (None, []), ("{Office,\"Light Industry\"}", ["Office", "Light Industry"]),
     ('{"Shop, Small",""}', ["Shop", "Small", ""]), ("{a, b ,c}", ["a", "b", "c"]), ("{x,}", ["x", ""])],
)
def test_split_tokens(spark, raw, tokens):
    assert one(spark, C.split_tokens("x"), raw) == tokens


@pytest.mark.parametrize(
    "arr, text",
    [
        (["Office", "Light Industry"], '{Office,"Light Industry"}'),
        ([], "{}"),
        (None, None),
        (["", "null", "NULL", 'a"b', "c\\d", "x,y", "{z}"], '{"","null","NULL","a\\"b","c\\\\d","x,y","{z}"}'),
        (["a", None], "{a,NULL}"),
    ],
)
def test_array_to_literal(spark, arr, text):
    assert one(spark, C.array_to_literal("x"), arr, "x array<string>") == text


def test_array_literal_reads_back(spark):
    arr = ["Office", "Light Industry", "Retail"]
    df = spark.createDataFrame([(arr,)], "x array<string>").select(C.split_tokens(C.array_to_literal("x")).alias("t"))
    assert df.first()["t"] == arr


def test_surrogate_key(spark):
    df = spark.createDataFrame([("BP1", None, "Unknown", "")], "a string, b string, c string, d string")
    r = df.select(
        C.surrogate_key("a", "b").alias("pair"), C.surrogate_key("c").alias("u"), C.surrogate_key("d").alias("e"),
        C.surrogate_key("b").alias("n"), C.surrogate_key("a", C.surrogate_key(F.lit("Office"))).alias("p2"),
    ).first()
    assert r["pair"] == "5868dd9c3b57d639c4ae885c51ca8c54"
    assert r["u"] == "88183b946cc5f0e8c96b2e66e1c74a7e"
    assert r["e"] == r["n"] == "d41d8cd98f00b204e9800998ecf8427e"
    assert r["p2"] == "aed2ed2b3f41555fa75be2ef583c199d"


@pytest.mark.parametrize(
    "raw, expected",
    [("2024-03-01", dt.date(2024, 3, 1)), ("20240322", dt.date(2024, 3, 22)), ("10/30/2023", dt.date(2023, 10, 30)),
     ("2024-02-30", None), ("2023-13-01", None), ("x", None), ("", None), ("2024-1-5", None), (" 2024-03-01", None),
     (None, None)],
)
def test_parse_date_text(spark, raw, expected):
    assert one(spark, C.parse_date_text("x"), raw) == expected


@pytest.mark.parametrize(
    "raw, ok",
    [("null", True), ('{"lon": 1.5}', True), ("NaN", False), ("{x", False), (None, True), ("", False),
     ("{} x", False), ("1 2", False), (' {"a": [1, 2]}\n', True), ('"s p"', True), ("[1] x", False), ("12", True),
     ("{} {}", False), ('{"a":1}{"b":2}', False), ('{"a":1}x}', False), ('{"a":1,"a":2}', True), ("1,2", False),
     ("1],[2", False), ('1},{"v":2', False)],
)
def test_is_valid_json(spark, raw, ok):
    assert one(spark, C.is_valid_json("x"), raw) is ok


def test_previous_local_day_across_dst(spark):
    # 2024-03-11 06:30 UTC is still 2024-03-10 in Vancouver, so the run asks for 2024-03-09
    ts = dt.datetime(2024, 3, 11, 6, 30)
    assert one(spark, C.previous_local_day("x"), ts, "x timestamp") == "2024-03-09"
    assert one(spark, C.local_date("x"), ts, "x timestamp") == dt.date(2024, 3, 10)


def test_nested_to_json_keeps_null_and_text(spark):
    df = spark.createDataFrame([(None,), ((1.5, None),)], "p struct<lon double, lat double>")
    got = [r["j"] for r in df.select(C.nested_to_json("p").alias("j")).collect()]
    assert got == ["null", '{"lon":1.5,"lat":null}']


def test_sorted_list_text_order(spark):
    df = spark.createDataFrame([(1, "b"), (1, "Z"), (1, "a"), (1, "B"), (2, None)], "k int, t string")
    got = dict(df.groupBy("k").agg(C.sorted_list_text("t").alias("s")).collect())
    assert got == {1: "a, b, B, Z", 2: None}


def test_local_day_does_not_depend_on_session_zone(spark):
    # 2024-03-11 06:30 UTC as epoch microseconds
    micros = 1710138600 * 1_000_000
    df = spark.range(1).select(F.timestamp_micros(F.lit(micros)).alias("x"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = df.select(C.local_date("x").alias("d"), C.previous_local_day("x").alias("p")).first()
            assert (r.d, r.p) == (dt.date(2024, 3, 10), "2024-03-09"), zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_final_newline_needs_no_quotes(spark):
    assert one(spark, C.array_to_literal("x"), ["\n", "null\n", "", "NULL"], "x array<string>") == '{\n,null\n,"","NULL"}'
