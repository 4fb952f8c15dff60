"""Generated-input properties of the cleaning expressions, checked against
plain-Python statements of the same rules.  Each generated example is a
batch of values evaluated in one Spark job."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from civiclake import functions as C

TEXT = st.text(alphabet="abcXYZ019 '-._,&éÉñ\t*/", max_size=12)
ELEMENT = st.one_of(st.none(), st.text(alphabet='ab Z,"{}\\\tnNuUlL', max_size=6))
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def py_title(s):
    if s is None:
        return None
    out, prev_alnum = [], False
    for ch in s:
        alnum = ch.isalpha() or ch.isdecimal()
        out.append((ch.lower() if prev_alnum else ch.upper()) if alnum else ch)
        prev_alnum = alnum
    return "".join(out)


def py_party(s):
    if s is None:
        return None
    t = py_title(s).strip(" ")
    return "".join(ch for ch in t if (ch.isascii() and ch.isalnum()) or ch == " ").strip(" ")


def py_tokens(s):
    if s is None:
        return []
    bare = s.replace('"', "").replace("{", "").replace("}", "")
    return [] if bare == "" else [p.strip(" ") for p in bare.split(",")]


def evaluate(spark, values, expr, schema="x string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, {schema}")
    return [r.r for r in df.orderBy("i").select(expr.alias("r")).collect()]


@SETTINGS
@given(st.lists(TEXT, min_size=20, max_size=40))
def test_title_case_matches_rule(spark, values):
    assert evaluate(spark, values, C.title_case("x")) == [py_title(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), TEXT), min_size=20, max_size=40))
def test_party_name_matches_rule(spark, values):
    assert evaluate(spark, values, C.clean_party_name("x")) == [py_party(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet='ab ,"{}', max_size=10)), min_size=20, max_size=40))
def test_tokens_match_rule(spark, values):
    assert evaluate(spark, values, C.split_tokens("x")) == [py_tokens(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.lists(ELEMENT, max_size=4)), min_size=20, max_size=40))
def test_array_literal_round_trip(spark, values):
    back = evaluate(spark, values, C.literal_elements(C.array_to_literal("x")), "x array<string>")
    assert back == [v if v is not None else [] for v in values]
