"""Planted benchmark passages are found, clean documents are left alone."""

import random

from civiclake.llm.decontamination import MASKS, drop_contaminated, find_contamination


def words(r, n):
    return [f"w{r.randrange(50000)}" for _ in range(n)]


def test_planted_passages(spark, tmp_path):
    r = random.Random(2)
    items = [words(r, n) for n in (40, 40, 12, 9, 5)]
    docs = {}
    for k, item in enumerate(items):
        docs[f"whole {k}"] = words(r, 50) + item + words(r, 50)
    for k in (0, 1):
        changed = list(items[k])
        for at in range(5, 40, 9):
            changed[at] = "other"
        docs[f"words replaced {k}"] = words(r, 20) + changed
        docs[f"part {k}"] = items[k][10:28] + words(r, 300)
        docs[f"upper case {k}"] = [w.upper() for w in items[k]]
    docs |= {f"clean {k}": words(r, 200) for k in range(20)} | {"too short": words(r, 9) + items[0][:7] + words(r, 9)}
    rows = [(i, " ".join(t), name) for i, (name, t) in enumerate(docs.items())]
    odd = [(900, None, "clean"), (901, "", "clean"), (None, " ".join(items[0]), "whole"), (902, "a " * 60000, "clean"), (0, rows[0][1], "whole again")]
    spark.createDataFrame(rows + odd, "doc_id long, text string, row_key string").write.parquet(f"{tmp_path}/d")
    docs = spark.read.parquet(f"{tmp_path}/d")
    benchmark = spark.createDataFrame([*enumerate(map(" ".join, items)), (77, None), (78, "")], "item_id long, text string")
    names = {i: n for i, _, n in rows} | {None: "whole"}
    found = {(names[x.doc_id], x.item_id) for x in find_contamination(docs, benchmark).collect()}
    want = {(f"{kind} {k}", k) for kind in ("words replaced", "part", "upper case") for k in (0, 1)}
    assert found == want | {(f"whole {k}", k) for k in range(4)} | {("whole", 0)}
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {x.row_key.rstrip(" 0123456789") for x in kept.collect()} == {"clean", "too short", "whole"}  # the item of five words
    assert sum(x.row_key == "whole 4" for x in kept.collect()) == 1
    assert find_contamination(docs.limit(0), benchmark).count() == find_contamination(docs, benchmark.limit(0)).count() == 0


def _overlaps(doc, item):
    """Whether some way to lay item beside doc agrees under a mask and has a long enough stretch."""
    for shift in range(-len(item), len(doc)):
        same = [0 <= i + shift < len(doc) and doc[i + shift] == w for i, w in enumerate(item)]
        if any(all(i + p < len(item) and same[i + p] for p in m) for m in MASKS for i in range(len(item))):
            inside = [i for i in range(len(item)) if 0 <= i + shift < len(doc)]
            stretches = [(5 * sum(same[a:b]) - 4 * (b - a), b - a) for a in inside for b in range(a + 1, inside[-1] + 2)]
            if max(stretches)[1] >= min(10, len(item)):
                return True
    return False


def test_equals_trying_every_shift(spark):
    r = random.Random(8)
    items = [[f"t{r.randrange(400)}" for _ in range(n)] for n in (14, 20, 9, 26, 11)]
    docs = []
    for _ in range(90):
        item = r.choice(items)
        a = r.randrange(len(item) - 7)
        part = [w if r.random() < 0.88 else "x" for w in item[a : a + r.randint(7, 20)]]
        docs.append([f"t{r.randrange(400)}" for _ in range(r.randint(0, 90))] + part + [f"u{r.randrange(400)}" for _ in range(r.randint(0, 90))] + r.choice([[], part]))
    made = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string"), spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(x.doc_id, x.item_id) for x in find_contamination(*made).collect()}
    assert found == {(i, k) for i, d in enumerate(docs) for k, t in enumerate(items) if _overlaps(d, t)} and 15 < len(found) < 90
