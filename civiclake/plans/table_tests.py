"""Tests of the silver tables' declared keys and references.

Each table is read once for its key and once, a few columns wide, for its
references; rows are counted per distinct value before they meet a parent table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.plans.silver import BRIDGES, DIMENSION_TABLES, LABEL_DIMENSIONS, PARTY_DIMENSIONS, TABLE_COLUMNS, TOKEN_DIMENSIONS

FACT = "fact_building_permits"
KEYS = {t: [TABLE_COLUMNS[t][0]] for t in DIMENSION_TABLES} | {t: ["id_permit", key] for t, (_, key) in BRIDGES.items()} | {FACT: ["id_permit"]}

# (table, column, parent table): every value of the column is a key of the parent.
REFERENCES = [(FACT, TABLE_COLUMNS[t][0], t) for t in [*LABEL_DIMENSIONS, *PARTY_DIMENSIONS]]
REFERENCES += [(bridge, TABLE_COLUMNS[t][0], t) for bridge, t in zip(BRIDGES, TOKEN_DIMENSIONS)]
REFERENCES += [(bridge, "id_permit", FACT) for bridge in BRIDGES]


def _key_failures(table: str, rows: DataFrame) -> DataFrame:
    keys = KEYS[table]
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    counted = rows.groupBy(*keys).agg(F.count("*").alias("n"))
    tests = [("unique", ",".join(keys), F.count_if(complete & (F.col("n") > 1)))]
    tests += [("not_null", k, F.sum(F.when(F.col(k).isNull(), F.col("n")))) for k in keys]
    found = counted.agg(*(failures.alias(f"t{i}") for i, (_, _, failures) in enumerate(tests)))
    each = F.array(*(F.struct(F.lit(table).alias("table_name"), F.lit(t).alias("test"), F.lit(c).alias("column_name"), F.col(f"t{i}").alias("failures")) for i, (t, c, _) in enumerate(tests)))
    return found.select(F.inline(each))


def _reference_failures(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows by reference whose value no parent row holds; references without any are left out."""
    values = []
    for child in dict.fromkeys(t for t, _, _ in REFERENCES):
        mine = [(c, p) for t, c, p in REFERENCES if t == child]
        each = F.array(*(F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("parent"), F.col(c).alias("value")) for c, p in mine))
        values.append(tables[child].select(F.lit(child).alias("table_name"), F.inline(each)).where("value is not null"))
    used = reduce(DataFrame.union, values).groupBy("table_name", "column_name", "parent", "value").agg(F.count("*").alias("n"))
    parents = dict.fromkeys(p for _, _, p in REFERENCES)
    held = reduce(DataFrame.union, [tables[p].select(F.lit(p).alias("parent"), F.col(KEYS[p][0]).alias("value")) for p in parents])
    return used.join(held, ["parent", "value"], "left_anti").groupBy("table_name", "column_name").agg(F.sum("n").alias("failures"))


def table_tests(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, test, column_name, failures, passed), one row per test.

    unique: distinct complete keys that two or more rows hold.  not_null: rows without
    that part of the key.  relationship: rows whose value no parent row holds.
    """
    keys = reduce(DataFrame.union, [_key_failures(t, tables[t]) for t in KEYS])
    declared = tables[FACT].sparkSession.createDataFrame([(t, "relationship", c) for t, c, _ in REFERENCES], "table_name string, test string, column_name string")
    references = declared.join(_reference_failures(tables), ["table_name", "column_name"], "left").select("table_name", "test", "column_name", "failures")
    failures = F.coalesce("failures", F.lit(0)).cast("long")
    return keys.union(references).select("table_name", "test", "column_name", failures.alias("failures"), (failures == 0).alias("passed"))
