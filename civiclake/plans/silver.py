"""Silver models: label, token and party dimensions, permit bridges and the
permit fact, plus the monthly summary served over them.

Builders take the raw (bronze) DataFrame and return candidate rows; the
warehouse decides which of them are new.  Label, token and pair keys are MD5
hashes of their descriptions, so a key is computed from its label directly
instead of being looked up with a join; only party dimensions, where several
rows may share a description, are consulted when the fact is built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions import (
    clean_label,
    clean_party_name,
    default_blank,
    default_null,
    dimension_label,
    literal_elements,
    lookup_label,
    parse_date_text,
    sorted_list_sql,
    split_tokens,
    surrogate_key,
)
from civiclake.operators import broadcast_if_small, first_per_group
from civiclake.plans.validation import valid_rows
from civiclake.schemas import FACT_COLUMNS

# Modes: "faithful" reproduces the established warehouse exactly, defects
# included; "clean" is the opt-in correction of four of them:
#  - NULL, blank and literal 'Unknown' applicants form one 'Unknown' group;
#  - contractors are ranked by their cleaned name, one row per name;
#  - a blank work type, category or area is looked up as 'Unknown';
#  - use lists are split as written (quoted commas stay inside an element)
#    and an empty element becomes 'Unknown'.
FAITHFUL = "faithful"
CLEAN = "clean"

# Label dimensions: table -> (raw column, key column, stored dimension name).
LABEL_DIMENSIONS = {
    "dim_work_type": ("typeofwork", "id_work_type", "work_type"),
    "dim_permit_category": ("permitcategory", "id_permit_category", "permit_category"),
    "dim_geo_local_area": ("geolocalarea", "id_geo_local_area", "geo_local_area"),
}
# Token dimensions over the multi-value list columns.
TOKEN_DIMENSIONS = {
    "dim_property_use": ("propertyuse", "id_property_use", "property_use"),
    "dim_use_category": ("specificusecategory", "id_use_category", "use_category"),
}
# Bridges: table -> (raw list column, token key column).
BRIDGES = {
    "dim_permits_property_use": ("propertyuse", "id_property_use"),
    "dim_permits_use_category": ("specificusecategory", "id_use_category"),
}
PARTY_DIMENSIONS = {
    "dim_applicant": "id_applicant",
    "dim_building_contractors": "id_building_contractor",
}
DIMENSION_TABLES = list(LABEL_DIMENSIONS) + list(PARTY_DIMENSIONS) + list(TOKEN_DIMENSIONS)
SILVER_TABLES = DIMENSION_TABLES + list(BRIDGES) + ["fact_building_permits"]

TABLE_COLUMNS = {
    **{t: [key, "description"] for t, (_, key, _) in {**LABEL_DIMENSIONS, **TOKEN_DIMENSIONS}.items()},
    **{t: [key, "description", "address"] for t, key in PARTY_DIMENSIONS.items()},
    **{t: ["id", "id_permit", key] for t, (_, key) in BRIDGES.items()},
    "fact_building_permits": FACT_COLUMNS,
}

# Natural key of each silver table for insert-only loading.
NATURAL_KEYS = {
    **{t: ["description"] for t in DIMENSION_TABLES},
    **{t: ["id"] for t in BRIDGES},
    "fact_building_permits": ["id_permit"],
}

def latest_first() -> list[Column]:
    """Version order of one permit: latest issue date first, an undated
    version counting as latest; ties to the earliest load and position."""
    return [F.col("issue_date").desc_nulls_first(), F.col("_batch_id").asc(), F.col("_seq").asc()]


def label_dimension(bronze: DataFrame, column: str, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Distinct cleaned labels of one column with their MD5 key.

    Raw spellings are made distinct first (a partial, map-side aggregate), so
    the title-casing runs once per spelling rather than once per row.
    """
    labels = bronze.select(column, *by).distinct().select(dimension_label(column).alias("description"), *by).distinct()
    return labels.select(surrogate_key("description").alias(key), "description", *by)


def list_tokens(column: str, mode: str = FAITHFUL) -> Column:
    """Tokens of a stored list text: faithful splits on every comma and
    keeps '' tokens; clean splits as written and names empty ones 'Unknown'."""
    if mode == CLEAN:
        return F.transform(literal_elements(column), lambda t: default_blank(t))
    return split_tokens(column)


def token_dimension(bronze: DataFrame, column: str, key: str, mode: str = FAITHFUL, by: Sequence[str] = ()) -> DataFrame:
    """Distinct trimmed tokens of a list column, case kept, '' kept."""
    tokens = (
        bronze.select(column, *by)
        .distinct()
        .select(F.explode(list_tokens(column, mode)).alias("description"), *by)
        .distinct()
    )
    return tokens.select(surrogate_key("description").alias(key), "description", *by)


def bridge(bronze: DataFrame, column: str, key: str, mode: str = FAITHFUL, by: Sequence[str] = ()) -> DataFrame:
    """Distinct (permit, token) pairs over every version of every permit."""
    return _keyed_pairs(_permit_tokens(bronze, column, mode, *by).distinct(), key, *by)


def bridge_by_batch(bronze: DataFrame, column: str, key: str) -> DataFrame:
    """The bridge's pairs with the first batch that has them (first_batch_id)."""
    pairs = _permit_tokens(bronze, column, FAITHFUL, "_batch_id").groupBy("id_permit", "token").agg(F.min("_batch_id").alias("first_batch_id"))
    return _keyed_pairs(pairs, key, "first_batch_id")


def _permit_tokens(bronze: DataFrame, column: str, mode: str, *extra: str) -> DataFrame:
    return bronze.select(F.col("permitnumber").alias("id_permit"), F.explode(list_tokens(column, mode)).alias("token"), *extra)


def _keyed_pairs(pairs: DataFrame, key: str, *extra: str) -> DataFrame:
    return pairs.select(surrogate_key("id_permit", surrogate_key("token")).alias("id"), "id_permit", surrogate_key("token").alias(key), *extra)


def applicant_dimension(bronze: DataFrame, mode: str = FAITHFUL, by: Sequence[str] = ()) -> DataFrame:
    """One row per cleaned applicant name with the address of its best record.

    Best record: one with a raw address that is not NULL or '' (a blank ' '
    counts), then the latest issue-date text (NULL latest), then the earliest
    load and position.  NULL, blank-after-cleaning and literal 'Unknown'
    names are ranked as separate groups and all named 'Unknown'.

    The best record per raw spelling is found first; since every spelling
    cleans to one name, the best per name is the best among those, and the
    cleaning runs once per spelling.
    """
    name = clean_party_name("applicant") if mode == FAITHFUL else applicant_lookup_name()
    best = _best_per_name(bronze, name, by)
    description = default_blank("clean_name")
    return best.select(
        surrogate_key(description).alias("id_applicant"),
        description.alias("description"),
        default_null(clean_label("applicantaddress")).alias("address"),
        *by,
    )


def _best_per_name(bronze: DataFrame, name: Column, by: Sequence[str] = ()) -> DataFrame:
    """Best applicant record per name: first per raw spelling, then per name
    among those survivors (each spelling maps to one name)."""
    best_raw = first_per_group(bronze, ["applicant", *by], _applicant_order())
    named = best_raw.select(name.alias("clean_name"), "applicantaddress", *_tie_columns(), *by)
    return first_per_group(named, ["clean_name", *by], _applicant_order())


def best_applicant_records(bronze: DataFrame) -> DataFrame:
    """Per cleaned applicant name (NULL one group), the record whose address
    the applicant dimension keeps."""
    return _best_per_name(bronze, clean_party_name("applicant")).select(
        "clean_name", "_batch_id", "_seq", F.col("applicantaddress").alias("raw_address")
    )


def _tie_columns() -> list[str]:
    return ["issuedate", "_batch_id", "_seq"]


def _applicant_order() -> list[Column]:
    a = F.col("applicantaddress")
    has_address = (a.isNotNull() & (a != "")).cast("int")
    return [has_address.desc(), F.col("issuedate").desc_nulls_first(), F.col("_batch_id"), F.col("_seq")]


def _contractor_order() -> list[Column]:
    a = F.col("buildingcontractoraddress")
    has_address = (a.isNotNull() & (F.trim(a) != "")).cast("int")
    return [has_address.desc(), F.col("issuedate").desc_nulls_first(), F.col("_batch_id"), F.col("_seq")]


def best_contractor_records(bronze: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per raw contractor spelling (NULL one group), the record whose address
    the contractor dimension keeps: one with a non-blank address first, then
    the latest issue-date text (NULL latest), then the earliest load and
    position."""
    return first_per_group(bronze, ["buildingcontractor", *by], _contractor_order())


def contractor_dimension(bronze: DataFrame, mode: str = FAITHFUL, by: Sequence[str] = ()) -> DataFrame:
    """Title-cased contractor names with the address of the best record per
    raw spelling.  Spellings that clean to one name but picked different
    addresses keep one row each, sharing a key (clean mode ranks the
    spellings' best records again per cleaned name, one row per name)."""
    best = best_contractor_records(bronze, by)
    if mode == CLEAN:
        named = best.withColumn("__name", contractor_lookup_name(mode=CLEAN))
        best = first_per_group(named, ["__name", *by], _contractor_order())
    rows = best.select(
        contractor_lookup_name(mode=mode).alias("description"),
        default_null(clean_label("buildingcontractoraddress")).alias("address"),
        *by,
    ).distinct()
    return rows.select(surrogate_key("description").alias("id_building_contractor"), "description", "address", *by)


def with_permit_key(df: DataFrame, column: str = "permitnumber") -> DataFrame:
    """Add __pk/__pn, a grouping key of a permit number that keeps NULL apart
    from every text, as plain columns so a window and a later equi-join on
    them share one partitioning."""
    return df.withColumns({"__pk": F.coalesce(F.col(column), F.lit("")), "__pn": F.col(column).isNull()})


def current_versions(
    bronze: DataFrame, stored_ids: DataFrame | None = None, probe_max_keys: int | None = None, turn: Sequence[str] = ()
) -> DataFrame:
    """The version of each permit (NULL number one permit) the fact keeps:
    among rows that can be typed, the latest issue date with an undated
    version counting as latest, ties to the earliest load and position.
    Adds the typed issue_date column.

    With stored_ids (a column id_permit), permits already stored are left
    out.  Versions are ranked first, with a partial limit before the shuffle
    so a hot permit key is cut down map-side; the anti-join with the stored
    ids then reuses the ranking's partitioning (both use the same key
    columns), so the raw rows are shuffled once.  probe_max_keys narrows the
    stored ids with a broadcast of the ranked keys when those are few.

    With turn, columns that number loads, the version comes from the first load
    that has one.
    """
    typed = with_permit_key(valid_rows(bronze).withColumn("issue_date", parse_date_text("issuedate")))
    ranked = first_per_group(typed, ["__pk", "__pn"], [*map(F.col, turn), *latest_first()])
    if stored_ids is not None:
        stored = with_permit_key(stored_ids, "id_permit").select(
            F.col("__pk").alias("__spk"), F.col("__pn").alias("__spn")
        )
        if probe_max_keys is not None:
            wanted = ranked.select(F.col("__pk").alias("__spk"), F.col("__pn").alias("__spn")).distinct()
            if wanted.limit(probe_max_keys + 1).count() <= probe_max_keys:
                stored = stored.join(F.broadcast(wanted), ["__spk", "__spn"], "left_semi")
        match = (ranked["__pk"] == stored["__spk"]) & (ranked["__pn"] == stored["__spn"])
        ranked = ranked.join(stored, match, "left_anti")
    return ranked.drop("__pk", "__pn")


def _label_key(column: str, mode: str = FAITHFUL) -> Column:
    """Key the fact finds for a raw label: the key of the cleaned label, NULL
    label as 'Unknown'; a blank label has no dimension row, so no key (clean
    mode looks a blank label up as 'Unknown')."""
    if mode == CLEAN:
        return surrogate_key(dimension_label(column))
    label = lookup_label(column)
    return F.when(label != "", surrogate_key(label))


def applicant_lookup_name(column: str = "applicant") -> Column:
    """The name the fact looks the applicant up by: cleaned, '' or NULL as
    'Unknown'."""
    return default_blank(clean_party_name(column))


def contractor_lookup_name(column: str = "buildingcontractor", mode: str = FAITHFUL) -> Column:
    """The name the fact looks the contractor up by: trim(title-case), NULL as
    'Unknown', '' kept ('' as 'Unknown' too in clean mode)."""
    if mode == CLEAN:
        return default_blank(clean_label(column))
    return default_null(clean_label(column))


def fact_candidates(current: DataFrame, mode: str = FAITHFUL, extra: Sequence[str] = ()) -> DataFrame:
    """Typed fact columns of each permit's current version, with the party
    names still unresolved (__applicant, __contractor) and extra columns as they are."""
    return current.select(
        F.col("permitnumber").alias("id_permit"),
        parse_date_text("permitnumbercreateddate").alias("created_at_date"),
        "issue_date",
        F.col("projectvalue").cast("double").alias("project_value"),
        default_null("address").alias("address"),
        default_null("projectdescription").alias("description"),
        "geom",
        "geo_point_2d",
        _label_key("typeofwork", mode).alias("id_work_type"),
        _label_key("permitcategory", mode).alias("id_permit_category"),
        applicant_lookup_name().alias("__applicant"),
        contractor_lookup_name(mode=mode).alias("__contractor"),
        _label_key("geolocalarea", mode).alias("id_geo_local_area"),
        *extra,
    )


def shared_descriptions(dimension: DataFrame) -> DataFrame:
    """Descriptions held by more than one row of a party dimension, with the
    number of rows."""
    return (
        dimension.groupBy("description")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def _names_of(candidates: DataFrame, column: str, dimension: DataFrame, probe_max_keys: int | None) -> DataFrame:
    """The dimension, narrowed to the candidates' names when those are few."""
    if probe_max_keys is None:
        return dimension
    names = candidates.select(F.col(column).alias("description")).distinct()
    if names.limit(probe_max_keys + 1).count() > probe_max_keys:
        return dimension
    return dimension.join(F.broadcast(names), "description", "left_semi")


def resolve_party_keys(
    candidates: DataFrame,
    applicants: DataFrame,
    contractors: DataFrame,
    probe_max_keys: int | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Attach applicant and contractor keys to fact candidates.

    A party key is the MD5 of its name, and every name of the raw table is in
    its dimension, so the lookup joins are needed only for names that several
    dimension rows share: the fact repeats once per matching row pair.  Those
    shared names are few, so only they are joined (broadcast when small);
    the fact side is not shuffled.  With probe_max_keys, the dimensions are
    first narrowed to the candidates' names when those are few, so a daily
    run does not aggregate the whole stored dimension.
    """
    app = shared_descriptions(_names_of(candidates, "__applicant", applicants, probe_max_keys)).select(
        F.col("description").alias("__a_name"), F.col("copies").alias("__a_copies")
    )
    con = shared_descriptions(_names_of(candidates, "__contractor", contractors, probe_max_keys)).select(
        F.col("description").alias("__c_name"), F.col("copies").alias("__c_copies")
    )
    joined = candidates.join(
        broadcast_if_small(app), candidates["__applicant"] == F.col("__a_name"), "left"
    ).join(broadcast_if_small(con), F.col("__contractor") == F.col("__c_name"), "left")
    copies = F.coalesce(F.col("__a_copies"), F.lit(1)) * F.coalesce(F.col("__c_copies"), F.lit(1))
    with_keys = joined.withColumns(
        {
            "id_applicant": surrogate_key("__applicant"),
            "id_building_contractor": surrogate_key("__contractor"),
        }
    )
    repeated = with_keys.withColumn("__copy", F.explode(F.sequence(F.lit(1), copies.cast("int"))))
    return repeated.select(*FACT_COLUMNS, *extra)


def fact_table(bronze: DataFrame, applicants: DataFrame, contractors: DataFrame, mode: str = FAITHFUL) -> DataFrame:
    """The permit fact as a first full build over the raw table."""
    return resolve_party_keys(fact_candidates(current_versions(bronze), mode), applicants, contractors)


def dimension_candidates(bronze: DataFrame, mode: str = FAITHFUL, by: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Candidate rows of the seven dimensions and two bridges; with by, those of each
    value of these columns apart, which then follow the table's own."""
    out: dict[str, DataFrame] = {}
    for table, (column, key, _) in LABEL_DIMENSIONS.items():
        out[table] = label_dimension(bronze, column, key, by)
    out["dim_applicant"] = applicant_dimension(bronze, mode, by)
    out["dim_building_contractors"] = contractor_dimension(bronze, mode, by)
    for table, (column, key, _) in TOKEN_DIMENSIONS.items():
        out[table] = token_dimension(bronze, column, key, mode, by)
    for table, (column, key) in BRIDGES.items():
        out[table] = bridge(bronze, column, key, mode, by)
    return out


def full_build(bronze: DataFrame, mode: str = FAITHFUL) -> dict[str, DataFrame]:
    """Candidate rows of all ten silver tables over the given raw rows."""
    out = dimension_candidates(bronze, mode)
    out["fact_building_permits"] = fact_table(bronze, out["dim_applicant"], out["dim_building_contractors"], mode)
    return out


SUMMARY_TABLES = ["fact_building_permits", "dim_work_type", "dim_geo_local_area", *BRIDGES, *TOKEN_DIMENSIONS]


def monthly_summary_sql(tables: dict[str, str]) -> str:
    """Count, total and mean project value by issue month, work type,
    property-use list, use-category list and local area.

    tables gives a query for each silver table in SUMMARY_TABLES.  Each bridge is folded to one
    row per permit before it meets the fact, so many-to-many rows never
    multiply the measures; both are folded in one aggregation, so rows move by
    permit once for both lists.  Every fact row counts once, duplicates
    included; NULL keys form their own groups.
    """
    named = ",\n".join(f"{name} AS ({query})" for name, query in tables.items())
    return f"""
WITH {named},
tagged_use AS (
  SELECT id_permit, description AS property_use, CAST(NULL AS STRING) AS use_category
  FROM dim_permits_property_use LEFT JOIN dim_property_use USING (id_property_use)
  UNION ALL
  SELECT id_permit, NULL, description
  FROM dim_permits_use_category LEFT JOIN dim_use_category USING (id_use_category)
),
permit_lists AS (
  SELECT id_permit, {sorted_list_sql("property_use")} AS property_use, {sorted_list_sql("use_category")} AS use_category
  FROM tagged_use
  GROUP BY id_permit
)
SELECT trunc(issue_date, 'MONTH') AS issue_month, dim_work_type.description AS work_type,
  property_use, use_category, dim_geo_local_area.description AS local_area,
  count(*) AS issue_permits, sum(project_value) AS total_project_value, avg(project_value) AS avg_project_value
FROM fact_building_permits
LEFT JOIN dim_work_type USING (id_work_type)
LEFT JOIN dim_geo_local_area USING (id_geo_local_area)
LEFT JOIN permit_lists USING (id_permit)
GROUP BY ALL
"""


def described_permits(tables: dict[str, DataFrame]) -> DataFrame:
    """Every fact row with the descriptions and addresses behind its keys, and the permit's
    distinct uses in order.  Each key must have one dimension row, as in a clean-mode build.
    Uses are NULL for a permit that has none and for the permit without a number."""
    tagged = None
    for (table, (_, key)), (dimension, name) in zip(BRIDGES.items(), (("dim_property_use", "property_uses"), ("dim_use_category", "use_categories"))):
        uses = tables[table].join(tables[dimension], key).select("id_permit", F.lit(name).alias("kind"), "description")
        tagged = uses if tagged is None else tagged.unionByName(uses)
    lists = {n: F.sort_array(F.collect_set(F.when(F.col("kind") == n, F.col("description")))) for n in ("property_uses", "use_categories")}
    uses = tagged.where("id_permit is not null").groupBy("id_permit").agg(*(F.when(F.size(v) > 0, v).alias(n) for n, v in lists.items()))
    out = tables["fact_building_permits"].select("id_permit", "issue_date", "project_value", *(TABLE_COLUMNS[t][0] for t in [*LABEL_DIMENSIONS, *PARTY_DIMENSIONS]))
    names = dict(zip(LABEL_DIMENSIONS, ("work_type", "permit_category", "local_area"))) | dict(zip(PARTY_DIMENSIONS, ("applicant", "building_contractor")))
    for table, name in names.items():
        dimension = tables[table].withColumnRenamed("description", name)
        if table in PARTY_DIMENSIONS:
            dimension = dimension.withColumnRenamed("address", f"{name}_address")
        out = out.join(dimension, TABLE_COLUMNS[table][0], "left")
    parties = [c for n in ("applicant", "building_contractor") for c in (n, f"{n}_address")]
    return out.join(uses, "id_permit", "left").select(
        "id_permit", "issue_date", "project_value", "work_type", "permit_category", "local_area", *parties, *lists
    )
