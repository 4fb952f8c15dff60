"""DuckDB SQL fragments for the reference queries that test the Spark jobs.

Each job that has an exact answer keeps a DuckDB statement beside its code;
these helpers spell the shared cleaning rules once, in DuckDB's dialect
(which lacks a title-case function and treats NaN as valid JSON).
"""

from __future__ import annotations

RUNS = r"([\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+)"


def title_case(x: str) -> str:
    return f"array_to_string(list_transform(regexp_extract_all({x}, '{RUNS}', 1), lambda w: upper(w[1]) || lower(w[2:])), '')"


def trim_sp(x: str) -> str:
    return f"trim({x}, ' ')"


def clean_label(x: str) -> str:
    return trim_sp(title_case(x))


def dim_label(x: str) -> str:
    c = clean_label(x)
    return f"(case when {c} is null or {c} = '' then 'Unknown' else {c} end)"


def lookup_label(x: str) -> str:
    return f"coalesce({clean_label(x)}, 'Unknown')"


def party_name(x: str) -> str:
    return trim_sp(f"regexp_replace({trim_sp(title_case(x))}, '[^a-zA-Z0-9 ]', '', 'g')")


def tokens(x: str) -> str:
    bare = f"replace(replace(replace({x}, '\"', ''), '{{', ''), '}}', '')"
    return (
        f"(case when {bare} is null or {bare} = '' then []::varchar[] "
        f"else list_transform(string_split({bare}, ','), lambda t: trim(t, ' ')) end)"
    )


def parse_date(x: str) -> str:
    return (
        f"coalesce(case when regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') then try_strptime({x}, '%Y-%m-%d')::date end, "
        f"case when regexp_full_match({x}, '\\d{{8}}') then try_strptime({x}, '%Y%m%d')::date end, "
        f"case when regexp_full_match({x}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') then try_strptime({x}, '%m/%d/%Y')::date end)"
    )


def parse_iso(x: str) -> str:
    return f"(case when regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') then try_strptime({x}, '%Y-%m-%d')::date end)"


def valid_date(x: str) -> str:
    return f"({x} is null or {parse_date(x)} is not null)"


def valid_json(x: str) -> str:
    return f"({x} is null or (json_valid({x}) and not regexp_matches({x}, '(?i)^\\s*[-+]?(nan|inf|infinity)\\s*$')))"


def valid_row() -> str:
    return " and ".join(
        [valid_date("permitnumbercreateddate"), valid_date("issuedate"), valid_json("geom"), valid_json("geo_point_2d")]
    )


def current_permits(where_permit_not_null: bool = True) -> str:
    """Query text: the kept version of each permit, with typed issue_date."""
    keep = "and permitnumber is not null" if where_permit_not_null else ""
    return f"""
    select * exclude (rn) from (
      select *, {parse_date('issuedate')} as issue_date,
        row_number() over (partition by permitnumber
                           order by {parse_date('issuedate')} desc nulls first, _batch_id, _seq) as rn
      from permit_records where {valid_row()}
    ) where rn = 1 {keep}
    """


def md5(x: str) -> str:
    return f"md5(coalesce(cast({x} as varchar), ''))"


def pair_key(a: str, b: str) -> str:
    return f"md5(coalesce(cast({a} as varchar), '') || '-' || coalesce(cast({b} as varchar), ''))"
