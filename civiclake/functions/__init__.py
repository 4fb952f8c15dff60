"""Column expressions: text cleaning, keys, list encoding, dates, locations."""

from civiclake.functions.dates import (
    is_valid_date_text,
    local_date,
    month_start,
    parse_date_text,
    parse_iso_date,
    previous_local_day,
)
from civiclake.functions.keys import surrogate_key
from civiclake.functions.lists import (
    array_to_literal,
    literal_elements,
    sorted_list_sql,
    sorted_list_text,
    split_tokens,
    strip_array_syntax,
)
from civiclake.functions.locations import is_valid_json, json_point, nested_to_json
from civiclake.functions.text import (
    UNKNOWN,
    clean_label,
    clean_party_name,
    default_blank,
    default_null,
    dimension_label,
    is_blank,
    lookup_label,
    title_case,
    trim_spaces,
)

__all__ = [
    "UNKNOWN",
    "array_to_literal",
    "clean_label",
    "clean_party_name",
    "default_blank",
    "default_null",
    "dimension_label",
    "is_blank",
    "is_valid_date_text",
    "is_valid_json",
    "json_point",
    "literal_elements",
    "local_date",
    "lookup_label",
    "month_start",
    "nested_to_json",
    "parse_date_text",
    "parse_iso_date",
    "previous_local_day",
    "sorted_list_sql",
    "sorted_list_text",
    "split_tokens",
    "strip_array_syntax",
    "surrogate_key",
    "title_case",
    "trim_spaces",
]
