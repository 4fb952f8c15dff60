"""Values of API records: what a field takes and what is an error."""

import pytest

from civiclake.schemas import SOURCE_COLUMNS
from civiclake.sources.api import to_record


def value(field, given):
    return to_record({field: given})[SOURCE_COLUMNS.index(field)]


@pytest.mark.parametrize(
    "field, given, stored",
    [("address", "1 Main St", "1 Main St"), ("issueyear", 2024, "2024"), ("projectvalue", 5, 5.0), ("permitelapseddays", 12.0, 12), ("address", None, None)],
)
def test_values_that_fit(field, given, stored):
    assert value(field, given) == stored


@pytest.mark.parametrize(
    "field, given",
    [("address", {"street": "Main"}), ("address", ["Main"]), ("address", True), ("projectvalue", True), ("permitelapseddays", 12.7), ("propertyuse", "Office"), ("propertyuse", [{"a": 1}])],
)
def test_values_of_another_type_are_errors(field, given):
    with pytest.raises(ValueError, match=field):
        value(field, given)
