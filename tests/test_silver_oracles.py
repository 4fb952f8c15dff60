"""Silver tables and the summary against DuckDB reference queries."""

import pytest

from civiclake.plans import build
from tests.compare import assert_same_rows

CASES = {
    "dim_work_type": (build.dim_work_type_job, build.DIM_WORK_TYPE_SQL),
    "dim_permit_category": (build.dim_permit_category_job, build.DIM_PERMIT_CATEGORY_SQL),
    "dim_geo_local_area": (build.dim_geo_local_area_job, build.DIM_GEO_LOCAL_AREA_SQL),
    "dim_property_use": (build.dim_property_use_job, build.DIM_PROPERTY_USE_SQL),
    "dim_use_category": (build.dim_use_category_job, build.DIM_USE_CATEGORY_SQL),
    "dim_permits_property_use": (build.dim_permits_property_use_job, build.DIM_PERMITS_PROPERTY_USE_SQL),
    "dim_permits_use_category": (build.dim_permits_use_category_job, build.DIM_PERMITS_USE_CATEGORY_SQL),
    "dim_building_contractors": (build.dim_building_contractors_job, build.DIM_BUILDING_CONTRACTORS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_on_odd_rows(spark, data_root, name):
    folder = f"{data_root}/odd"
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), folder, sql)
