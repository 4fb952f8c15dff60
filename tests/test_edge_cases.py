"""Hand-worked edge cases of version choice, de-duplication and best
records.  All permits, names and addresses are made up for the tests."""

from civiclake.plans import silver
from tests.test_modes import raw


def test_undated_version_is_latest(spark):
    bronze = raw(spark, [{"permitnumber": "P1", "issuedate": "2024-01-01", "projectvalue": 1.0},
                         {"permitnumber": "P1", "issuedate": None, "projectvalue": 2.0}])
    fact = silver.fact_table(bronze, silver.applicant_dimension(bronze), silver.contractor_dimension(bronze)).collect()
    assert [(r.issue_date, r.project_value) for r in fact] == [(None, 2.0)]


def test_blank_address_counts_for_applicants_not_contractors(spark):
    rows = [
        {"permitnumber": "P1", "issuedate": "2024-01-01", "applicant": "ann", "applicantaddress": "1 a st",
         "buildingcontractor": "acme", "buildingcontractoraddress": "1 a st"},
        {"permitnumber": "P2", "issuedate": "2024-02-01", "applicant": "ann", "applicantaddress": " ",
         "buildingcontractor": "acme", "buildingcontractoraddress": " "},
    ]
    bronze = raw(spark, rows)
    assert [(r.description, r.address) for r in silver.applicant_dimension(bronze).collect()] == [("Ann", "")]
    assert [(r.description, r.address) for r in silver.contractor_dimension(bronze).collect()] == [("Acme", "1 A St")]
