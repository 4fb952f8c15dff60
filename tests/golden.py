"""A hand-checked two-run fixture: seven raw rows, outputs worked out from
the model definitions.  All names, addresses and permits are made up."""

from civiclake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA

# run, permitnumber, issuedate, projectvalue, typeofwork, geolocalarea, applicant,
# applicantaddress, buildingcontractor, buildingcontractoraddress, propertyuse, specificusecategory
ROWS = [
    (1, "BP1", "2024-01-05", 100.0, "new building", "downtown", "o'brien & sons", "1 oak st", "acme ltd", "1 elm ave", "{Office,Retail}", '{"General Office"}'),
    (1, "BP2", "2024-01-20", 300.0, " NEW BUILDING ", "DOWNTOWN", "O'BRIEN & SONS", None, "acme ltd", "2 elm ave", "{Retail,Office}", '{"General Office"}'),
    (1, "BP3", "2024-01-25", 50.0, "demolition", None, "ann lee", "2 fir st", None, None, "{Dwelling}", "{}"),
    (1, "BP3", "2024-02-02", 70.0, "demolition", None, "ann lee", "3 fir st", None, None, "{Parking}", "{}"),
    (1, "BP4", "2024-02-02", None, None, "north-east", None, None, None, None, None, None),
    (2, "BP1", "2024-03-01", 999.0, "addition", "downtown", "o'brien & sons", "9 new st", "acme ltd", "9 elm ave", "{Storage}", '{"General Office"}'),
    (2, "BP5", "2024-03-01", 40.0, "addition", "downtown", "ann lee", None, None, None, "{Office}", "{}"),
]


def bronze_rows(runs=(1, 2)):
    out = []
    for seq, (run, pn, issue, value, work, area, app, app_addr, con, con_addr, uses, cats) in enumerate(ROWS):
        if run not in runs:
            continue
        rec = dict.fromkeys(BRONZE_COLUMNS)
        rec.update(
            permitnumber=pn, permitnumbercreateddate="2024-01-01", issuedate=issue, projectvalue=value,
            typeofwork=work, geolocalarea=area, applicant=app, applicantaddress=app_addr,
            buildingcontractor=con, buildingcontractoraddress=con_addr, propertyuse=uses,
            specificusecategory=cats, geom="null", geo_point_2d="null",
            _batch_id=int(issue.replace("-", "")), _seq=seq,
        )
        out.append(tuple(rec[c] for c in BRONZE_COLUMNS))
    return out


def bronze(spark, runs=(1, 2)):
    return spark.createDataFrame(bronze_rows(runs), BRONZE_SCHEMA)
