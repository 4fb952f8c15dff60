"""Location fields: nested objects on the wire, JSON text at rest."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nested_to_json(c: Column | str) -> Column:
    """Serialise a struct as JSON text keeping non-ASCII text; object keys are
    the struct fields, NULL fields are written as null and a NULL object
    becomes the text 'null' (never SQL NULL)."""
    return F.coalesce(F.to_json(_col(c), {"ignoreNullFields": "false"}), F.lit("null"))


def is_valid_json(c: Column | str) -> Column:
    """NULL or text that parses as one JSON value ('null' included, 'NaN' not).

    The parser stops after the first complete value.  So the text is also read as the
    only element of an array and as the only field of an object: text that goes on after
    its value breaks at least one of the two.  Objects may repeat a key, as JSON allows;
    that is a setting of the session, which this function makes.
    """
    c = _col(c)
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    in_array = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), c, F.lit("}")))
    return c.isNull() | (in_array.isNotNull() & in_object.isNotNull())


_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def json_point(c: Column | str) -> Column:
    """A struct of lon and lat from the text of a JSON object in which both are numbers;
    NULL for any other text."""
    v = F.try_parse_json(_col(c))
    fields = {n: F.try_variant_get(v, f"$.{n}", "double") for n in ("lon", "lat")}
    usable = F.schema_of_variant(v).startswith("OBJECT")
    for name, value in fields.items():
        usable = usable & value.isNotNull() & F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant")).rlike(_NUMERIC)
    return F.when(usable, F.struct(*(value.alias(n) for n, value in fields.items())))
