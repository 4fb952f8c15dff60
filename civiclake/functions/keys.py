"""Surrogate keys: lower-case hex MD5 of the key fields joined by '-'.

NULL parts count as empty text and keep their separator, so ('BP1', NULL)
hashes 'BP1-'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*cols: Column | str) -> Column:
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    if len(parts) == 1:
        return F.md5(parts[0])
    return F.md5(F.concat_ws("-", *parts))
