"""Licences of files: their own notice, or that of the nearest directory above.

Everything is DataFrame functions.  A file's licence is, in this order,

1. what its SPDX tag names,
2. the one whose title a licence file begins with: some licences differ in little else,
3. the full text or standard header nearest to its opening comment or, in a licence
   file, to the whole text,
4. the one-sentence notice nearest to any of its lines.

Nearness is the cosine of TF-IDF weights; only words of the templates matter.  A file
without a notice takes the licence of the nearest ancestor directory that has a licence
file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import lru_cache
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Notices by which common licences are named.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3",
    "BSD-3-Clause": "Use of this source code is governed by a BSD 3-Clause License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}
# Standard headers.  The GNU ones end with an address or a link, whatever the version.
GNU_HEADER = """This {program} is free software; you can redistribute it and/or modify it under the terms of the
GNU {name} as published by the Free Software Foundation; either version {version} of the License, or (at your option)
any later version. This {program} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.
You should have received a copy of the GNU {name} along with this {program}; if not, """
GNU_ENDS = ["see <https://www.gnu.org/licenses/>.", "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA."]
GNU_NAMES = {
    "GPL-2.0": ("program", "General Public License", "2"),
    "GPL-3.0": ("program", "General Public License", "3"),
    "LGPL-2.1": ("library", "Lesser General Public License", "2.1"),
    "LGPL-3.0": ("program", "Lesser General Public License", "3"),
    "AGPL-3.0": ("program", "Affero General Public License", "3"),
}
HEADERS = [(k, GNU_HEADER.format(program=p, name=n, version=v) + end) for k, (p, n, v) in GNU_NAMES.items() for end in GNU_ENDS] + [
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.""",
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
]
TITLES = {
    "AGPL-3.0": r"GNU AFFERO GENERAL PUBLIC LICENSE\s+Version 3",
    "LGPL-3.0": r"GNU LESSER GENERAL PUBLIC LICENSE\s+Version 3",
    "LGPL-2.1": r"GNU LESSER GENERAL PUBLIC LICENSE\s+Version 2\.1",
    "GPL-3.0": r"GNU GENERAL PUBLIC LICENSE\s+Version 3",
    "GPL-2.0": r"GNU GENERAL PUBLIC LICENSE\s+Version 2",
} | {f"CC-{k}-4.0": rf"(?:Creative Commons\s+)?(?:CC\s+)?Attribution{n} 4\.0 International" for k, n in {
    "BY": "", "BY-SA": "-ShareAlike", "BY-NC": "-NonCommercial", "BY-ND": "-NoDerivatives", "BY-NC-SA": "-NonCommercial-ShareAlike", "BY-NC-ND": "-NonCommercial-NoDerivatives",
}.items()}
SPDX_ID = r"\(?[A-Za-z0-9][A-Za-z0-9.+-]*\)?"
SPDX = rf"SPDX-License-Identifier:[ \t]*({SPDX_ID}(?:[ \t]+(?:OR|AND|WITH)[ \t]+{SPDX_ID})*)"
# Comments from the start of a file on, before anything else.
OPENING = r'''\A(?:#!.*\n)?((?:\s*+(?:/\*[\s\S]*?\*/|<!--[\s\S]*?-->|"""[\s\S]*?"""|(?://|#|;|--|%).*))++)'''
GRANT = r"(?i)licen[cs]e|permission|redistribut|public domain"
WORD = r"[a-z]+(?:-[a-z0-9]+)*|[0-9]+(?:\.[0-9]+)*"
NOTICE = r"(?i)\b(?:licen[cs]ed?|public domain|spdx)\b"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-][^/]*)?$"
LEAST_COSINE = 0.75


def terms(text: Column) -> Column:
    """Distinct words of a text in lower case, with version numbers whole."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), 0))


def match_notices(files: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """(path, license, cosine): the template nearest to any notice line of each file.

    Inverse document frequencies count all notices of all files.  Ties go to the
    licence that comes first by name; files without a near template are left out.
    """
    spark = files.sparkSession
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(NOTICE))
    notices = files.select("path", F.explode(F.array_distinct(lines)).alias("notice"))
    templates = spark.createDataFrame(list(TEMPLATES.items()), "license string, template string").select("license", F.explode(terms(F.col("template"))).alias("term"))
    # The same notice stands in many files: each distinct one is compared once.
    distinct = notices.groupBy("notice").agg(F.count("*").alias("files"))
    total = distinct.agg(F.sum("files")).first()[0] or 0
    words = distinct.select("notice", "files", F.explode(terms(F.col("notice"))).alias("term"))
    used = templates.groupBy("term").agg(F.count("*").alias("templates"))
    frequency = words.join(F.broadcast(used), "term").groupBy("term").agg(F.sum("files").alias("n"))
    idf = (
        used.join(frequency, "term", "left")
        .select("term", (F.log((1 + F.lit(total)) / (1 + F.coalesce("n", F.lit(0)))) + 1).alias("idf"))
    )
    weighted = templates.join(F.broadcast(idf), "term")
    norms = weighted.groupBy("license").agg(F.sqrt(F.sum(F.col("idf") ** 2)).alias("norm"))
    own = words.join(F.broadcast(idf), "term").groupBy("notice").agg(F.sqrt(F.sum(F.col("idf") ** 2)).alias("own"))
    nearest = (
        words.join(F.broadcast(weighted), "term")
        .groupBy("notice", "license")
        .agg(F.sum(F.col("idf") ** 2).alias("dot"))
        .join(F.broadcast(norms), "license")
        .join(own, "notice")
        .select("notice", "license", F.round(F.col("dot") / F.col("norm") / F.col("own"), 6).alias("cosine"))
        .where(F.col("cosine") >= least)
        .groupBy("notice")
        .agg(F.min(F.struct((-F.col("cosine")).alias("far"), "license")).alias("best"))
    )
    return (
        notices.join(nearest, "notice")
        .groupBy("path")
        .agg(F.min("best").alias("best"))
        .select("path", "best.license", (-F.col("best.far")).alias("cosine"))
    )


@lru_cache(maxsize=1)
def passage_weights() -> list[tuple[str, int, str, float, float]]:
    """(license, template, term, squared weight, norm) of all full texts and headers."""
    texts = [(f.stem, f.read_text("utf-8")) for f in sorted((Path(__file__).parent / "licenses").glob("*.txt"))]
    found = [(license, set(re.findall(WORD, text.lower()))) for license, text in texts + HEADERS]
    used = Counter(t for _, words in found for t in words)
    weight = {t: (math.log((1 + len(found)) / (1 + n)) + 1) ** 2 for t, n in used.items()}
    return [(license, i, t, weight[t], math.sqrt(sum(weight[w] for w in words))) for i, (license, words) in enumerate(found) for t in sorted(words)]


def match_passages(files: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """(path, license, cosine): the full text or header nearest to each file's opening
    comment or, for licence files, whole text; files without a near one are left out."""
    weights = files.sparkSession.createDataFrame(passage_weights(), "license string, template int, term string, weight double, norm double")
    whole = F.when(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE), F.col("text"))
    passage = F.explode(F.array(whole, F.regexp_extract("text", OPENING, 1))).alias("passage")
    passages = files.select("path", passage).where(F.col("passage").rlike(GRANT)).select("path", F.sha2("passage", 256).alias("key"), terms(F.col("passage")).alias("terms"))
    # The same text stands in many files: each distinct one is compared once.
    words = passages.groupBy("key").agg(F.first("terms").alias("terms")).select("key", F.explode("terms").alias("term"))
    own = words.join(F.broadcast(weights.select("term", "weight").distinct()), "term").groupBy("key").agg(F.sqrt(F.sum("weight")).alias("own"))
    nearest = (
        words.join(F.broadcast(weights), "term")
        .groupBy("key", "license", "template")
        .agg((F.sum("weight") / F.first("norm")).alias("dot"))
        .join(own, "key")
        .select("key", "license", F.round(F.col("dot") / F.col("own"), 6).alias("cosine"))
        .where(F.col("cosine") >= least)
        .groupBy("key")
        .agg(F.min(F.struct((-F.col("cosine")).alias("far"), "license")).alias("best"))
    )
    return passages.select("path", "key").join(nearest, "key").groupBy("path").agg(F.min("best").alias("best")).select("path", "best.license", (-F.col("best.far")).alias("cosine"))


def named_licenses(files: DataFrame) -> DataFrame:
    """(path, license, cosine, rank) of files with an SPDX tag (rank 0) or, for licence
    files, a known title at the start (rank 1).  Both are exact, so cosine is 1."""
    tag = F.regexp_replace(F.regexp_extract("text", SPDX, 1), r"-only\b|-or-later\b|(?<=[0-9])\+", "")
    title = F.coalesce(*[F.when(F.col("text").rlike(rf"(?i)\A\W*{t}"), F.lit(k)) for k, t in TITLES.items()])
    titled = F.when(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE), title)
    named = files.select("path", F.when(tag != "", tag).alias("tag"), titled.alias("title"))
    return named.where("tag is not null or title is not null").select(
        "path", F.coalesce("tag", "title").alias("license"), F.lit(1.0).alias("cosine"), F.when(F.col("tag").isNull(), 1).otherwise(0).alias("rank")
    )


def own_licenses(files: DataFrame) -> DataFrame:
    """(path, license, cosine) of files that say themselves what their licence is."""
    found = named_licenses(files)
    for rank, more in enumerate([match_passages(files), match_notices(files)], 2):
        found = found.unionByName(more.withColumn("rank", F.lit(rank)))
    best = F.min(F.struct("rank", (-F.col("cosine")).alias("far"), "license")).alias("best")
    return found.groupBy("path").agg(best).select("path", "best.license", (-F.col("best.far")).alias("cosine"))


def scan_licenses(files: DataFrame) -> DataFrame:
    """files (path, text and any other columns but these three) without text, with
    license, cosine and licensed_by, the path of the file whose notice applies.

    A file's own notice comes first, then the licence file of its directory, then those
    further up.  The three columns are NULL where none applies and where path is NULL.
    Rows that repeat a path share its licence.
    """
    own = own_licenses(files.where("path is not null").select("path", "text"))
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    name = F.regexp_extract("path", r"[^/]*$", 0)
    granted = (
        own.where(name.rlike(LICENCE_FILE))
        .groupBy(folder.alias("ancestor"))
        .agg(F.min(F.struct("path", "license", "cosine")).alias("grant"))
    )
    # Distinct directories look for licence files above them; files then join their directory.
    folders = files.where("path is not null").select(folder.alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (
        folders.select("folder", F.explode(F.array_distinct(above)).alias("ancestor"))
        .join(granted, "ancestor")
        .groupBy("folder")
        .agg(F.max_by("grant", F.length("ancestor")).alias("grant"))
    )
    others = [c for c in files.columns if c not in ("text", "path")]
    return (
        files.drop("text")
        .withColumn("folder_", folder)
        .join(own.select(F.col("path").alias("path_"), F.struct("path", "license", "cosine").alias("own_")), F.col("path") == F.col("path_"), "left")
        .join(inherited.select(F.col("folder").alias("above_"), F.col("grant").alias("grant_")), F.col("folder_") == F.col("above_"), "left")
        .withColumn("by_", F.coalesce("own_", "grant_"))
        .select(*others, "path", "by_.license", "by_.cosine", F.col("by_.path").alias("licensed_by"))
    )
