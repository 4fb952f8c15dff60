"""Secret scans: known shapes of credentials, and strings that look random.

Everything is DataFrame functions.  Known shapes are patterns.  Other secrets show
in long strings without spaces whose characters are spread evenly: a window slides
over each candidate, the count of the character that enters goes up and that of the
one that leaves goes down, and the window's Shannon entropy follows from the change
alone.  Each class of characters has its own threshold.  Candidates that are known
to be harmless (placeholders, addresses of web pages, digests in lock files) are let
through.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kind, pattern, the group whose length counts, and its least length.  An assignment
# with a short value is matched and then dropped, as what follows it may not match again.
SHAPES = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
# Character class, pattern of a whole candidate, and the bits a character from which a window is random.
WINDOW = 20
CLASSES = [("hexadecimal", r"^[0-9A-Fa-f]+$", 3.0), ("alphanumeric", r"^[0-9A-Za-z]+$", 3.7), ("base64", r"^[0-9A-Za-z+/_=-]+$", 3.9)]
CANDIDATE = r"(?<![0-9A-Za-z+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[0-9A-Za-z+/_=-]{20,}"
# A path: three or more short parts between slashes, each of whole words and small numbers.
# Every text can be read in one way only and repeats are possessive, so long ones take linear time.
WORD = r"(?:(?:[A-Z]?[a-z]{1,15}(?:[A-Z][a-z]{2,15}){0,3}|[A-Z]{2,15})[0-9]{0,4}|[0-9]{1,8})"
PART = rf"{WORD}(?:[-_=]{WORD}){{0,5}}"
PATH = rf"^/{{0,2}}{PART}(?:/{PART}){{2,}}+/?$"
ALLOWED = [r"(?i)example|sample|placeholder|changeme|dummy", r"(?i)^sha(1|256|512)-", PATH, r"^[A-Za-z]+([-_][A-Za-z]+)+[-_]?[0-9]{0,4}$", r"(.)\1{7}"]

SPAN = "array<struct<start:long,rank:int,kind:string,end:long>>"


def found_spans(text: Column, kind: str, rank: int, pattern: str, keep) -> Column:
    """Spans of all matches, left to right without overlap, that keep(match) accepts.

    The engine returns matched texts, not positions, so each match is taken with
    the text before it: lengths then add up to positions, in code points.
    """
    onward = F.lit(f"\\G(?s:(.*?))({pattern})")  # \G: from the last match on, so a text is read once
    piece = F.regexp_extract_all(text, onward, 0)
    match = F.regexp_extract_all(text, onward, 2)
    none = F.array().cast(SPAN)

    def add(done: Column, pair: Column) -> Column:
        end = done["at"] + F.length(pair["piece"])
        span = F.struct((end - F.length(pair["match"])).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(keep(pair["match"]), F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    pairs = F.zip_with(piece, match, lambda p, m: F.struct(p.alias("piece"), m.alias("match")))
    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))
    spans = F.aggregate(pairs, start, add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def window_entropy(candidate: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits a character, of any window of the text.

    With c the count of a character, entropy is log2(window) - sum(c log2 c) / window,
    so one character in and one out change two terms of the sum.
    """
    steps = F.array(*[F.lit((n + 1) * math.log2(n + 1) - (n * math.log2(n) if n else 0.0)) for n in range(window + 1)])

    def changes(chars: Column) -> Column:
        """One character leaves and one enters at each place; at a whole window's end
        the sum counts."""

        def at(i: Column, by: int, whole: Column) -> Column:
            return F.struct(F.get(chars, i).alias("c"), F.lit(by).alias("by"), whole.alias("whole"))

        def change(i: Column) -> Column:
            enter = at(i, 1, i >= window - 1)
            return F.when(i >= window, F.array(at(i - window, -1, F.lit(False)), enter)).otherwise(F.array(enter))

        return F.flatten(F.transform(F.sequence(F.lit(0), F.length(candidate) - 1), change))

    def apply(state: Column, e: Column) -> Column:
        n = F.coalesce(F.element_at(state["counts"], e["c"]), F.lit(0))
        total = state["total"] + F.when(e["by"] > 0, F.get(steps, n)).otherwise(-F.get(steps, n - 1))
        rest = F.map_filter(state["counts"], lambda k, _: k != e["c"])
        return F.struct(
            F.map_concat(rest, F.create_map(e["c"], n + e["by"])).alias("counts"),
            total.alias("total"),
            F.when(e["whole"], F.least(state["least"], total)).otherwise(state["least"]).alias("least"),
        )

    start = F.struct(F.create_map().cast("map<string,int>").alias("counts"), F.lit(0.0).alias("total"), F.lit(1e9).alias("least"))
    # The characters are bound once, through an array of one element.
    all_changes = F.flatten(F.transform(F.array(F.split(candidate, "")), changes))
    return F.aggregate(all_changes, start, apply, lambda s: math.log2(window) - s["least"] / window)


def looks_random(candidate: Column) -> Column:
    """Whether a window of the candidate is random for its class and the allow-list
    has no entry for it."""
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | candidate.rlike(pattern)
    least = F.lit(99.0)
    for _, pattern, bits in reversed(CLASSES):
        least = F.when(candidate.rlike(pattern), F.lit(bits)).otherwise(least)
    return F.when(allowed, F.lit(False)).otherwise(window_entropy(candidate) >= least)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """docs with secrets, an array of spans (start, rank, kind, end) by start and kind.

    Spans count code points and end before `end`.  Known shapes come first; strings
    that look random are added where they touch none of those.  NULL text and text
    without secrets give an empty array.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.concat(
        *[
            found_spans(text, kind, rank, pattern, lambda m, p=pattern, g=group, n=least: F.length(F.regexp_extract(m, f"^(?:{p})$", g) if g else m) >= n)
            for rank, (kind, pattern, group, least) in enumerate(SHAPES)
        ]
    )
    random = found_spans(text, "random", len(SHAPES), CANDIDATE, looks_random)
    new = F.filter("_random", lambda r: ~F.exists("_known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
    return (
        docs.withColumns({"_known": known, "_random": random})
        .withColumn("secrets", F.array_sort(F.concat("_known", new)))
        .drop("_known", "_random")
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: how many of each known shape, a digest of those
    spans to compare scans by, and all spans as kind:start:end."""
    found = scan_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(kind) for kind, *_ in SHAPES]
    base = F.filter("secrets", lambda s: s["rank"] < len(SHAPES))
    return found.select("doc_id", "secrets").select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
