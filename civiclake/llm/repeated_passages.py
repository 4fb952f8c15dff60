"""Removes passages of 200 bytes or more that occur more than once in a corpus.

Sorting all suffixes of a corpus would bring equal passages together, but every byte would
travel with the 200 that follow it.  Here only anchors are sorted, which any two equal
windows of 200 bytes share: the place in the window whose next 64 bytes have the lowest hash.

1. Anchors whose 64 bytes occur once are dropped; a bitmap of fixed size tells most of them.
2. An anchor's context is the text of all windows that it stands for.  Where a whole context
   repeats, so do all its windows, and nothing more needs comparing.
3. The rest, mostly the edges of repeated passages, is sorted: the bytes from the anchor on,
   and backwards those before it.  Deep-shallow sorting takes eight bytes at a time like
   multikey quicksort, and beyond a shallow depth orders what is still tied with blind tries.
   From the lengths that neighbours in both orders share follows which windows repeat.

An anchor with very many different contexts is split by more of the text around it, until
its groups fit a task or hold equal windows only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.marks import hash_marks, marked
from civiclake.llm.postings import blocks
from civiclake.llm.word_hashes import PRIME, mixed
from civiclake.session import new_work_folder

LENGTH, ANCHOR = 200, 64
WINDOWS = LENGTH - ANCHOR + 1  # places that an anchor can have in a window
PIECE = 1 << 20  # bytes searched for anchors at a time
SHALLOW = 96  # bytes sorted before blind tries take over
GROUP = 20_000  # contexts of one anchor that a task compares
BYTE_HASHES = mixed(np.arange(1, 257, dtype=np.uint64))


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(place, low, high, hash) of the anchors of texts that lie one after the other in data.
    An anchor stands for the windows that begin high to low bytes before it."""
    found = []
    for start in range(0, len(data) - LENGTH + 1, PIECE):
        h = BYTE_HASHES[data[start : start + PIECE + LENGTH - 1]]
        width = 1
        while width < ANCHOR:
            h = h[:-width] * (PRIME + np.uint64(2 * width)) + h[width:]
            width *= 2
        h = mixed(h)
        # The place in the lower half lets the first of equal hashes win.
        least = (h & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(h), dtype=np.uint64)
        width = 1
        while 2 * width <= WINDOWS:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = WINDOWS - width
        least = np.minimum(least[: len(least) - rest], least[rest:])
        inside = np.ones(len(least), bool)
        for end in ends[np.searchsorted(ends, start, "right") : np.searchsorted(ends, start + len(data[start : start + PIECE + LENGTH - 1]))] - start:
            inside[max(0, end - LENGTH + 1) : end] = False
        window = np.flatnonzero(inside)
        if len(window):
            at = (least[window] & np.uint64(0xFFFFFFFF)).astype(np.int64)
            first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
            last = np.append(first[1:], len(at)) - 1
            at = at[first]
            found.append((at + start, at - window[last], at - window[first], h[at]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins and the last one ends."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8), offsets - offsets[0]


def blind_trie_order(strings: list[int], width: int) -> list[int]:
    """Places of equally long strings, given as big-endian numbers, in ascending order.

    Inner nodes know only the depth of a branch and its characters.  A string goes down
    blindly to any leaf, one comparison with that leaf tells where it differs from the
    trie, and it branches off there."""

    def character(s: int, depth: int) -> int:
        return s >> 8 * (width - 1 - depth) & 255

    root: list = [width, [0]]  # a leaf has depth width and lists its equal strings
    for i in range(1, len(strings)):
        s, node = strings[i], root
        while node[0] < width:
            node = node[1].get(character(s, node[0])) or next(iter(node[1].values()))
        other = strings[node[1][0]]
        shared = width - ((s ^ other).bit_length() + 7) // 8
        if shared == width:
            node[1].append(i)
            continue
        node = root
        while node[0] < shared:
            node = node[1][character(s, node[0])]
        leaf = [width, [i]]
        if node[0] == shared:
            node[1][character(s, shared)] = leaf
        else:
            node[:] = [shared, {character(other, shared): node[:], character(s, shared): leaf}]
    order, open_nodes = [], [root]
    while open_nodes:
        depth, below = open_nodes.pop()
        if depth == width:
            order += below
        else:
            open_nodes += [below[c] for c in sorted(below, reverse=True)]
    return order


def deep_shallow_sort(group: np.ndarray, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, shared) of equally long strings, the rows of a matrix of bytes, within ascending
    groups; shared is how many bytes each has in common with the one before it, -1 at a group's start."""
    count, width = strings.shape
    order, tie = np.arange(count), group.copy()
    for depth in range(0, min(SHALLOW, width), 8):
        # Only strings that are still tied with a neighbour are sorted on.
        same = np.concatenate([[False], tie[1:] == tie[:-1], [False]])
        open_rows = np.flatnonzero(same[1:] | same[:-1])
        if not len(open_rows):
            break
        rows = order[open_rows]
        character = np.ascontiguousarray(strings[rows, depth : depth + 8]).view(">u8")[:, 0].astype(np.uint64)
        by = np.lexsort((character, tie[open_rows]))
        order[open_rows] = rows[by]
        changed = np.zeros(count, np.int64)
        changed[open_rows[1:]] = character[by][1:] != character[by][:-1]
        tie = np.cumsum(np.concatenate([[0], tie[1:] != tie[:-1]]) | changed)
    starts = np.flatnonzero(np.concatenate([[True], tie[1:] != tie[:-1]]))
    for a, b in zip(starts, np.append(starts[1:], count)):
        if b - a > 1:
            tied = [int.from_bytes(strings[i].tobytes(), "big") for i in order[a:b]]
            order[a:b] = order[a:b][blind_trie_order(tied, width)]
    ranked = strings[order]
    differ = ranked[1:] != ranked[:-1]
    shared = np.concatenate([[-1], np.where(differ.any(axis=1), differ.argmax(axis=1), width)])
    shared[np.flatnonzero(group[order][1:] != group[order][:-1]) + 1] = -1
    return order, shared


def repeated_windows(group: np.ndarray, contexts: list[bytes], before: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(context, nearest, farthest): runs of windows that another context of the same group has
    too, by how many bytes before the anchor they begin.  A context has `before` bytes before its
    anchor and serves windows that begin low to before bytes ahead of it."""
    after_anchor = np.frombuffer(b"".join(c[b:].ljust(LENGTH, b"\0") for c, b in zip(contexts, before)), np.uint8).reshape(-1, LENGTH)
    to_left = np.frombuffer(b"".join(c[:b][::-1].ljust(WINDOWS - 1, b"\0") for c, b in zip(contexts, before)), np.uint8).reshape(-1, WINDOWS - 1)
    sides = [deep_shallow_sort(group, s) for s in (after_anchor, to_left)]
    repeated = np.zeros((len(contexts), WINDOWS + 1), np.int8)
    alike = np.zeros((2, len(contexts)), np.int64)
    for ahead in range(int(low.min()), int(before.max()) + 1):
        rows = np.flatnonzero((low <= ahead) & (ahead <= before))
        for side, (order, shared), needed in zip(alike, sides, (LENGTH - ahead, ahead)):
            side[order] = np.cumsum(shared < needed)  # equal numbers: the same bytes as far as needed
        _, place, count = np.unique(alike[0, rows] * (len(contexts) + 1) + alike[1, rows], return_inverse=True, return_counts=True)
        repeated[rows, ahead] = count[place] > 1
    edges = np.diff(repeated, axis=1, prepend=0)
    row, nearest = np.nonzero(edges == 1)
    return row, nearest, np.nonzero(edges == -1)[1] - 1


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """repeated_windows for rows sorted by group; a batch's last group may go on in the next."""
    held: list[pa.Table] = []

    def compare(rows: pa.Table) -> pa.RecordBatch:
        group = rows.column("group").combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
        sizes = [rows.column(c).to_numpy().astype(np.int64) for c in ("before", "low")]
        row, nearest, farthest = repeated_windows(group, rows.column("context").to_pylist(), *sizes)
        return pa.RecordBatch.from_arrays(
            [rows.column("id").combine_chunks().take(pa.array(row)), pa.array(nearest.astype(np.int32)), pa.array(farthest.astype(np.int32))], ["id", "nearest", "farthest"]
        )

    for batch in batches:
        if batch.num_rows:
            held.append(pa.Table.from_batches([batch]))
            if sum(map(len, held)) >= GROUP:
                rows = pa.concat_tables(held)
                group = rows.column("group").to_pylist()
                cut = group.index(group[-1])
                if cut:
                    yield compare(rows.slice(0, cut))
                held = [rows.slice(cut)]
    if held:
        yield compare(pa.concat_tables(held))


def _split_large_groups(rows: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """(rows, equal): contexts in groups of at most GROUP, and (id, nearest, farthest) of windows known to repeat.

    A large group's windows are parted by where they begin, and both halves grouped by the text
    that all their windows would share, which is longer than before.  At one place left, that
    text is the window itself."""
    rows = rows.withColumns({"nearest": F.lit(0), "farthest": F.lit(WINDOWS - 1)})
    small, equal, level = None, None, 0
    while True:
        level += 1
        rows.groupBy("group").count().where(F.col("count") > GROUP).select("group").write.parquet(f"{folder}/large-{level}")
        large = rows.sparkSession.read.parquet(f"{folder}/large-{level}")
        if not large.limit(1).count():
            found = rows.select("id", "nearest", "farthest").limit(0)
            return rows if small is None else small.union(rows), found if equal is None else equal
        rest, heavy = rows.join(large, "group", "left_anti").select(rows.columns), rows.join(large, "group", "left_semi").select(rows.columns)
        small = rest if small is None else small.union(rest)
        same = heavy.where("nearest = farthest").select("id", "nearest", "farthest")
        equal = same if equal is None else equal.union(same)
        middle = F.floor((F.col("nearest") + F.col("farthest")) / 2).cast("int")
        halves = F.array(F.struct(F.col("nearest").alias("n"), middle.alias("f")), F.struct((middle + 1).alias("n"), F.col("farthest").alias("f")))
        core = F.substring("context", F.col("before") - F.col("h.n") + 1, F.col("h.n") + LENGTH - F.col("h.f"))
        heavy.where("nearest < farthest").withColumn("h", F.explode(halves)).where("h.n <= before and h.f >= low").select(
            F.concat_ws("-", "h.n", "h.f", F.md5(core)).alias("group"), "id", "context", "before", "low", F.col("h.n").alias("nearest"), F.col("h.f").alias("farthest")
        ).write.parquet(f"{folder}/halves-{level}")
        rows = rows.sparkSession.read.parquet(f"{folder}/halves-{level}")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) with a row for every row of docs.

    Texts are UTF-8 bytes.  A byte goes if a run of 200 bytes around it also begins anywhere
    else in docs, in the same text or another; runs may overlap, and all are judged on the
    texts as given.  kept holds the bytes that stay, which may begin or end within a
    character; n_spans counts the stretches removed.  Shorter, empty and NULL texts stay
    as they are.  Rows that repeat remove each other, whatever their doc_id.
    """
    spark = docs.sparkSession
    folder = new_work_folder(spark, "repeated-passages")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def anchor_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole)):
            data, ends = _joined(batch.column("text"))
            key, n = np.unique(anchors(data, ends[1:])[3].view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], ["key", "n"])

    counts = texts.select("text").mapInArrow(anchor_counts, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    repeated = hash_marks(counts.where("n > 1").select("key"))

    lists = {"place": pa.int64(), "low": pa.int32(), "high": pa.int32(), "key": pa.int64(), "id": pa.binary()}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole)):
            data, ends = _joined(batch.column("text"))
            place, low, high, key = anchors(data, ends[1:])
            mine = np.flatnonzero(marked(repeated.value, key))
            place, low, high, key = place[mine], low[mine], high[mine], key[mine].view(np.int64)
            whole = data.data
            ids = [xxhash.xxh3_128_digest(whole[p - h : p - w + LENGTH], seed=h) for p, w, h in zip(place.tolist(), low.tolist(), high.tolist())]
            cuts = np.searchsorted(place, ends)
            place = place - np.repeat(ends[:-1], np.diff(cuts))
            made = [pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(v, t)) for v, t in zip((place, low, high, key, ids), lists.values())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row_key", "doc_id", "text")), *made], ["row_key", "doc_id", "text", *lists])

    schema = "row_key long, doc_id long, text binary, place array<long>, low array<int>, high array<int>, key array<long>, id array<binary>"
    texts.withColumn("row_key", F.monotonically_increasing_id()).mapInArrow(describe, schema).withColumn("open", F.size("place") > 0).write.partitionBy("open").parquet(f"{folder}/texts")
    stored = spark.read.schema(f"{schema}, open boolean").parquet(f"{folder}/texts")
    some = stored.where("open")

    each = some.select("row_key", F.explode(F.arrays_zip(*lists)).alias("a")).select("row_key", "a.*")
    each.groupBy("key", "id").agg(F.count("*").alias("n")).write.parquet(f"{folder}/contexts")
    contexts = spark.read.parquet(f"{folder}/contexts")
    differing = hash_marks(contexts.groupBy("key").count().where("count > 1").select("key"))

    def differing_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole)):
            found = {}
            for i in range(batch.num_rows):
                place, low, high, key = (batch.column(c)[i].values.to_numpy() for c in ("place", "low", "high", "key"))
                mine = np.flatnonzero(marked(differing.value, key))
                if len(mine):
                    text, ids = batch.column("text")[i].as_py(), batch.column("id")[i].values.take(pa.array(mine)).to_pylist()
                    for k, p, w, h, c in zip(*(v[mine].tolist() for v in (key, place, low, high)), ids):
                        if c not in found:
                            found[c] = str(k), c, text[p - h : p - w + LENGTH], h, w
            columns = zip(*found.values()) if found else [()] * 5
            kinds = (pa.string(), pa.binary(), pa.binary(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns, kinds)], ["group", "id", "context", "before", "low"])

    some.select("text", *lists).mapInArrow(differing_contexts, "group string, id binary, context binary, before int, low int").dropDuplicates(["id"]).write.parquet(f"{folder}/differing")
    groups, equal = _split_large_groups(spark.read.parquet(f"{folder}/differing"), folder)
    compared = groups.select("group", "id", "context", "before", "low").repartition("group").sortWithinPartitions("group").mapInArrow(
        _compare_groups, "id binary, nearest int, farthest int"
    )
    whole = contexts.where("n > 1").select("id", F.lit(0).alias("nearest"), F.lit(WINDOWS - 1).alias("farthest"))
    compared.union(equal).union(whole).write.parquet(f"{folder}/repeated")

    start = F.col("place") - F.least("high", "farthest")
    end = F.col("place") - F.greatest("low", "nearest") + LENGTH
    spans = each.join(spark.read.parquet(f"{folder}/repeated"), "id").groupBy("row_key").agg(F.collect_list(F.struct(start.alias("start"), end.alias("end"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole)):
            kept, removed, runs = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                cover = np.zeros(len(data) + 1, np.int64)
                if spans.is_valid:
                    np.add.at(cover, spans.values.field("start").to_numpy(), 1)
                    np.add.at(cover, spans.values.field("end").to_numpy(), -1)
                gone = np.cumsum(cover)[:-1] > 0
                kept.append(data[~gone].tobytes())
                removed.append(int(gone.sum()))
                runs.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(v, pa.int64()) for v in (removed, runs)), pa.array(kept, pa.binary())], ["doc_id", "n_removed", "n_spans", "kept"]
            )

    trimmed = some.select("row_key", "doc_id", "text").join(spans, "row_key", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_removed long, n_spans long, kept binary"
    )
    none = F.lit(0).cast("long")
    untouched = stored.where("not open").select("doc_id", none.alias("n_removed"), none.alias("n_spans"), F.col("text").alias("kept"))
    n_bytes = (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes")
    return untouched.union(trimmed).select("doc_id", n_bytes, "n_removed", "n_spans", "kept")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is left without passages that the corpus repeats, with a digest of the rest."""
    found = drop_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("*", F.sha2("kept", 256).alias("kept_sha256")).drop("kept")
