"""Term postings: which documents hold each distinct term, and how often.

Values that depend on a term alone (how many pieces it has, how likely it is)
are worked out once for each distinct term and then summed over the documents
that hold it.  Documents travel in blocks, so a term costs one row in each block
however many of the block's documents hold it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20  # a term costs a row in each block, so postings take large ones
WORK_BYTES = 2 << 20  # arrays over a text's words or bytes take many times its memory
BLOCK_ROWS = 1 << 16  # a row's place in its block fits 16 bits
HELD_OCCURRENCES = 2_000_000
DOCS = pa.list_(pa.struct([("doc_id", pa.int64()), ("learn", pa.bool_())]))


def blocks(batch: pa.RecordBatch, text: str = "text", most: int = WORK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of about `most` bytes of text each (a longer text has its own slice)."""
    size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(size)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        stop = min(stop, start + BLOCK_ROWS)
        yield batch.slice(start, stop - start)
        start = stop


def term_postings(keyed: DataFrame, split: Callable[[str], list], list_docs: bool = False) -> DataFrame:
    """(term, block, places, learnt) with one row for each distinct term of a block.

    keyed has row_key, text and learn; split gives a text's terms.  places packs
    16-bit offsets, one for each occurrence: block + offset is the row_key.
    learnt counts the occurrences in rows whose learn is true.

    With list_docs, each block has one more row, without a term, whose docs list the
    block's (doc_id, learn) in order.  listed_docs() reads them: the row_key of another
    scan of keyed may differ.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(blocks(b, most=BLOCK_BYTES) for b in batches):
            terms = [split(t or "") for t in batch.column("text").to_pylist()]
            each = np.fromiter(map(len, terms), np.int64, len(terms))
            coded = pa.array(chain.from_iterable(terms), pa.binary(), size=int(each.sum())).dictionary_encode()
            del terms
            codes = coded.indices.to_numpy()
            order = np.argsort(codes, kind="stable")
            places = np.repeat(np.arange(len(each), dtype=np.uint16), each)[order]
            learn = np.repeat(batch.column("learn").to_numpy(zero_copy_only=False).astype(bool), each)
            n = len(coded.dictionary)
            ends = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=n))]) * 2
            yield pa.RecordBatch.from_arrays(
                [
                    coded.dictionary,
                    pa.array(np.full(n, batch.column("row_key")[0].as_py(), np.int64)),
                    pa.Array.from_buffers(
                        pa.binary(), n, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(places)]
                    ),
                    pa.array(np.bincount(codes[learn], minlength=n).astype(np.int64)),
                ],
                ["term", "block", "places", "learnt"],
            )
            if list_docs:
                docs = pa.StructArray.from_arrays([batch.column("doc_id"), batch.column("learn")], ["doc_id", "learn"])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.nulls(1, pa.binary()),
                        batch.column("row_key")[:1],
                        pa.nulls(1, pa.binary()),
                        pa.nulls(1, pa.int64()),
                        pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs),
                    ],
                    ["term", "block", "places", "learnt", "docs"],
                )

    schema = "term binary, block long, places binary, learnt long"
    if not list_docs:
        return keyed.select("row_key", "text", "learn").mapInArrow(run, schema)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in run(batches):
            yield b if "docs" in b.schema.names else b.append_column("docs", pa.nulls(b.num_rows, DOCS))

    return keyed.select("row_key", "text", "learn", "doc_id").mapInArrow(listed, f"{schema}, docs array<struct<doc_id:long,learn:boolean>>")


def listed_docs(postings: DataFrame) -> DataFrame:
    """(row_key, doc_id, learn) of all rows behind stored postings made with list_docs."""
    each = postings.where("term is null").select("block", F.posexplode("docs").alias("place", "doc"))
    return each.select((F.col("block") + F.col("place")).alias("row_key"), "doc.doc_id", "doc.learn")


def summed(batches: Iterator[tuple[pa.Array, pa.Array, list[np.ndarray]]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Sums by document of the values that come with (block, places), for as many
    occurrences at a time as memory may hold.  A block's sums are one packed row:
    (block, places, and a list of 64-bit numbers under each name)."""
    held: list = []
    count = 0

    def packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
        at = (ends * values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(values))])

    def flush() -> pa.RecordBatch:
        block, place = (np.concatenate([h[i] for h in held]) for i in (0, 1))
        order = np.argsort(block + place, kind="stable")
        block, place = block[order], place[order]
        first = np.flatnonzero(np.concatenate([[True], (block[1:] != block[:-1]) | (place[1:] != place[:-1])]))
        sums = [np.add.reduceat(np.concatenate([h[2][i] for h in held])[order], first) for i in range(len(names))]
        held.clear()
        block, place = block[first], place[first]
        starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
        ends = np.concatenate([starts, [len(block)]])
        return pa.RecordBatch.from_arrays(
            [pa.array(block[starts]), packed(place, ends), *(packed(x, ends) for x in sums)], ["block", "places", *names]
        )

    for block, places, values in batches:
        each = pc.binary_length(places).to_numpy(zero_copy_only=False) // 2
        ends = np.frombuffer(places.buffers()[1], np.int32)[places.offset : places.offset + len(places) + 1]
        at = np.frombuffer(places.buffers()[2], np.uint8)[ends[0] : ends[-1]].view(np.uint16)
        held.append((np.repeat(block.to_numpy(), each), at, [np.repeat(v, each) for v in values]))
        count += len(at)
        if count >= HELD_OCCURRENCES:
            yield flush()
            count = 0
    if count:
        yield flush()


def sums_by_row(packed: DataFrame, names: dict[str, str]) -> DataFrame:
    """(row_key, and the sum under each name) from the rows that summed() made.
    names maps to long or double.  A group holds one block's sums only."""

    def combine(part: pa.Table) -> pa.Table:
        place = np.frombuffer(b"".join(part.column("places").to_pylist()), np.uint16)
        rows, at = np.unique(place, return_inverse=True)
        out = [pa.array(rows + np.int64(part.column("block")[0].as_py()))]
        for name, kind in names.items():
            total = np.zeros(len(rows), np.int64 if kind == "long" else np.float64)
            np.add.at(total, at, np.frombuffer(b"".join(part.column(name).to_pylist()), total.dtype))
            out.append(pa.array(total))
        return pa.Table.from_arrays(out, ["row_key", *names])

    return packed.groupBy("block").applyInArrow(combine, ", ".join(["row_key long", *(f"{n} {k}" for n, k in names.items())]))
