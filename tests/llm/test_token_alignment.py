"""Token groups and links against a plain walk over both tokenizers' tokens."""

import base64
import hashlib
import os
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from civiclake.llm.token_alignment import align_tokens, document_token_alignment
from civiclake.llm.vocabulary import vocabulary_file

# Made-up texts: odd white space, other scripts, special tokens, signs that a side changes.
TEXTS = [
    None, "", " ", "a", "the the  the\n\n the", "it's naïve größe 你好 世界 🙂🙂", "a<|endoftext|>b <s> </s> <unk> <0x41>", "x▁y", "\x00 \x85 \t",
    "same words", "same words", "word " * 20000, "z" * 3000, " " * 50000, "1234567 antidisestablishmentarianism" * 3, "é ́ ﻿!?#  ", "the end",
]


def _walk(text, a, b, entries_a):
    """[(a ids, b ids)] of the text's groups, read off the offsets where both sides end a token."""
    whole = (" " + text).encode()
    ids_a = a.encode(" " + text, add_special_tokens=False).ids
    ids_b = b.encode(text)
    bytes_a = [entries_a[i] for i in ids_a]
    bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
        return []

    def ends(parts):
        out = [0]
        for p in parts:
            out.append(out[-1] + len(p))
        return out[1:]

    groups, at_a, at_b, ends_a, ends_b = [], 0, 0, ends(bytes_a), ends(bytes_b)
    for cut in sorted(set(ends_a) & set(ends_b)):
        to_a, to_b = ends_a.index(cut, at_a) + 1, ends_b.index(cut, at_b) + 1
        groups.append((ids_a[at_a:to_a], ids_b[at_b:to_b]))
        at_a, at_b = to_a, to_b
    return groups


def test_alignment_matches_a_plain_walk(spark):
    path_a, path_b = vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model")
    a, b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
    a.encode_special_tokens = True
    with open(vocabulary_file("byte_bpe_50k.tiktoken"), "rb") as f:
        entries = {int(i): base64.b64decode(entry) for entry, i in map(bytes.split, f)}
    groups = [_walk(t or "", a, b, entries) for t in TEXTS]
    count = Counter((g[0][-1], g[1][-1]) for gs in groups for g in gs)
    highest = Counter()
    for (_, y), n in count.items():
        highest[y] = max(highest[y], n)
    want = []
    for i, gs in enumerate(groups):
        links = [(x[-1], y[-1]) for x, y in gs]
        shown = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in gs)
        want.append((i, sum(len(x) for x, _ in gs), sum(len(y) for _, y in gs), shown, len(gs), len(gs), sum(count[p] == highest[p[1]] for p in links), sum(count[p] for p in links)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string").repartition(3)
    with open(path_a) as f, open(path_b, "rb") as g:
        got = align_tokens(docs, f.read(), g.read()).collect()
    assert sorted(map(tuple, got)) == want
    assert want[7][1] == 0 and want[4][1] > 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    with open(vocabulary_file("byte_bpe_50k.json")) as f, open(vocabulary_file("piece_bpe_32k.model"), "rb") as g:
        assert align_tokens(docs, f.read(), g.read()).count() == 0


def test_digest_of_groups(spark, tmp_path):
    spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string").write.parquet(os.path.join(tmp_path, "documents.parquet"))
    got = {r.doc_id: r.groups_sha256 for r in document_token_alignment(spark, str(tmp_path)).collect()}
    assert got == {1: hashlib.sha256(b"257|264").hexdigest(), 2: ""}
