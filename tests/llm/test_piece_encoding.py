"""Pieces against the vocabulary's own encoder, and exact round trips."""

import sentencepiece

from civiclake.llm.piece_encoding import decode, encode
from civiclake.llm.vocabulary import vocabulary_file

# Made-up texts with odd spaces, other scripts and characters that have no piece.
ODD = [None, "", " ", "   a  b ", "a\nb\n\n c\t", "naïve größe 你好 🙂🙂  x", "word " * 30000, "z" * 5000, "<s> </s> <0x41>", "tail   ", "same", "same"]


def test_pieces_match_the_own_encoder(spark, sf0001):
    texts = ODD + [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    path = vocabulary_file("piece_bpe_32k.model")
    model = open(path, "rb").read()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    own = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in decode(encode(docs, model), model).collect():
        assert r.decoded == (r.text or "")
        assert r.pieces == own.encode(r.text or ""), (r.text or "")[:80]
    assert encode(docs.limit(0), model).count() == 0
