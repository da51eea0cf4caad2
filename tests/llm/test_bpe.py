"""Token ids against the tokenizer library, and exact round trips."""

from __future__ import annotations

import os
import random
import sys

import numpy as np
import pytest
import tiktoken

from fareband.llm import bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no vocabulary")


@pytest.fixture(scope="module")
def ranks():
    with open(PATH, "rb") as file:
        return bpe.read_ranks(file.read())


def test_pieces_match_the_library(ranks):
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    machine, rng = bpe.Transducer(ranks), random.Random(3)
    tokens = list(ranks)
    for n in range(6000):
        kind = n % 4
        if kind == 0:
            piece = bytes(rng.choices(b"aeinorst", k=rng.randint(1, 30)))
        elif kind == 1:
            piece = b"".join(rng.choices(tokens, k=rng.randint(1, 5)))
        elif kind == 2:
            piece = bytes(rng.choices(range(256), k=rng.randint(1, 12)))
        else:
            piece = rng.choice([b" ", b"=", b"-", b"ab", b"\xc3\xa9"]) * rng.randint(1, 300)
        assert machine.encode(piece) == library._encode_single_piece(piece), piece
        assert machine.encode(piece, block=130) == machine.encode(piece), piece


def test_neighbours_fit_as_merging_says(ranks):
    machine, rng = bpe.Transducer(ranks), random.Random(4)
    short = [t for t, rank in ranks.items() if rank < 3000]
    for _ in range(20000):
        a, b = rng.choice(short), rng.choice(short)
        want = machine.merged(a + b) == [ranks[a], ranks[b]]
        assert machine._fit(ranks[a], ranks[b]) == want, (a, b)


def test_texts_match_the_library_and_decode(spark, ranks):
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    every = "".join(f"a{chr(c)} b" for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000 and (c < 0x3100 or c % 97 == 0))
    latin = "".join(f"x{chr(c)} {chr(c)}{chr(c)}1" for c in range(256))
    texts = [latin, None, "", " ", "\n\n  x", "It's 12 o'clock<|endoftext|>", "日本語 \U0001f600\U0001f468‍\U0001f469", "a" * 70000, every,
             "word " * 300000]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    codec = bpe.Codec(spark, PATH, block=7)
    coded = docs.select("doc_id", codec.encode(docs.text).alias("token_ids"))
    for r in coded.withColumn("back", codec.decode(coded.token_ids)).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode_ordinary(text), r.doc_id
        assert r.back == text
    both = docs.select("doc_id", codec.round_trip(docs.text).alias("t")).collect()
    assert all(r.t.decoded == (texts[r.doc_id] or "") for r in both)


def test_decoding_cuts_nothing_short():
    """Whole, broken and forbidden characters come out alike wherever the stream of tokens is cut in blocks."""
    text, rng = {i: bytes([i]) for i in range(256)}, random.Random(5)
    odd = [0x41, 0x7F, 0x80, 0x8F, 0x90, 0x9F, 0xA0, 0xBF, 0xC0, 0xC2, 0xE0, 0xE2, 0xED, 0xEF, 0xF0, 0xF3, 0xF4, 0xF5, 0xFF]
    samples = ["é€😀a".encode(), *[bytes(rng.choices(odd, k=rng.randint(1, 9))) for _ in range(4000)]]
    for data in samples:
        want = data.decode("utf-8", "replace")
        for cut in range(len(data) + 1):
            assert "".join(bpe.decode_stream(iter([list(data[:cut]), list(data[cut:])]), text)) == want, (data, cut)
        assert "".join(bpe.decode_stream(iter([[b] for b in data]), text)) == want, data
