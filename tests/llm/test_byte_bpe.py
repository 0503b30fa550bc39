import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from weirwatch.llm import byte_bpe
from weirwatch.llm.chunks import ChunkIndexer
from weirwatch.llm.tokenization import vocabulary_file

RANKS = byte_bpe.read_ranks(vocabulary_file("byte_bpe_multi_50k.tiktoken"))
TIKTOKEN_ENCODING = tiktoken.Encoding(
    "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
ALPHABET = "aabest'l  \n\n\t\r.!1é漢🙂  　\u0085\x0b\x1c"


@given(st.lists(st.text(ALPHABET, max_size=20), min_size=1, max_size=4))
@settings(deadline=None, database=None, max_examples=400)
def test_chunking_preserves_word_boundaries(texts):
    chunked = ChunkIndexer().add(pa.array(texts))
    for text, start, end in zip(
        texts, chunked.offsets, chunked.offsets[1:], strict=False
    ):
        chunks = [chunked.new[chunk_id] for chunk_id in chunked.numbers[start:end]]
        words = [
            word
            for chunk in chunks
            for word in regex.findall(byte_bpe.SPLIT_PATTERN, chunk)
        ]
        assert words == regex.findall(byte_bpe.SPLIT_PATTERN, text)


@given(st.text("aaabetéh", min_size=1, max_size=60))
@settings(deadline=None, database=None)
def test_heap_merge_matches_tiktoken(word):
    assert byte_bpe.merge_by_heap(
        word.encode(), RANKS
    ) == TIKTOKEN_ENCODING.encode_ordinary(word)


@pytest.mark.parametrize("memory_bytes", [1 << 20, 300])
def test_encode_matches_tiktoken_and_round_trips(spark, memory_bytes):
    rng = random.Random(1)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(ALPHABET, k=40)) for _ in range(200)),
        prose(1, 20_000),
    ]
    texts += ["a" * length for length in (2, 3, 7, 253, 254, 255, 30_000)] + [
        " " * 999,
        "=-" * 127,
    ]
    encoded = byte_bpe.encode(
        with_conflicting_columns(documents(session, texts)),
        RANKS,
        memory_bytes=memory_bytes,
    )
    actual = sorted(
        encoded.withColumn("bytes", byte_bpe.decode("ids", RANKS)).collect()
    )
    for (_, ids, id_bytes, decoded), text in zip(actual, texts, strict=True):
        assert (
            ids
            == np.frombuffer(id_bytes, "<u4").tolist()
            == TIKTOKEN_ENCODING.encode_ordinary(text or "")
        )
        assert decoded == (text or "").encode()


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256}
    docs = documents(spark, ["aaa", "aaa", "b"], [7, 7, None])
    actual = byte_bpe.encode(docs, ranks).drop("id_bytes").orderBy("doc_id").collect()
    assert actual == [(None, [98]), (7, [256, 97]), (7, [256, 97])]
    assert byte_bpe.encode(docs.limit(0), ranks).collect() == []
    id_cols = [F.lit([0xC3, None, 999, -1, 256]), F.lit(None).cast("array<int>")]
    assert spark.range(1).select(
        *(byte_bpe.decode(col, ranks) for col in id_cols)
    ).first() == (b"\xc3aa", None)
    with pytest.raises(ValueError, match="every single byte"):
        byte_bpe.encode(docs, {b"a": 0})
