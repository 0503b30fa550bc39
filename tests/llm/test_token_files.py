import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from weirwatch.llm.token_files import (
    pack_bits,
    read_id_range,
    read_token_files,
    unpack_bits,
    write_token_files,
)
from weirwatch.llm.tokenization import tokenize, vocabulary_file


@given(
    st.integers(1, 32),
    st.lists(st.integers(0, 2**32 - 1), max_size=40),
    st.integers(0, 40),
)
@settings(deadline=None, database=None, max_examples=300)
def test_bit_packing_is_little_endian_and_round_trips(bits, values, offset):
    ids = [value % 2**bits for value in values]
    packed = pack_bits(np.array(ids, np.uint32), bits)
    assert packed == sum(id_ << i * bits for i, id_ in enumerate(ids)).to_bytes(
        -(-len(ids) * bits // 8), "little"
    )
    assert (
        unpack_bits(packed, bits, len(ids[offset:]), offset * bits).tolist()
        == ids[offset:]
    )


def test_pack_bits_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8]), 3)


def test_round_trip_preserves_doc_id_order_and_supports_random_access(
    spark, library_ids, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(50)), prose(1, 20_000), "last"]
    path = str(tmp_path / "my store")
    docs = with_conflicting_columns(
        documents(spark, texts, list(range(-5, 3 * len(texts) - 5, 3)))
    )
    write_token_files(
        docs, path, vocabulary_file("byte_bpe_50k.json"), block_text_bytes=1500
    )
    # Simulate an orphan file left by a task whose executor was lost.
    (tmp_path / "my store" / "ids" / "orphan.bin").write_bytes(b"\xff" * 99)
    token_stream = []
    for (_, start, ids), text in zip(
        sorted(read_token_files(spark, path).collect()), texts, strict=True
    ):
        expected = [*library_ids("byte_bpe_50k.json", text), 0]
        assert (start, np.frombuffer(ids, "<u4").tolist()) == (
            len(token_stream),
            expected,
        )
        token_stream += expected
    for start, count in [
        (0, 1),
        (333, 2000),
        (len(token_stream) - 3, 10),
        (len(token_stream), 5),
    ]:
        assert (
            read_id_range(spark, path, start, count).tolist()
            == token_stream[start : start + count]
        )
    with pytest.raises(FileExistsError):
        write_token_files(docs, path, vocabulary_file("byte_bpe_50k.json"))


def test_small_vocabulary_uses_few_bits_and_keeps_null_and_duplicate_doc_ids(
    spark, tmp_path
):
    tokenizer = Tokenizer(models.WordLevel(dict(zip("?abcd", range(5))), "?"))
    vocab_path = str(tmp_path / "five.json")
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(vocab_path)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = documents(session, ["a b", "a b", "d", "c " * 799], [1, 1, None, 2])
    write_token_files(docs, str(tmp_path / "store"), vocab_path)
    files = list((tmp_path / "store" / "ids").iterdir())
    assert len(files) > 1 and sum(
        file.stat().st_size for file in files
    ) <= 808 * 3 / 8 + len(files)
    assert read_id_range(spark, str(tmp_path / "store"), 1, 9).tolist() == [
        0,
        1,
        2,
        0,
        1,
        2,
        0,
        3,
        3,
    ]
    write_token_files(docs.limit(0), str(tmp_path / "empty"), vocab_path)
    assert read_token_files(spark, str(tmp_path / "empty")).collect() == []


def test_write_handles_overestimated_input_size(spark, tmp_path):
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1, "a")], 1), "doc_id int, text string"
    )
    docs = unknown_size_df.join(unknown_size_df.select("doc_id"), "doc_id")
    write_token_files(
        docs, str(tmp_path), vocabulary_file("byte_bpe_50k.json"), end_id=None
    )
    (stored_row,) = read_token_files(spark, str(tmp_path)).collect()
    assert (
        stored_row["ids"]
        == tokenize(docs, vocabulary_file("byte_bpe_50k.json")).first()["ids"]
        != b""
    )
