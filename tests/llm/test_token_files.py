import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, strategies
from tokenizers import Tokenizer

from conclave.errors import InvalidData
from conclave.llm import stream_vbyte, token_files
from conclave.llm.vocabulary import read_file
from tests.llm.samples import (
    by_id,
    documents,
    make_edge_case_texts,
    generate_words,
    with_null_and_duplicate_ids,
)

TEXTS = {
    (-7919 * seed) % 1000 - 500: " ".join(generate_words(seed, 150))
    for seed in range(40)
} | make_edge_case_texts(2**40)
TEXTS[777] = (
    "It's 1,024<|endoftext|> e\u0301 \u0301x ΣΑΣ\u2003don't\x1cstop, a. . b., c'd! é. e.\u0301 3. ,"
)


@given(
    strategies.lists(
        strategies.integers(0, 32).flatmap(
            lambda bits: strategies.integers(0, 2**bits - 1)
        )
    )
)
def test_stream_vbyte_uses_minimal_bytes_and_round_trips(values):
    control, data = stream_vbyte.encode(np.array(values, np.uint32))
    assert data.tobytes() == b"".join(
        v.to_bytes(max(1, (v.bit_length() + 7) // 8), "little") for v in values
    )
    assert stream_vbyte.decode(control, data, len(values)).tolist() == values


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_match_reference_tokenizer_in_doc_id_order(spark, tmp_path, name):
    token_files.write_tokens(
        documents(with_null_and_duplicate_ids(TEXTS)),
        str(tmp_path),
        name,
        end_id=1,
        block_bytes=8000,
    )
    results = by_id(token_files.read_tokens(spark, str(tmp_path)))
    tokenizer = Tokenizer.from_buffer(read_file(name))
    expected_stream = []
    for doc_id in sorted(TEXTS):
        ids = [*tokenizer.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids, 1]
        checksum = zlib.crc32(np.array(ids, "<u4"))
        assert list(results.pop(doc_id).values()) == [
            doc_id,
            len(expected_stream),
            len(ids),
            checksum,
            ids,
        ]
        expected_stream += ids
    assert not results

    rank_to_id = np.fromfile(tmp_path / "ranks.u32", "<u4")
    shards = sorted(tmp_path.glob("shards/*.svb"))
    token_counts = Counter(expected_stream)
    assert rank_to_id[: len(token_counts)].tolist() == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    decoded = [
        token_files.decode_shard(shard.read_bytes(), rank_to_id)[2] for shard in shards
    ]
    assert len(shards) > 3 and np.concatenate(decoded).tolist() == expected_stream
    assert sum(shard.stat().st_size for shard in shards) < 1.5 * len(expected_stream)

    with pytest.raises(InvalidData):
        token_files.decode_shard(shards[0].read_bytes()[:-1], rank_to_id)
    with pytest.raises(FileExistsError):
        token_files.write_tokens(documents(TEXTS), str(tmp_path), name, end_id=1)


@pytest.mark.parametrize("texts", [{}, {5: None}])
def test_empty_table_or_null_text(spark, tmp_path, texts):
    token_files.write_tokens(
        documents(texts), str(tmp_path), "word_bpe_49k.json", end_id=1
    )
    assert [
        row.ids for row in token_files.read_tokens(spark, str(tmp_path)).collect()
    ] == [[1]] * len(texts)


def test_converts_storage_uris_for_pyarrow_and_fails_fast_on_unsupported_schemes(
    tmp_path, monkeypatch
):
    # The bucket and storage account names are fictional.
    assert (
        token_files.to_arrow_uri("s3a://some-bucket/tokens")
        == "s3://some-bucket/tokens"
    )
    assert token_files.to_arrow_uri(
        "wasbs://box@nobody.blob.core.windows.net/a"
    ).startswith("abfss://box@nobody.")
    assert token_files.to_arrow_uri("hdfs://node:8020/a") == "hdfs://node:8020/a"
    monkeypatch.setattr(
        token_files.files, "qualified", lambda spark, path: f"unheard://{path}"
    )
    unreadable_df = documents({1: "text"}).selectExpr(
        "doc_id", "string(raise_error('read')) AS text"
    )
    with pytest.raises(ValueError, match="cannot reach"):
        token_files.write_tokens(
            unreadable_df, str(tmp_path), "word_bpe_49k.json", end_id=1
        )
