import re
import struct

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from conclave.llm import blocks, pieces
from conclave.llm.piece_model import load_model
from conclave.llm.queries import PIECE_MODEL
from conclave.llm.vocabulary import read_file
from conclave.runtime.workspace import create_small_dataframe
from tests.llm.samples import (
    SYLLABLES,
    by_id,
    documents,
    make_edge_case_texts,
    generate_words,
    with_null_and_duplicate_ids,
)
from tests.support import physical_plan


def generate_character_runs(seed: int) -> str:
    """Generate random text from a small alphabet to exercise ties between equal-rank BPE merges."""
    rng = np.random.default_rng(seed)
    return "".join(
        rng.choice(
            list(rng.choice(["ab ", "=- ", "ethn", " \r\n;)", "l.o", "*/ é"])), 300
        )
    )


TEXTS = {seed: " ".join(generate_words(seed, 100)) for seed in range(20)} | {
    seed: generate_character_runs(seed) for seed in range(20, 80)
}
TEXTS |= {
    80: "".join(" " * n_spaces + "the" for n_spaces in range(50)),
    81: "<s>Unbelievably</s>, 1234.5",
} | make_edge_case_texts()


def unigram_model(scores: dict[str, float], kind: int = 1) -> bytes:
    """Serialize a synthetic SentencePiece model with `<unk>`, byte fallback pieces and the given pieces."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, kind):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([3 << 3, kind]),
        )

    reserved_pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    byte_fallback = encode_field(2, b"\x98\x02\x01")
    return b"".join(
        [
            *reserved_pieces,
            *(encode_piece(text, score, kind) for text, score in scores.items()),
            byte_fallback,
        ]
    )


def test_bpe_ids_match_sentencepiece_and_round_trip(monkeypatch):
    monkeypatch.setattr(blocks, "SECTION_BLOCKS", 4)
    texts = TEXTS | {82: "a mark ▁ stays a▁mark"}
    encoded_df = pieces.encode(
        documents(with_null_and_duplicate_ids(texts)), PIECE_MODEL, block_bytes=10_000
    )
    results = by_id(pieces.decode(encoded_df, PIECE_MODEL))
    reference = load_model(read_file(PIECE_MODEL)).processor
    assert {doc_id: row["text"] for doc_id, row in results.items()} == {
        doc_id: text or "" for doc_id, text in texts.items()
    }
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["ids"])
        for row in results.values()
    )
    for doc_id, text in TEXTS.items():
        assert results[doc_id]["ids"] == reference.encode(text or ""), doc_id


def test_unigram_ids_match_sentencepiece(tmp_path):
    vocab = [
        *"▁kalominesurtvpd",
        *SYLLABLES,
        *generate_words(0, 300),
        *("▁" + word[:3] for word in generate_words(1, 200)),
    ]
    scores = dict(zip(vocab, np.random.default_rng(0).uniform(-12, -2, len(vocab))))
    (tmp_path / "unigram.model").write_bytes(model_bytes := unigram_model(scores))
    texts = {
        doc_id: f"  {' '.join(generate_words(doc_id, 200))}   漢 "
        for doc_id in range(10)
    } | {10: None, 11: " "}
    reference = SentencePieceProcessor(model_proto=model_bytes)
    results = by_id(pieces.encode(documents(texts), str(tmp_path / "unigram.model")))
    assert {doc_id: row["ids"] for doc_id, row in results.items()} == {
        doc_id: reference.encode(text or "") for doc_id, text in texts.items()
    }


def test_segmentation_adds_no_python_udf_or_shuffle():
    words_df = create_small_dataframe(
        "word string", [("there",), ("other",)]
    ).repartition(2, "word")
    plan = physical_plan(
        pieces.segment(words_df, ["word"], load_model(read_file(PIECE_MODEL)))
    )
    assert len(re.findall("Exchange hash", plan)) == 1 and not re.search(
        "Python|InArrow", plan
    )


def test_decode_edge_case_ids():
    ids_df = create_small_dataframe(
        "ids array<int>", [(None,), ([],), ([1, 272, 2],), ([3 + 0xC3],)]
    ).coalesce(1)
    assert [row.text for row in pieces.decode(ids_df, PIECE_MODEL).collect()] == [
        None,
        "",
        "the",
        "\ufffd",
    ]
    with pytest.raises(Exception, match="between 0 and 31999"):
        pieces.decode(
            create_small_dataframe("ids array<int>", [([32000],)]), PIECE_MODEL
        ).collect()


def test_rejects_user_defined_symbols():
    with pytest.raises(ValueError, match="user-defined"):
        load_model(unigram_model({"a": -1.0}, kind=4)).check_supported()


@pytest.mark.parametrize("texts", [{}, {5: None}])
def test_empty_table_or_null_text(texts):
    assert [
        row.ids for row in pieces.encode(documents(texts), PIECE_MODEL).collect()
    ] == [[]] * len(texts)
