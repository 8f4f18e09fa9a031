import pytest

import corpus_pipeline
from conclave.llm import pieces
from conclave.llm.queries import PIECE_MODEL
from conclave.runtime.workspace import create_small_dataframe
from tests.llm.samples import (
    by_id,
    documents,
    make_edge_case_texts,
    generate_words,
    with_null_and_duplicate_ids,
)

BENCHMARK_ITEM = " ".join(generate_words(50, 30))


def run(spark, data_dir, rows):
    docs = documents(rows).selectExpr(
        "*", "NULL::string AS lang", "'web' AS source", "bigint(len(text)) AS n_chars"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_small_dataframe(
        "item_id long, text string", [(0, BENCHMARK_ITEM)]
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(data_dir))


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_texts = {
        doc_id: " ".join(generate_words(doc_id, 200)) for doc_id in range(10)
    } | {9006: make_edge_case_texts()[9006]}
    dirty_texts = {
        # Deduplication would pick this copy as its group's representative, but it is filtered out first, so the clean one is kept.
        -1: clean_texts[0]
        .replace("k", "K")
        .replace("a", "A")
        .encode()
        .upper()
        .decode(),
        20: clean_texts[1],
        21: clean_texts[2] + " and a little more",
        22: " ".join(
            [*generate_words(22, 100), BENCHMARK_ITEM, *generate_words(23, 100)]
        ),
        # Fake password for testing.
        23: " ".join(generate_words(24, 100)) + " password: hunter2hunter2",
    }
    encoded_df = run(
        spark,
        tmp_path,
        with_null_and_duplicate_ids(clean_texts | dirty_texts | make_edge_case_texts()),
    )
    decoded_texts = {
        doc_id: row["text"]
        for doc_id, row in by_id(pieces.decode(encoded_df, PIECE_MODEL)).items()
    }
    assert decoded_texts == clean_texts | {
        23: dirty_texts[23].replace("hunter2hunter2", "[SECRET]")
    }


def test_empty_table(spark, tmp_path):
    assert run(spark, tmp_path, []).count() == 0


def test_rerun_skips_completed_stages_and_rejects_changed_input(
    spark, tmp_path, monkeypatch
):
    calls = []

    def filter_documents(spark, docs, sf_dir):
        calls.append("first")
        return docs.filter("doc_id > 1")

    def fail_on_first_attempt(spark, docs, sf_dir):
        calls.append("second")
        return docs.filter(
            f"assert_true({len(calls) > 2} OR text = '', 'a crash, made up for the test') IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", filter_documents), ("second", fail_on_first_attempt)],
    )
    for name in "documents", "benchmark":
        documents({1: "a", 2: "b"}).write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(Exception, match="a crash"):
        corpus_pipeline.run_pipeline(spark, str(tmp_path), f"{tmp_path}/out")
    for _ in range(2):
        assert list(
            by_id(corpus_pipeline.run_pipeline(spark, str(tmp_path), f"{tmp_path}/out"))
        ) == [2]
    assert calls == ["first", "second", "second"]
    documents({3: "c"}).write.mode("append").parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(ValueError, match="other documents"):
        corpus_pipeline.run_pipeline(spark, str(tmp_path), f"{tmp_path}/out")


@pytest.mark.parametrize(
    "n_chars, expected",
    [("len(text)", 17), ("7L", 7), ("'many'", "many"), ("array(1)", [1])],
)
def test_redaction_updates_n_chars_only_if_it_matched_text_length(
    spark, n_chars, expected
):
    # Fake password for testing.
    docs = documents({1: "password=hunter2hunter2"}).selectExpr(
        "*", f"{n_chars} AS n_chars"
    )
    assert corpus_pipeline.redact_secrets(spark, docs, "").first().n_chars == expected
