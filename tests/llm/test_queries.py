import hashlib
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from conclave.llm import queries, queries_sql
from conclave.llm.vocabulary import read_file
from tests.llm.samples import by_id, documents, make_edge_case_texts
from tests.llm.test_clustering import run_lloyd_kmeans
from tests.support import assert_same_rows, uses_query, run_sql

REFERENCE_SQL = {
    queries.quality_verdicts: queries_sql.TEXT_MEASUREMENTS,
    queries.language_model_scores: queries_sql.UNIGRAM_SCORES_SQL,
    queries.url_verdicts: queries_sql.LISTED_PAGES_SQL,
    queries.similar_documents: queries_sql.SHINGLE_COMPONENTS_SQL,
    queries.secret_spans: queries_sql.SECRET_COUNTS_SQL,
}


def read_texts(data_dir, table_name="documents"):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return [
        text or "" for text in table.sort_by(table.column_names[0])["text"].to_pylist()
    ]


@pytest.mark.parametrize(
    "sql",
    [
        pytest.param(sql, marks=uses_query(query), id=query.__name__)
        for query, sql in REFERENCE_SQL.items()
    ],
)
def test_query_matches_sql(table, folder, sql):
    expected = run_sql(sql, folder)
    assert_same_rows(table.select(expected.column_names), expected)


@uses_query(queries.quality_verdicts)
def test_quality_verdicts_match_labels(table, folder):
    labeled_df = table.join(
        pq.read_table(f"{folder}/labels.parquet"), "doc_id"
    ).to_pandas()
    assert not (labeled_df.kept & labeled_df.base_failed).any()
    assert (
        labeled_df.kept[(labeled_df.quality == 1) & ~labeled_df.base_failed].mean()
        > 0.99
    )
    assert labeled_df.kept[labeled_df.quality == 0].mean() < 0.05


@uses_query(queries.token_file_index)
def test_token_file_index_matches_reference_tokenizer(table, folder):
    tokenizer = Tokenizer.from_buffer(read_file(queries.WORD_TOKENIZER))
    index = table.sort_by("doc_id").to_pydict()
    expected_ids = [
        np.array([*tokenizer.encode(text).ids, queries.END_ID], "<u4")
        for text in read_texts(folder)
    ]
    assert index["ids_crc32"] == list(map(zlib.crc32, expected_ids))
    assert (
        np.add(index["start"], index["n_tokens"]).tolist()
        == np.cumsum(list(map(len, expected_ids))).tolist()
    )


@uses_query(queries.piece_ids)
def test_piece_ids_match_sentencepiece(table, folder):
    reference = SentencePieceProcessor(model_proto=read_file(queries.PIECE_MODEL))
    assert table.sort_by("doc_id")["ids"].to_pylist() == reference.encode(
        read_texts(folder)
    )
    assert all(table["round_trip"].to_pylist())


@uses_query(queries.contaminated_documents)
def test_contamination_flags_copied_items_and_requires_ngram_overlap(table, folder):
    def tokenize(text):
        return re.findall(r"\w+", text.lower())

    def extract_ngrams(words):
        return set(zip(*(words[offset:] for offset in range(6))))

    benchmark_items = list(map(tokenize, read_texts(folder, "benchmark")))
    benchmark_ngrams = set().union(*map(extract_ngrams, benchmark_items))
    for words, flagged in zip(
        map(tokenize, read_texts(folder)),
        table.sort_by("doc_id")["contaminated"].to_pylist(),
    ):
        text = " ".join(words)
        assert (
            any(" ".join(item) in text for item in benchmark_items)
            <= flagged
            <= bool(extract_ngrams(words) & benchmark_ngrams)
        )


def test_secret_digests_match_regex_reference(spark, tmp_path):
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", assignment_pattern, 8),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    # Random combinations of these fragments produce fake credentials and near misses.
    fragments = [
        "PassWord",
        "api_key",
        "toKen",
        "=",
        " : ",
        '"',
        "AKIA",
        "Q7" * 5,
        "0af" * 6,
        "1234",
        " ",
        "é😀",
        "\n",
    ]
    rng = np.random.default_rng(0)
    texts = {
        doc_id: "".join(rng.choice(fragments, 60)) for doc_id in range(400)
    } | make_edge_case_texts()
    documents(texts).write.parquet(f"{tmp_path}/documents.parquet")
    results = by_id(queries.secret_spans(spark, str(tmp_path)))
    for doc_id, text in texts.items():
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, pattern, min_length) in enumerate(patterns)
            for match in re.finditer(pattern, text or "")
            if len(match[1]) >= min_length
        )
        expected_spans = [span[2] for span in spans]
        assert (
            results[doc_id]["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(results[doc_id]["spans"].split(","))
    assert all(
        sum(row[f"n_{kind}"] for row in results.values()) > 50 for kind, *_ in patterns
    )


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # Fake credentials for testing.
    documents({1: f"😀 API_KEY = '{'ab12' * 8}' password=1234567"}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = queries.secret_spans(spark, str(tmp_path)).first()
    expected = "assign:2:45,hex:13:45"
    assert (actual.n_assign, actual.n_access, actual.n_hex, actual.spans) == (
        1,
        0,
        1,
        expected,
    )
    assert actual.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()


@uses_query(queries.embedding_clusters)
def test_clusters_match_brute_force_kmeans(table, folder):
    embeddings = (
        pq.read_table(f"{folder}/embeddings.parquet", columns=["vec_id", "embedding"])
        .sort_by("vec_id")
        .to_pydict()
    )
    vectors = {
        vec_id: np.array(vector or [], float)
        for vec_id, vector in zip(*embeddings.values())
    }
    valid_vectors = {
        vec_id: vector
        for vec_id, vector in vectors.items()
        if len(vector) == np.isfinite(vector).sum() == 64
    }
    assignments, distances, centroids = run_lloyd_kmeans(
        valid_vectors,
        np.floor(64 * np.array(list(valid_vectors.values()))).astype(np.int64),
    )
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    assert table.sort_by("vec_id").drop_columns("candidates").to_pydict() == {
        "vec_id": list(valid_vectors),
        "cluster": assignments.tolist(),
        "distance": distances.tolist(),
        "cluster_inertia": np.bincount(assignments, distances)[assignments].tolist(),
        "inertia": [distances.sum()] * len(valid_vectors),
        "centroid_sha256": [digests[cluster_id] for cluster_id in assignments],
    }


@uses_query(queries.document_languages)
def test_identifies_language_of_held_out_documents(table, folder):
    predictions_df = table.join(
        pq.read_table(f"{folder}/documents.parquet"), "doc_id"
    ).to_pandas()
    assert predictions_df.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions_df.doc_id
    ]
    has_letter = predictions_df.text.fillna("").map(
        lambda text: any(map(str.isalpha, text))
    )
    assert (
        (predictions_df.lang_pred != "und") == has_letter
    ).all() and predictions_df.score.between(0, 1).all()
    eval_df = predictions_df[
        predictions_df.held_out & has_letter & predictions_df.lang.notna()
    ]
    assert (eval_df.lang_pred == eval_df.lang).mean() > 0.95
