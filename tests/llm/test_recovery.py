"""Test that operators return the same rows when all executors are lost between any two steps."""

import pytest

from conclave.llm import clustering, jaccard, language_id
from conclave.runtime.workspace import create_small_dataframe
from tests.llm.samples import documents, generate_words
from tests.support import assert_same_rows, make_blobs, losing_executors


def make_near_duplicates():
    return documents(
        {
            doc_id: " ".join([*generate_words(doc_id % 4, 80), f"end{doc_id % 8}"])
            for doc_id in range(12)
        }
    )


def clusters():
    embeddings = create_small_dataframe(
        "vec_id long, embedding array<double>", enumerate(make_blobs(200)[0].tolist())
    )
    return clustering.cluster_embeddings(
        embeddings, clustering.Clustering(width=4, clusters=3, rounds=2)
    ).members


def languages():
    labeled_df = make_near_duplicates().selectExpr("text", "doc_id % 2 AS lang")
    return language_id.identify_languages(
        make_near_duplicates(), language_id.fit_language_models(labeled_df)
    )


def groups():
    return jaccard.near_duplicate_groups(make_near_duplicates())


@pytest.mark.parametrize("operator", [clusters, languages, groups])
def test_operator_recovers_from_executor_loss(operator):
    with losing_executors() as executor_losses:
        actual = operator().toArrow()
    assert len(executor_losses) > 3
    assert_same_rows(actual, operator().toArrow())
