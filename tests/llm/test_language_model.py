import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from conclave.llm import blocks, language_model
from conclave.llm.language_model import (
    COUNT_BITS,
    LanguageModel,
    fit_mixture_weights,
    score_documents,
    train_model,
)
from tests.llm.samples import (
    ascii_lower,
    by_id,
    documents,
    make_edge_case_texts,
    generate_words,
    with_null_and_duplicate_ids,
    split_words,
)


def generate_sentences(seed):
    """Interleave recurring phrases with random words so that n-gram context is predictive."""
    rng = np.random.default_rng(seed)
    return " ".join(
        " ".join(
            generate_words(rng.integers(25), 4) + generate_words(rng.integers(10**6), 1)
        )
        for _ in range(30)
    )


TEXTS = {
    doc_id: generate_sentences(doc_id).capitalize() for doc_id in range(120)
} | make_edge_case_texts(9004)
TEXTS[500] = " ".join(sorted(split_words(TEXTS[0]), key=lambda word: word[::-1]))
TRAINING = [d for d in TEXTS if d % 5]
DELETED = [d for d in TEXTS if d % 5 == 1]


def trigrams(doc_id):
    tokens = ["<s> ", "<s> ", *split_words(ascii_lower(TEXTS[doc_id])), "</s> "]
    return zip(tokens, tokens[1:], tokens[2:])


def model(doc_ids, uniform_prob):
    """Return a function that maps a trigram to its weight bucket and per-order probability estimates."""
    ngram_counts = Counter(
        ngram[skip:]
        for doc_id in doc_ids
        for ngram in trigrams(doc_id)
        for skip in range(3)
    )
    context_counts = Counter(
        ngram[skip:-1]
        for doc_id in doc_ids
        for ngram in trigrams(doc_id)
        for skip in range(3)
    )

    def estimate(ngram):
        suffixes = [
            ngram[skip:] for skip in (2, 1, 0) if context_counts[ngram[skip:-1]]
        ]
        bucket = (
            len(suffixes) * COUNT_BITS
            + context_counts[suffixes[-1][:-1]].bit_length()
            - 1
        )
        return bucket, [
            uniform_prob,
            *(
                ngram_counts[suffix] / context_counts[suffix[:-1]]
                for suffix in suffixes
            ),
            *[0] * (3 - len(suffixes)),
        ]

    return estimate


@pytest.fixture(
    scope="module", params=[1024, 3], ids=["one section", "several sections"]
)
def scored(request):
    is_training = col("doc_id") % 5 != 0
    is_validation = col("doc_id") % 5 == 1
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(blocks, "SECTION_BLOCKS", request.param)
        return score_documents(
            documents(with_null_and_duplicate_ids(TEXTS)),
            is_training,
            deleted=is_validation,
            block_bytes=20_000,
        )


def test_scores_match_reference_model(scored):
    unigrams = Counter(ngram[-1] for doc_id in TRAINING for ngram in trigrams(doc_id))
    assert (scored.train_tokens, scored.vocabulary_size) == (
        unigrams.total(),
        len(unigrams),
    )
    estimate = model(TRAINING, 1 / (len(unigrams) + 1))
    actual = by_id(scored.documents)
    assert actual.keys() == TEXTS.keys()
    for doc_id, row in actual.items():
        counts = [unigrams[ngram[-1]] for ngram in trigrams(doc_id)]
        interpolated_probs = [
            scored.weights[bucket] @ estimates
            for bucket, estimates in map(estimate, trigrams(doc_id))
        ]
        base_score = sum(
            math.log10((count + 1) / (unigrams.total() + len(unigrams) + 1))
            for count in counts
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(counts),
            np.count_nonzero(counts),
        )
        assert row["held_out"] == (doc_id not in TRAINING)
        assert (row["base_score"], row["score"]) == pytest.approx(
            (base_score, np.log10(interpolated_probs).sum())
        )


def test_deleted_interpolation_weights_maximize_likelihood(scored):
    estimate = model(set(TRAINING) - set(DELETED), 1 / (scored.vocabulary_size + 1))
    estimates_by_bucket = defaultdict(list)
    for doc_id in DELETED:
        for bucket, estimates in map(estimate, trigrams(doc_id)):
            estimates_by_bucket[bucket].append(estimates[: bucket // COUNT_BITS + 1])
    for bucket, rows in estimates_by_bucket.items():
        exact_weights = fit_mixture_weights(np.transpose(rows), np.ones(len(rows)))
        learned_weights = scored.weights[bucket, : len(exact_weights)]
        assert learned_weights.sum() == pytest.approx(1)
        assert np.log(rows @ learned_weights).mean() == pytest.approx(
            np.log(rows @ exact_weights).mean(), abs=0.02
        )
    assert (
        scored.weight_table().filter("context_words = 2").count()
        == scored.train_tokens.bit_length()
    )


def test_word_order_affects_held_out_scores(scored):
    fluent, shuffled = (by_id(scored.documents)[doc_id] for doc_id in (0, 500))
    assert fluent["base_score"] == pytest.approx(shuffled["base_score"])
    assert (
        fluent["score"] > fluent["base_score"]
        and 3 * fluent["perplexity"] < shuffled["perplexity"]
    )


def test_saved_model_reproduces_scores_without_training_corpus(
    spark, tmp_path, monkeypatch, request, scored
):
    # With one section the model has fewer shards than the scored texts, and with several it has more.
    section_blocks = request.node.callspec.params["scored"]
    shard_keys = [2000, 10**6] if section_blocks < 10 else [10**6, 2000]
    monkeypatch.setattr(blocks, "SECTION_BLOCKS", section_blocks)
    monkeypatch.setattr(language_model, "SHARD_KEYS", shard_keys[0])
    docs_df = documents(with_null_and_duplicate_ids(TEXTS))
    train_model(
        docs_df.filter("doc_id % 5 != 0"),
        str(tmp_path),
        deleted=col("doc_id") % 5 == 1,
        block_bytes=20_000,
    )

    monkeypatch.setattr(language_model, "SHARD_KEYS", shard_keys[1])
    saved_model = LanguageModel.load(spark, str(tmp_path))
    assert saved_model.weights.tolist() == scored.weights.tolist()
    assert by_id(saved_model.score(docs_df, block_bytes=20_000)) == by_id(
        scored.documents.drop("held_out")
    )
    with pytest.raises(FileExistsError):
        train_model(docs_df, str(tmp_path))


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LanguageModel.load(spark, str(tmp_path))
    saved_model = train_model(documents({}), str(tmp_path), order=1)
    scores = (
        saved_model.score(documents({1: "never seen", 2: None}))
        .select("n_tokens", "n_known", "score")
        .collect()
    )
    assert (
        sorted(scores) == [(1, 0, 0), (3, 0, 0)]
        and saved_model.score(documents({})).isEmpty()
    )


def test_expectation_maximization_recovers_mixture_weights():
    components = np.array([[0.7, 0.2, 0.1], [0.1, 0.1, 0.8]])
    assert fit_mixture_weights(
        components, 1e6 * np.array([0.25, 0.75]) @ components
    ) == pytest.approx([0.25, 0.75], abs=2e-3)


@pytest.mark.parametrize("texts", [{}, {1: "nothing to learn from", 2: None}])
def test_scoring_without_training_rows(texts):
    scores = score_documents(
        documents(texts), lit(None).cast("boolean"), order=1
    ).documents.collect()
    assert [
        (row.held_out, row.n_known, row.base_score, row.score) for row in scores
    ] == [(True, 0, 0, 0)] * len(texts)
