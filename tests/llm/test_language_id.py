import math
import re

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from conclave.llm import language_id, suffix_automaton
from conclave.llm.language_id import SEGMENT_BYTES
from conclave.runtime.workspace import create_small_dataframe
from tests.llm.samples import (
    by_id,
    documents,
    make_edge_case_texts,
    with_conflicting_columns,
)
from tests.support import physical_plan

# Synthetic languages. The first two use the same alphabet.
SYLLABLES = {
    "ka": "ka lo mi ne su ra",
    "ak": "ak ol im en us ar",
    "cy": "до жи му ле ря",
    "ha": "漢 字 語 文",
}


def generate_text(lang: str, seed: int, length: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(
        "".join(rng.choice(SYLLABLES[lang].split(), size))
        for size in rng.integers(1, 4, length)
    )


def labelled(rows):
    return with_conflicting_columns(
        create_small_dataframe("lang string, text string", rows).coalesce(3)
    )


def brute_force_phrase_count(reference: bytes, text: bytes) -> int:
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        count, start = count + 1, end
    return count


def segments_of(text: str) -> list[bytes]:
    normalized = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
    return [
        normalized[offset : offset + SEGMENT_BYTES]
        for offset in range(0, len(normalized), SEGMENT_BYTES)
    ]


symbols = strategies.lists(strategies.sampled_from(b"\x01 ab\xff"), max_size=60).map(
    bytes
)


@settings(deadline=None)
@given(symbols, strategies.lists(symbols, min_size=1, max_size=4))
def test_suffix_automaton_phrase_counts_match_brute_force(reference, texts):
    padded_batch = np.array([list(text.ljust(64, b"\0")) for text in texts], np.uint8).T
    counts = suffix_automaton.count_phrases(
        suffix_automaton.build_transition_table(reference), padded_batch
    )
    assert counts.tolist() == [
        brute_force_phrase_count(reference, text) for text in texts
    ]
    assert len(suffix_automaton.build_transitions(reference)) <= max(
        2, 2 * len(reference)
    )


def test_scores_match_brute_force_cross_parsing():
    references = {
        lang: generate_text(lang, 0, 10 + 3 * i) for i, lang in enumerate(SYLLABLES)
    }
    texts = {
        seed: f"{generate_text('ka', seed, 9 * seed)}, 1. {generate_text('ak', seed, 40).upper()}"
        for seed in range(12)
    }
    models_df = language_id.fit_language_models(labelled(references.items()))
    predictions = by_id(language_id.identify_languages(documents(texts), models_df))
    for doc_id, text in texts.items():
        segments, costs = segments_of(text), []
        for lang, (reference,) in zip(
            references, map(segments_of, references.values())
        ):
            costs.append(
                (
                    sum(
                        brute_force_phrase_count(reference, segment)
                        for segment in segments
                    )
                    * math.log2(len(reference)),
                    lang,
                )
            )
        (bits, lang), (runner_up_bits, _) = sorted(costs)[:2]
        assert predictions[doc_id]["lang_pred"] == lang and predictions[doc_id][
            "score"
        ] == pytest.approx(1 - bits / runner_up_bits)
        assert predictions[doc_id]["bits_per_byte"] == pytest.approx(
            bits / sum(map(len, segments))
        )


@pytest.fixture(scope="module")
def uneven_rows():
    rows = [
        (lang, generate_text(lang, seed, 200))
        for lang in SYLLABLES
        for seed in range(60 if lang == "ka" else 2)
    ]
    return [
        *rows,
        *[("ak", "ka lo mi ne su ra")] * 500,
        (None, "only here"),
        ("xx", None),
        ("xx", "12 ?"),
    ]


@pytest.fixture(scope="module")
def languages(uneven_rows):
    return language_id.fit_language_models(
        labelled(uneven_rows), sample_bytes=32 * SEGMENT_BYTES
    )


def test_sample_is_bounded_and_ignores_row_order_and_duplicates(uneven_rows, languages):
    refitted_df = language_id.fit_language_models(
        labelled(set(uneven_rows)).repartition(7), sample_bytes=32 * SEGMENT_BYTES
    )
    assert by_id(refitted_df, "lang") == by_id(languages, "lang") and set(
        by_id(languages, "lang")
    ) == set(SYLLABLES)
    assert max(row.reference_bytes for row in languages.collect()) < 32 * (
        SEGMENT_BYTES + 1
    )


def test_classifies_held_out_texts_regardless_of_model_sharding(languages):
    expected = dict(enumerate(list(SYLLABLES) * 20))
    texts = {
        doc_id: generate_text(lang, 100 + doc_id, 6 + doc_id)
        for doc_id, lang in expected.items()
    }
    expected[500], texts[500] = (
        "cy",
        f"{generate_text('ka', 1, 2000)} {generate_text('cy', 1, 9000)}",
    )
    predictions_df = language_id.identify_languages(documents(texts), languages)
    assert {
        doc_id: row["lang_pred"] for doc_id, row in by_id(predictions_df).items()
    } == expected
    assert by_id(
        language_id.identify_languages(documents(texts), languages, shelf_bytes=1)
    ) == by_id(predictions_df)
    assert (
        "Exchange" not in physical_plan(predictions_df)
        and physical_plan(predictions_df).count("ArrowEvalPython") == 1
    )


def test_handles_edge_case_rows(languages):
    texts = make_edge_case_texts() | {1: "12 + 3 = 15 € …"}
    for doc_id, row in by_id(
        language_id.identify_languages(documents(texts), languages)
    ).items():
        has_letter = any(map(str.isalpha, texts[doc_id] or ""))
        assert (
            (row["lang_pred"] in SYLLABLES and 0 <= row["score"] < 1)
            if has_letter
            else row["lang_pred"] == "und"
        )
    predictions_df = language_id.identify_languages(
        documents([(1, "жи му"), (1, "жи му"), (None, "жи му")]), languages
    )
    assert [row[:2] for row in predictions_df.collect()] == [
        (1, "cy"),
        (1, "cy"),
        (None, "cy"),
    ]
    assert language_id.identify_languages(documents([]), languages).count() == 0


@pytest.mark.parametrize(
    "langs, verdict", [("", ("und", 0)), ("b", ("b", 1)), ("cab", ("a", 0))]
)
def test_prediction_with_zero_one_or_tied_languages(langs, verdict):
    models_df = language_id.fit_language_models(
        labelled([(lang, "same words") for lang in langs])
    )
    assert (
        language_id.identify_languages(documents({1: "some word"}), models_df).first()[
            1:3
        ]
        == verdict
    )
