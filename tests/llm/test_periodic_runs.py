import hashlib
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from conclave.llm import ntt, periodic_runs
from conclave.llm.periodic_runs import RunRule, EncodedTexts, find_runs, remove_repeats
from conclave.llm.queries import summarize_periodic_runs
from tests.llm.samples import (
    by_id,
    documents,
    make_edge_case_texts,
    generate_words,
    split_words,
)
from tests.support import physical_plan


def brute_force_runs(words, thresholds=RunRule()) -> list[tuple[int, int, int]]:
    codes = np.unique(words, return_inverse=True)[1]
    period_by_run = {}
    for period in range(1, len(codes) // thresholds.min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        meets_min_length = lengths >= max(
            thresholds.min_words, thresholds.min_repeats * period
        )
        for run in zip(
            starts[meets_min_length].tolist(), lengths[meets_min_length].tolist()
        ):
            period_by_run.setdefault(run, period)
    return sorted(
        ((*run, period) for run, period in period_by_run.items()),
        key=lambda run: run[::2],
    )


def expected_digests(words: list[str]) -> dict:
    runs = brute_force_runs([hash(word) for word in words])
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    max_exponent_run = max(
        runs, key=lambda run: Fraction(run[1], run[2]), default=(None,) * 3
    )
    return {
        "n_runs": len(runs),
        **dict(zip(("start", "length", "period"), max_exponent_run)),
        "exponent_milli": (
            1000 * max_exponent_run[1] // max_exponent_run[2] if runs else None
        ),
        "runs_sha256": hashlib.sha256(
            "".join("%d,%d,%d\n" % run for run in runs).encode()
        ).hexdigest(),
        "collapsed_sha256": hashlib.sha256(
            " ".join(
                word for i, word in enumerate(words) if i not in dropped_indices
            ).encode()
        ).hexdigest(),
    }


def assert_finds_all_runs(texts, thresholds):
    sequences = EncodedTexts(
        np.concatenate(texts).astype(np.int32), np.array(list(map(len, texts)))
    )
    starts, ends, periods = sequences.runs(thresholds)
    offsets_and_runs = zip(
        sequences.edges, (brute_force_runs(text, thresholds) for text in texts)
    )
    assert list(zip(starts, ends - starts, periods)) == [
        (offset + s, n, q) for offset, runs in offsets_and_runs for s, n, q in runs
    ]


@pytest.mark.parametrize("size", [1, 8, 64, 4096])
def test_ntt_squared_differences_are_exact_modulo_prime(size):
    rng = np.random.default_rng(size)
    half_prime = ntt.PRIME // 2
    blocks, windows = (
        rng.choice([-half_prime, half_prime, 7], (length, 3))
        for length in (size, 2 * size)
    )
    windows[size // 2 : size // 2 + size, 1] = blocks[:, 1]
    actual = ntt.squared_differences(blocks.astype(float), windows.astype(float))
    expected = [
        (np.square(windows[shift : shift + size] - blocks) % ntt.PRIME).sum(axis=0)
        for shift in range(size + 1)
    ]
    assert (
        np.array_equal(actual % ntt.PRIME, np.array(expected) % ntt.PRIME)
        and actual[size // 2, 1] == 0
    )


repetitive_sequences = strategies.recursive(
    strategies.lists(strategies.integers(0, 2), max_size=9),
    lambda parts: strategies.builds(
        lambda a, b, repeats: (a + b) * repeats, parts, parts, strategies.integers(1, 5)
    ),
    max_leaves=5,
)
rules = strategies.builds(
    RunRule, strategies.sampled_from([1, 7, 24, 33]), strategies.integers(2, 4)
)


@settings(deadline=None)
@given(strategies.lists(repetitive_sequences, min_size=1, max_size=3), rules)
def test_nested_and_overlapping_runs_match_brute_force(texts, thresholds):
    assert_finds_all_runs(texts, thresholds)


def test_detects_minimum_length_run_for_each_period_and_alignment():
    def make_padded_run(offset, period, length):
        return [*range(1000, 1000 + offset), *(i % period for i in range(length)), 5000]

    cases = [
        (offset, period)
        for period in (*range(1, 19), 31, 32, 33, 65)
        for offset in range(max(8, period))
    ]
    assert_finds_all_runs(
        [
            make_padded_run(offset, q, max(24, 3 * q) - trim)
            for offset, q in cases
            for trim in (0, 1)
        ],
        RunRule(),
    )


def test_adversarial_inputs(monkeypatch):
    # The halves of the Thue-Morse sequence collide under every polynomial hash modulo 2**64.
    thue_morse = np.bitwise_count(np.arange(2048)) % 2
    sparse = np.random.default_rng(0).random(9000) < 0.001
    assert_finds_all_runs(
        [
            np.concatenate(
                [thue_morse, thue_morse, thue_morse, 1 - thue_morse, thue_morse]
            ),
            sparse,
            np.zeros(9000),
        ],
        RunRule(),
    )
    monkeypatch.setattr(ntt, "LONGEST", 32)
    assert_finds_all_runs(
        [np.tile(np.arange(301), 3), np.arange(500) % 2 * ntt.PRIME], RunRule()
    )


def test_run_summaries_match_reference_digests():
    repeated_phrase = (
        "la la la la la la la la la la la la la la la la la la la la la la la la ho"
    )
    long_passage = generate_words(1, 2500)
    texts = {
        1: f"start\t{repeated_phrase}\n{repeated_phrase}  {repeated_phrase} end",
        2: " ".join(long_passage * 3),
        3: "a b " * 12 + "c " + "d e " * 12,
    }
    texts |= {4: "a A " * 11 + "a", 5: "a b " * 24} | make_edge_case_texts()
    results = by_id(summarize_periodic_runs(documents(texts)))
    assert results == {
        doc_id: {"doc_id": doc_id, **expected_digests(split_words(text))}
        for doc_id, text in texts.items()
    }
    assert (
        results[1]["n_runs"],
        results[2]["period"],
        results[3]["start"],
        results[4]["start"],
    ) == (4, 2500, 0, None)


def test_find_runs_preserves_null_and_duplicate_ids_without_shuffle():
    runs_df = periodic_runs.find_runs(
        documents([(1, "no " * 30), (1, "no " * 30), (None, "yes\n" * 24 + "sir")])
    )
    assert [(row.doc_id, row.collapsed) for row in runs_df.collect()] == [
        (1, "no"),
        (1, "no"),
        (None, "yes sir"),
    ]
    assert (
        "Exchange" not in physical_plan(runs_df)
        and periodic_runs.find_runs(documents([])).count() == 0
    )


def test_remove_repeats_preserves_whitespace_and_non_repetitive_texts():
    # The repetitive texts are synthetic.
    repetitive_texts = {
        1: "  Title\n\n\tgo ön" + " go\tön" * 20 + "\r\nend \n",
        2: "ha " * 30,
        3: ("a " * 25 + "b\n") * 4,
    }
    docs = documents(make_edge_case_texts() | repetitive_texts)
    cleaned_df = remove_repeats(docs)
    runs = by_id(find_runs(docs))
    cleaned_texts = {doc_id: row["text"] for doc_id, row in by_id(cleaned_df).items()}
    assert cleaned_texts == make_edge_case_texts() | {
        1: "  Title\n\n\tgo ön\r\nend \n",
        2: "ha ",
        3: "a b\n",
    }
    assert all(
        " ".join(split_words(text)) == runs[doc_id]["collapsed"]
        for doc_id, text in cleaned_texts.items()
    )
    assert cleaned_df.columns == docs.columns
