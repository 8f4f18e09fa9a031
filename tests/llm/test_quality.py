import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from conclave.errors import InvalidData
from conclave.llm import quality
from tests.llm.samples import (
    by_id,
    documents,
    make_edge_case_texts,
    generate_words,
    split_words,
)
from tests.support import physical_plan

CLEAN_WORDS = generate_words(1, 200)
LOW_QUALITY_TEXTS = {
    "too_few_words": " ".join(CLEAN_WORDS[:19]),
    "repeated_passages": " ".join(CLEAN_WORDS[:100] + CLEAN_WORDS[:30]),
    "many_symbols": " ".join(
        word + "#" * (i % 5 == 0) for i, word in enumerate(CLEAN_WORDS)
    ),
    "repeated_lines": "\nmenu\nhome\n".join(CLEAN_WORDS[:40]),
    "short_words": " ".join(word[-2] for word in CLEAN_WORDS),
    "long_words": " ".join(word * 6 for word in CLEAN_WORDS),
    "mostly_capitals": " ".join(CLEAN_WORDS).upper(),
    "few_letters": " ".join(str(10_000 + i) for i in range(60)),
    "mostly_bullets": "\n".join(
        f"• {a} {b} {c}"
        for a, b, c in zip(CLEAN_WORDS[:30], CLEAN_WORDS[30:], CLEAN_WORDS[60:])
    ),
    "trailing_ellipses": "\n".join(
        f"{a} {b} {c}..."
        for a, b, c in zip(CLEAN_WORDS[:30], CLEAN_WORDS[30:], CLEAN_WORDS[60:])
    ),
    "broken_encoding": " ".join(CLEAN_WORDS).replace("ñ", "\ufffd"),
}
TEXTS = (
    dict(enumerate(LOW_QUALITY_TEXTS.values()))
    | {
        100: " ".join(CLEAN_WORDS),
        101: " ".join(CLEAN_WORDS[:20]),
        102: "a " * 9,
        103: "a b " * 5,
        104: "a\n \n \na\na\r\n\n",
    }
    | {
        105: " ".join(
            CLEAN_WORDS[:8]
            + CLEAN_WORDS[50:90]
            + CLEAN_WORDS[:9]
            + CLEAN_WORDS[100:150]
            + CLEAN_WORDS[1:9]
        ),
        106: "#&| <>%$* " * 30,
    }
    | make_edge_case_texts()
)


def measured(text):
    words = split_words(text)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    repeated_indices = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_indices),
    }


@pytest.fixture(scope="module")
def ledger(tmp_path_factory):
    return quality.write_ledger(
        documents(TEXTS), str(tmp_path_factory.mktemp("quality") / "ledger")
    )


def test_metrics_match_python_reference(ledger):
    for doc_id, row in by_id(ledger).items():
        assert measured(TEXTS[doc_id]).items() <= row.items(), doc_id


def test_each_rule_flags_only_its_own_violation(ledger):
    results = by_id(quality.apply_policy(ledger))
    assert [
        results[doc_id]["reasons"] for doc_id in range(len(LOW_QUALITY_TEXTS))
    ] == list(LOW_QUALITY_TEXTS)
    assert {doc_id for doc_id, row in results.items() if row["kept"]} == {
        100,
        101,
        105,
        max(TEXTS),
    }


def test_ablations_match_policy_with_one_rule_toggled(ledger):
    rows = list(by_id(ledger).values())
    mask = quality.STANDARD_POLICY.mask
    for name, ablation in by_id(quality.compute_rule_ablations(ledger), "rule").items():
        bit = 1 << quality.RULES[name].bit
        changed_rows = [
            row
            for row in rows
            if bool(row["failure_bits"] & mask)
            != bool(row["failure_bits"] & (mask ^ bit))
        ]
        assert ablation["in_policy"] == (name in quality.STANDARD_POLICY.rules)
        assert ablation["failing_documents"] == sum(
            bool(row["failure_bits"] & bit) for row in rows
        )
        assert ablation["decided_documents"] == len(changed_rows)
        assert ablation["decided_words"] == sum(row["n_words"] for row in changed_rows)


def test_strict_policy_keeps_subset_of_standard_policy(ledger):
    transitions = quality.compare_policies(
        ledger, quality.STANDARD_POLICY, quality.STRICT_POLICY
    ).collect()
    assert {row[:2]: row.documents for row in transitions} == {
        (1, 1): 3,
        (1, 0): 1,
        (0, 0): len(TEXTS) - 4,
    }


def test_rejects_ledger_missing_a_policy_rule(ledger):
    stale_ledger = ledger.withColumn("tested_bits", lit(quality.BASE_POLICY.mask))
    quality.apply_policy(stale_ledger, quality.BASE_POLICY)
    with pytest.raises(InvalidData, match="standard-1"):
        quality.apply_policy(stale_ledger)


def test_filter_preserves_passing_rows_without_python_udf_or_shuffle():
    docs = documents(
        [(1, TEXTS[100]), (1, TEXTS[100]), (None, TEXTS[101]), (2, None), (3, TEXTS[2])]
    )
    filtered_df = quality.keep_good(docs)
    assert filtered_df.collect() == docs.collect()[:3]
    assert not re.search("Exchange|Python|InArrow", physical_plan(filtered_df))


def test_empty_table(tmp_path):
    ledger = quality.write_ledger(documents([]), str(tmp_path / "ledger"))
    assert (
        quality.apply_policy(ledger).count()
        == quality.compute_rule_ablations(ledger).count()
        == 0
    )
