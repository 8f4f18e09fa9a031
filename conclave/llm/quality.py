"""Document quality rules, recorded in a ledger of failure bitmasks using only Spark SQL expressions.

Scanning the text is the expensive step, so it happens once: ``write_ledger`` stores each document's measurements and
one bit per failed rule. A policy is a mask over those bits. Applying a policy, comparing two policies or running a
rule ablation then reads a few bytes per document and no text.

Rows are evaluated independently: duplicate rows and rows with a null id each get a result, null text has zero words,
and an empty table produces an empty ledger. The cost per text is O(n), or O(n log n) if it has repeated passages.
Other columns are ignored or passed through, regardless of their names.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_and,
    col,
    concat,
    concat_ws,
    count,
    explode,
    get,
    getbit,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from conclave.errors import InvalidData, require_choice
from conclave.functions.arrays import let
from conclave.llm.corpus import sanitize_text, texts
from conclave.runtime.workspace import spread

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
PLAIN_RUN_PATTERN = r"[a-z\x20\x09-\x0D\p{Ll}\p{Lo}\p{M}]+"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦▪]\s"
WINDOW_WORDS = 8


class Rule(NamedTuple):
    """A predicate on the measurements. Stored ledgers identify it by ``bit``, so a changed rule needs a new bit."""

    bit: int
    fails: Callable[[Column], Column]


RULES = {
    "too_few_words": Rule(0, lambda m: m.n_words < 20),
    "repeated_passages": Rule(1, lambda m: 100 * m.n_repeat_words > 30 * m.n_words),
    "many_symbols": Rule(2, lambda m: 100 * m.n_symbols > 10 * m.n_words),
    "repeated_lines": Rule(3, lambda m: 100 * m.n_dup_lines > 40 * m.n_lines),
    "short_words": Rule(4, lambda m: m.word_chars < 2 * m.n_words),
    "long_words": Rule(5, lambda m: m.word_chars > 15 * m.n_words),
    "mostly_capitals": Rule(6, lambda m: 100 * m.n_capitals > 50 * m.n_letters),
    "few_letters": Rule(7, lambda m: 100 * m.n_letters < 50 * m.word_chars),
    "mostly_bullets": Rule(8, lambda m: 100 * m.n_bullet_lines > 90 * m.n_lines),
    "trailing_ellipses": Rule(9, lambda m: 100 * m.n_ellipsis_lines > 30 * m.n_lines),
    "broken_encoding": Rule(10, lambda m: 100 * m.n_broken > m.word_chars),
    "too_many_words": Rule(11, lambda m: m.n_words > 100_000),
    "under_fifty_words": Rule(12, lambda m: m.n_words < 50),
}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document that fails any of them is rejected."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self):
        for name in self.rules:
            require_choice("rule", name, RULES)

    @property
    def mask(self) -> int:
        return sum(1 << RULES[name].bit for name in set(self.rules))

    def keeps(self, failure_bits: Column) -> Column:
        return failure_bits.bitwiseAND(self.mask) == 0

    def plus(self, version: str, *rules: str) -> "Policy":
        return Policy(version, self.rules + rules)


BASE_POLICY = Policy("base-1", ("too_few_words", "repeated_passages"))
STANDARD_POLICY = BASE_POLICY.plus(
    "standard-1",
    "many_symbols",
    "repeated_lines",
    "short_words",
    "long_words",
    "mostly_capitals",
    "few_letters",
    "mostly_bullets",
    "trailing_ellipses",
    "broken_encoding",
)
STRICT_POLICY = STANDARD_POLICY.plus("strict-1", "too_many_words", "under_fifty_words")
POLICIES = {
    policy.version: policy for policy in (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)
}


def _zip_with_offset(
    items: Column, offset: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each item with the one ``offset`` positions later, or with null if there is none."""
    return let(
        items, lambda arr: zip_with(arr, F.slice(arr, offset + 1, size(arr)), combine)
    )


def _sliding_windows(
    words: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return one value per sliding window, doubling the n-gram size at each step (2, 4, 8, ...)."""
    ngrams = words
    for step in range(WINDOW_WORDS.bit_length() - 1):
        ngrams = _zip_with_offset(ngrams, 1 << step, combine)
    return F.slice(ngrams, 1, greatest(size(words) - WINDOW_WORDS + 1, lit(0)))


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by duplicate windows. Only the few texts with duplicate hashes need string comparison."""

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window, index):
            return (window.text == get(windows, index - 1).text) | (
                window.text == get(windows, index + 1).text
            )

        return sort_array(F.filter(windows, is_duplicate).start)

    has_dup_hash = let(
        _sliding_windows(words, lambda a, b: xxhash64(a, b)),
        lambda h: size(array_distinct(h)) < size(h),
    )
    window_texts = _sliding_windows(words, lambda a, b: concat(a, lit(" "), b))
    indexed_windows = transform(
        window_texts,
        lambda text, start: struct(text.alias("text"), start.alias("start")),
    )
    starts = let(sort_array(indexed_windows), find_duplicate_starts)
    newly_covered = _zip_with_offset(
        starts,
        1,
        lambda start, next_start: least(next_start - start, lit(WINDOW_WORDS)),
    )
    return when(
        has_dup_hash, aggregate(newly_covered, lit(0), lambda acc, x: acc + x)
    ).otherwise(0)


def measure(text: Column) -> Column:
    """Return a struct of the counts used by the rules.

    Words are delimited by ASCII whitespace. Blank lines are ignored.
    """

    def compute_counts(parts: Column) -> Column:
        words = parts.words
        lines = parts.lines
        word_chars = length(array_join(parts.words, ""))
        measurements = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": regexp_count(parts.marks, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_letters": word_chars - regexp_count(parts.marks, lit(r"\P{L}")),
            "n_capitals": regexp_count(parts.marks, lit(r"\p{Lu}")),
            "n_broken": regexp_count(parts.marks, lit(r"[\p{Cc}�]")),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in measurements.items())
        )

    parts = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        # Stripping lowercase letters and whitespace leaves a short string with every character the regexes count.
        regexp_replace(text, PLAIN_RUN_PATTERN, "").alias("marks"),
    )
    return let(parts, compute_counts)


def failure_bits(measurements: Column) -> Column:
    bits = (
        when(rule.fails(measurements), 1 << rule.bit).otherwise(0).cast("long")
        for rule in RULES.values()
    )
    return reduce(operator.add, bits)


def write_ledger(docs: DataFrame, path: str) -> DataFrame:
    """Write and return the ledger: ``doc_id``, measurements, ``failure_bits`` and ``tested_bits`` (rules evaluated)."""
    measured = texts(docs).select(
        "doc_id", explode(array(measure(col("text")))).alias("measured")
    )
    tested_bits = lit(Policy("all", tuple(RULES)).mask).cast("long")
    ledger = measured.select(
        "doc_id",
        "measured.*",
        failure_bits(col("measured")).alias("failure_bits"),
        tested_bits.alias("tested_bits"),
    )
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def _validated_failure_bits(ledger: DataFrame, *policies: Policy) -> Column:
    """Return the ``failure_bits`` column after checking that the ledger covers every rule in the policies."""
    tested_bits = ledger.agg(bit_and("tested_bits")).first()[0]
    for policy in policies:
        if tested_bits is not None and policy.mask & ~tested_bits:
            raise InvalidData(
                f"the ledger lacks rules of policy {policy.version}; write it again"
            )
    return col("failure_bits")


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add ``kept``, the ``policy`` version and ``reasons`` (names of the policy's failed rules) to the ledger."""
    bits = _validated_failure_bits(ledger, policy)
    failed_rules = (
        when(getbit(bits, lit(RULES[name].bit)) == 1, name) for name in policy.rules
    )
    return ledger.withColumns(
        {
            "kept": policy.keeps(bits),
            "policy": lit(policy.version),
            "reasons": concat_ws(",", *failed_rules),
        }
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """For each rule, count the failing documents, and the documents and words that only this rule would reject.

    The latter are what the policy would gain by dropping the rule, or lose by adding it.
    """
    bits = _validated_failure_bits(ledger, policy)
    counts_by_bits = ledger.groupBy(bits).agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = (
        struct(lit(name).alias("rule"), lit(1 << rule.bit).alias("mask"))
        for name, rule in RULES.items()
    )
    rule_mask = col("mask")
    fails = bits.bitwiseAND(rule_mask) != 0
    is_sole_failure = bits.bitwiseAND(rule_mask.bitwiseOR(policy.mask)) == rule_mask
    return (
        counts_by_bits.select("*", inline(array(*rules)))
        .groupBy("rule", (rule_mask.bitwiseAND(policy.mask) != 0).alias("in_policy"))
        .agg(
            F.sum(fails.cast("long") * col("documents")).alias("failing_documents"),
            F.sum(is_sole_failure.cast("long") * col("documents")).alias(
                "decided_documents"
            ),
            F.sum(is_sole_failure.cast("long") * col("words")).alias("decided_words"),
        )
    )


def compare_policies(ledger: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Count documents and words, grouped by whether each policy keeps them."""
    bits = _validated_failure_bits(ledger, old, new)
    grouped = ledger.groupBy(
        old.keeps(bits).alias("kept_by_old"), new.keeps(bits).alias("kept_by_new")
    )
    return grouped.agg(count("*").alias("documents"), F.sum("n_words").alias("words"))


def keep_good(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return the rows that pass the policy, unchanged. The mask is applied inline, so no text is shuffled."""
    return spread(docs).filter(
        policy.keeps(let(measure(sanitize_text()), failure_bits))
    )
