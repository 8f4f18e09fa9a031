"""Language identification by cross-parsing entropy (Ziv and Merhav 1993).

Each language is modelled by a *reference*, a sample of its labelled text, and a suffix automaton built from it. A text
is parsed greedily into the longest phrases that occur in the reference. Each phrase costs log2 of the reference length,
which normalizes for differences in training data size. The prediction is the language that needs the fewest bits.

Texts are lowercased and processed as UTF-8, with each run of ASCII digits, punctuation and whitespace collapsed to one
space. The full text is parsed, vectorized over *segments* of ``SEGMENT_BYTES``; phrases never cross a segment boundary.
Predictions use no feature other than the text.

Rows are classified independently, so ids may be null or duplicated and other columns are ignored; each text must fit in
a single task. A text that is null or has no letters gets ``und`` with score 0, as does every text if the model is
empty. Ties go to the language that sorts first. Empty input produces no rows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    dense_rank,
    expr,
    get,
    isnotnull,
    length,
    lit,
    sort_array,
    when,
)

from conclave.functions.draws import splitmix64
from conclave.llm import suffix_automaton
from conclave.llm.corpus import sanitize_text, texts
from conclave.llm.words import places, raw, slice_batches
from conclave.runtime.joins import BROADCAST_BYTES
from conclave.runtime.tasks import (
    batch_function,
    map_groups,
    map_partitions,
    to_list_array,
    group_indices_by_value,
    to_record_batch,
)
from conclave.runtime.workspace import checkpoint, spread

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
SEGMENT_BYTES = 256
SAMPLE_BYTES = 128 << 10
SLICE_BYTES = 2 << 20
TASKS_PER_MERGE = 256
# Delimits the segments of a reference. It never occurs in normalized text, so no phrase can span two segments.
SEPARATOR = b"\x01"
SPACE = ord(" ")

_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte >= 0x80 or chr(byte).islower() else SPACE for byte in range(256)],
    np.uint8,
)
_LANGUAGE_SCORES_TYPE = "array<struct<bits: double, lang: string>>"


class Segments(NamedTuple):
    """Texts split into rows of ``SEGMENT_BYTES`` symbols, with each row's text index. A text's last row is padded."""

    symbols: np.ndarray
    text_of_row: np.ndarray
    text_lengths: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Segments":
        data, offsets = raw(
            pc.binary_join_element_wise(
                "", pc.utf8_lower(strings.cast(pa.string())), "", " "
            )
        )
        data = _BYTE_NORMALIZATION_TABLE.take(data)
        keep_mask = (data != SPACE) | (np.roll(data, 1) != SPACE)
        keep_mask[offsets[:-1]] = True
        lengths = np.diff(offsets) - np.diff(
            np.searchsorted(np.flatnonzero(~keep_mask), offsets)
        )

        segment_counts = -(-lengths // SEGMENT_BYTES)
        remaining_bytes = np.repeat(lengths, segment_counts) - SEGMENT_BYTES * places(
            segment_counts
        )
        symbols = np.full(
            (segment_counts.sum(), SEGMENT_BYTES), suffix_automaton.PADDING, np.uint8
        )
        symbols[np.arange(SEGMENT_BYTES) < remaining_bytes[:, None]] = data[keep_mask]
        return cls(
            symbols, np.repeat(np.arange(len(segment_counts)), segment_counts), lengths
        )

    def lots(self) -> np.ndarray:
        """Return a content hash of each row, for use as a deterministic sampling key."""
        words = self.symbols.view("<u8")
        return (
            splitmix64(words + splitmix64(np.arange(words.shape[1])))
            .sum(axis=1)
            .view(np.int64)
        )


def _sample_segments(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Return ``lang, lot, segment`` for each language's ``sample_size`` distinct segments with the lowest hashes."""

    def sample_partition(batches):
        samples = {}
        empty_sample = (np.zeros(0, np.int64), np.zeros((0, SEGMENT_BYTES), np.uint8))
        for batch in slice_batches(batches, SLICE_BYTES):
            segments = Segments.of(batch["text"])
            langs = batch["lang"].dictionary_encode()
            batch_hashes = segments.lots()
            for code, rows in group_indices_by_value(
                langs.indices.to_numpy()[segments.text_of_row]
            ):
                lang = langs.dictionary[code].as_py()
                hashes, symbols = samples.get(lang, empty_sample)
                hashes, first_indices = np.unique(
                    np.append(hashes, batch_hashes[rows]), return_index=True
                )
                samples[lang] = (
                    hashes[:sample_size],
                    np.vstack([symbols, segments.symbols[rows]])[
                        first_indices[:sample_size]
                    ],
                )
        for lang, (hashes, symbols) in samples.items():
            unpadded = [
                row[row != suffix_automaton.PADDING].tobytes() for row in symbols
            ]
            yield to_record_batch(
                lang=pa.repeat(lang, len(hashes)),
                lot=hashes,
                segment=pa.array(unpadded),
            )

    def select_bottom_k(df: DataFrame, *keys: str) -> DataFrame:
        rank = dense_rank().over(Window.partitionBy(*keys).orderBy("lot"))
        selected_df = df.withColumn("place", rank).filter(col("place") <= sample_size)
        return selected_df.groupBy(*keys, "lot").agg(F.min("segment").alias("segment"))

    # Merge in two stages to avoid skew when a language appears in every partition.
    candidates_df = map_partitions(
        labelled_df, sample_partition, "lang string, lot long, segment binary"
    )
    candidates_df = candidates_df.withColumn(
        "merge", expr(f"spark_partition_id() div {TASKS_PER_MERGE}")
    )
    return select_bottom_k(select_bottom_k(candidates_df, "lang", "merge"), "lang")


def fit_language_models(
    labelled_df: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> DataFrame:
    """Fit on rows of ``text`` and ``lang``, returning a reusable model table of ``lang, reference_bytes, automaton``.

    ``sample_bytes`` limits the size of each language's reference. Segments are sampled uniformly from all of the
    language's text by content hash, so duplicates count once and the result is independent of ids and partitioning.
    Rows with no language or no letters are ignored.
    """
    if not SEGMENT_BYTES <= sample_bytes <= suffix_automaton.MAX_REFERENCE_LENGTH:
        raise ValueError(
            f"sample_bytes must lie from {SEGMENT_BYTES} to {suffix_automaton.MAX_REFERENCE_LENGTH}"
        )

    def build_automaton(sample: pa.RecordBatch) -> pa.RecordBatch:
        reference = SEPARATOR.join(sample.sort_by("lot")["segment"].to_pylist())
        automaton = pa.array(
            [suffix_automaton.build_transition_table(reference).astype("<u4").tobytes()]
        )
        return to_record_batch(
            lang=sample["lang"][:1],
            reference_bytes=np.array([len(reference)]),
            automaton=automaton,
        )

    training_df = labelled_df.select(
        col("lang").cast("string").alias("lang"), sanitize_text().alias("text")
    )
    training_df = spread(
        training_df.filter(isnotnull("lang") & col("text").rlike(LETTER_PATTERN))
    )
    sample_df = _sample_segments(training_df, sample_bytes // SEGMENT_BYTES)
    # The sample is so small that Spark would otherwise build all automata in one task.
    sample_df = sample_df.repartition(
        labelled_df.sparkSession.sparkContext.defaultParallelism, "lang"
    )
    return checkpoint(
        map_groups(
            sample_df,
            ["lang"],
            build_automaton,
            "lang string, reference_bytes long, automaton binary",
        )
    )


def _batch_languages(models_df: DataFrame, shelf_bytes: int) -> Iterator[list[str]]:
    """Yield batches of languages whose automata total at most ``shelf_bytes``. An oversized one gets its own batch."""
    batch, batch_bytes = [], 0
    for lang, size in (
        models_df.select("lang", length("automaton")).orderBy("lang").collect()
    ):
        if batch and batch_bytes + size > shelf_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch = [*batch, lang]
        batch_bytes = batch_bytes + size
    if batch:
        yield batch


def _top_two_languages(models_df: DataFrame, text: Column) -> Column:
    """Return the two languages in ``models_df`` that encode the text in the fewest ``bits`` per byte."""
    rows = sorted(models_df.select("lang", "reference_bytes", "automaton").collect())
    langs = pa.array([row.lang for row in rows])
    pointer_bits = np.log2([row.reference_bytes for row in rows])
    transition_tables = models_df.sparkSession.sparkContext.broadcast(
        [np.frombuffer(row.automaton, "<u4") for row in rows]
    )

    def compute_bits_per_byte(strings: pa.Array) -> np.ndarray:
        segments = Segments.of(strings)
        symbols_by_position = np.ascontiguousarray(segments.symbols.T)
        counts_by_lang = (
            suffix_automaton.count_phrases(table, symbols_by_position)
            for table in transition_tables.value
        )
        phrase_counts = np.column_stack(
            [np.bincount(segments.text_of_row, counts) for counts in counts_by_lang]
        )
        return phrase_counts * pointer_bits / segments.text_lengths[:, None]

    def score_batch(strings: pa.Array) -> pa.Array:
        bits = np.vstack(
            [
                compute_bits_per_byte(chunk["text"])
                for chunk in slice_batches([to_record_batch(text=strings)], SLICE_BYTES)
            ]
        )
        top_two = np.argsort(bits, axis=1, kind="stable")[:, :2]
        fields = [
            np.take_along_axis(bits, top_two, axis=1).ravel(),
            langs.take(top_two.ravel()),
        ]
        return to_list_array(
            pa.StructArray.from_arrays(fields, ["bits", "lang"]),
            np.full(len(top_two), top_two.shape[1]),
        )

    return batch_function(models_df.sparkSession, score_batch, _LANGUAGE_SCORES_TYPE)(
        text
    )


def identify_languages(
    docs: DataFrame, models_df: DataFrame, shelf_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return ``doc_id, lang_pred, score, bits_per_byte`` for each row, using a model from ``fit_language_models``.

    ``score`` is the fraction of bits saved relative to the runner-up: 0 on a tie, and 1 if there is no runner-up. Texts
    are never shuffled. A model larger than ``shelf_bytes`` is broadcast in batches, with one pass over the texts per
    batch and a checkpoint between passes.
    """
    scored_df = texts(docs, array().cast(_LANGUAGE_SCORES_TYPE).alias("fits"))
    for batch_index, langs in enumerate(_batch_languages(models_df, shelf_bytes)):
        scored_df = checkpoint(scored_df) if batch_index else scored_df
        candidates = concat(
            "fits",
            _top_two_languages(models_df.filter(col("lang").isin(langs)), col("text")),
        )
        scored_df = scored_df.withColumn("fits", F.slice(sort_array(candidates), 1, 2))

    scored_df = scored_df.select(
        "doc_id", when(col("text").rlike(LETTER_PATTERN), col("fits")).alias("fits")
    )
    best = get("fits", 0)
    runner_up = get("fits", 1)
    return scored_df.select(
        "doc_id",
        coalesce(best.lang, lit(UNDETERMINED)).alias("lang_pred"),
        coalesce(1 - best.bits / runner_up.bits, best.isNotNull().cast("double")).alias(
            "score"
        ),
        best.bits.alias("bits_per_byte"),
    )
