"""SentencePiece encoding and decoding, with the segmentation lattice built from DataFrame operations.

Each distinct word in the corpus is exploded into substrings up to the maximum piece length. An equi-join with the
piece table produces the lattice edges, and a higher-order ``aggregate`` finds the minimum-cost path (Viterbi). The
token ids are then mapped back to the documents block by block (see ``blocks``).

For a unigram model, a path's cost is the sum of its pieces' negated scores. For byte-pair encoding (BPE), scores are
merge ranks, and summing them would give different ids from those used in training. A BPE path's cost is instead the
sorted list of all merges that build its pieces, compared lexicographically. BPE applies every merge that the earlier
ones allow, so its path contains the first merge on which it differs from any other. The minimum-cost path is
therefore the BPE result.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_min,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_list,
    conv,
    explode,
    flatten,
    isnotnull,
    least,
    lit,
    reverse,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from conclave.functions.arrays import array_literal, let
from conclave.llm.blocks import BLOCK_BYTES, Block, document_ids, store_blocks, tokenize
from conclave.llm.corpus import deduplicate_by_id, texts
from conclave.llm.piece_model import POSITIONS, UNKNOWN_PENALTY, PieceModel, load_model
from conclave.llm.vocabulary import broadcast_file
from conclave.llm.words import counts_to_offsets
from conclave.runtime.scratch import Scratch
from conclave.runtime.tasks import batch_function, to_list_array, to_record_batch
from conclave.runtime.workspace import create_small_dataframe

OUTPUT_WORDS = 1 << 17
# Each word has a few dozen edges, and a task must sort the edges of all its words.
SHARD_WORDS = 80_000


class CostModel(NamedTuple):
    """Defines how path costs accumulate. ``plus`` takes a path's cost and the edge that extends it."""

    kind: str
    of_nothing: Column
    of_unknown: Column
    plus: Callable[[Column, Column], Column]


def _add_merge_cost(cost: Column, edge: Column) -> Column:
    merged = aggregate(
        edge.cost,
        cost,
        lambda keys, key: array_append(keys, key + edge.start * POSITIONS),
    )
    return when(edge.length == 1, cost).otherwise(sort_array(merged))


def _build_cost_model(model: PieceModel) -> CostModel:
    if model.is_bpe:
        # End every cost with a maximum-value sentinel so that a path with an extra merge always sorts first.
        return CostModel(
            "array<long>", array(lit(2**63 - 1)), lit(None), _add_merge_cost
        )
    unknown_cost = lit(max(model.costs.values(), default=0.0) + UNKNOWN_PENALTY)
    return CostModel(
        "double", lit(0.0), unknown_cost, lambda cost, edge: cost + edge.cost
    )


def build_lattice(words: DataFrame, keys: list[str], model: PieceModel) -> DataFrame:
    """Return one row per lattice ``edge`` of each ``word``, as a struct of ``end, length, start, cost, id``.

    Every character has an edge. An unknown character's id is the bitwise complement of its bytes read as an integer.
    """
    cost_model = _build_cost_model(model)
    entries = ((piece, cost, model.ids[piece]) for piece, cost in model.costs.items())
    pieces = broadcast(
        create_small_dataframe(
            f"piece string, cost {cost_model.kind}, id long", entries
        )
    )
    end = col("end")
    length = col("length")
    one = lit(1)
    max_piece_length = lit(max(map(len, model.costs), default=1))
    substrings = (
        words.select(
            *keys,
            col("word").alias("text"),
            explode(sequence(one, F.length("word"))).alias("end"),
        )
        .withColumn("length", explode(sequence(one, least(end, max_piece_length))))
        .withColumn("piece", substring("text", end - length + 1, length))
    )
    edges = substrings.join(pieces, "piece", "left").filter(
        isnotnull("id") | (length == 1)
    )
    fallback_id = bitwise_not(conv(F.hex("piece"), 16, 10).cast("long"))
    cost_and_id = coalesce("cost", cost_model.of_unknown).alias("cost"), coalesce(
        "id", fallback_id
    ).alias("id")
    return edges.select(
        *keys,
        struct(end, length, (end - length).alias("start"), *cost_and_id).alias("edge"),
    )


def _viterbi(edges: Column, cost_model: CostModel) -> Column:
    """Return the ids on the minimum-cost path, given edges sorted by end and length. Ties go to the longer last piece.

    The state holds the best path so far to the current character and the final paths to all earlier characters. Each
    path stores only its cost and the start and id of its last piece, so a second aggregate backtracks from the end.
    """

    def named_struct(**fields: Column) -> Column:
        return struct(*(value.alias(name) for name, value in fields.items()))

    def relax_edge(state, edge):
        def extend_path(path):
            return named_struct(
                cost=cost_model.plus(path.cost, edge), start=edge.start, id=edge.id
            )

        advanced_state = named_struct(
            best=extend_path(state.best),
            finished=array_append(state.finished, state.best),
        )
        relaxed_state = named_struct(
            best=least(state.best, extend_path(state.finished[edge.start])),
            finished=state.finished,
        )
        return when(edge.length == 1, advanced_state).otherwise(relaxed_state)

    def backtrack(state):
        def follow_backpointer(acc, _):
            path = state.finished[acc.start]
            extended = named_struct(
                start=path.start, ids=array_append(acc.ids, path.id)
            )
            return when(acc.start == 0, acc).otherwise(extended)

        return reverse(
            aggregate(
                state.finished,
                named_struct(start=state.best.start, ids=array(state.best.id)),
                follow_backpointer,
            ).ids
        )

    path_type = f"struct<cost: {cost_model.kind}, start: int, id: long>"
    initial_state = named_struct(
        best=named_struct(cost=cost_model.of_nothing, start=lit(0), id=lit(0)),
        finished=array(),
    )
    return aggregate(
        edges,
        initial_state.cast(f"struct<best: {path_type}, finished: array<{path_type}>>"),
        relax_edge,
        backtrack,
    )


def _apply_byte_fallback(ids: Column, model: PieceModel) -> Column:
    """Replace each unknown character with its byte tokens, or with the unknown token if the model has none."""

    def get_fallback_ids(token_id: Column) -> Column:
        if not model.byte_ids:
            return array(lit(model.processor.unk_id()))
        byte_ids = array_literal(
            [model.byte_ids[byte] for byte in range(256)], "array<long>"
        )
        packed_bytes = bitwise_not(token_id)
        leading = (
            when(packed_bytes >= 1 << bits, shiftright(packed_bytes, bits))
            for bits in (24, 16, 8)
        )
        return transform(
            array_compact(array(*leading, packed_bytes)),
            lambda part: byte_ids[part % 256],
        )

    expanded = flatten(
        transform(
            ids,
            lambda token_id: when(token_id < 0, get_fallback_ids(token_id)).otherwise(
                array(token_id)
            ),
        )
    )
    return when(array_min(ids) < 0, expanded).otherwise(ids).cast("array<int>")


def segment(words: DataFrame, keys: list[str], model: PieceModel) -> DataFrame:
    """Return the token ``ids`` for each ``word`` of 1 to 255 characters. ``keys`` must uniquely identify each word.

    If the input is partitioned by a subset of ``keys``, the edges are not shuffled.
    """
    edges = build_lattice(
        words.filter(F.length("word").between(1, POSITIONS - 1)), keys, model
    )
    lattices = edges.groupBy(*keys).agg(sort_array(collect_list("edge")).alias("edges"))
    ids = let(
        _viterbi(col("edges"), _build_cost_model(model)),
        lambda path_ids: _apply_byte_fallback(path_ids, model),
    )
    return lattices.select(*keys, ids.alias("ids"))


def encode(
    docs: DataFrame,
    model_file: str,
    scratch: Scratch | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each document, returning ``doc_id, ids, n_tokens, round_trip``.

    ``round_trip`` is true if decoding reproduces the normalized text. The ids match the sentencepiece library's, with
    two exceptions. A literal space marker (U+2581) in text that the model does not normalize is kept as bytes rather
    than read as a space. In a model without byte fallback, each unknown character gets its own unknown id. Spans of
    over 255 characters with no split point would make the aggregation quadratic, so the library segments them whole.

    A null or empty text has no ids. Null and duplicate document ids are handled by ``deduplicate_by_id``. Other
    columns are ignored, each text must fit in a single task, and empty input returns no rows. The result reads from
    tables in ``scratch``; if it is omitted, those tables are left in the shared folder.
    """
    spark = docs.sparkSession
    model_broadcast = broadcast_file(spark, model_file)
    scratch = scratch or Scratch(spark, "pieces")
    model = load_model(model_broadcast.value)
    model.check_supported()

    def assemble_documents(block: Block, word_ids: pa.ListArray):
        doc_ids = block.doc_ids()
        words = block.words()
        codes = block.codes()
        counts = block.counts()
        offsets = counts_to_offsets(counts)
        batch_bounds = [
            0,
            *(np.flatnonzero(np.diff(offsets[:-1] // OUTPUT_WORDS)) + 1),
            len(counts),
        ]
        for start, end in zip(batch_bounds, batch_bounds[1:]):
            batch_codes = codes[offsets[start] : offsets[end]]
            token_ids = document_ids(word_ids, batch_codes, counts[start:end])
            doc_words = to_list_array(words.take(batch_codes), counts[start:end])
            round_trip = pc.equal(
                load_model(model_broadcast.value).spell(token_ids),
                pc.binary_join(doc_words, "").cast(pa.binary()),
            )
            token_counts = np.diff(token_ids.offsets).astype(np.int64)
            yield to_record_batch(
                doc_id=doc_ids[start:end],
                ids=token_ids,
                n_tokens=token_counts,
                round_trip=round_trip,
            )

    unique_docs = texts(deduplicate_by_id(docs), lit(0).alias("kind"))
    corpus = tokenize(
        store_blocks(
            unique_docs,
            scratch,
            lambda column: load_model(model_broadcast.value).split(column),
            block_bytes,
        ),
        scratch,
        encode=lambda words: load_model(model_broadcast.value).encode_words(words),
        lexicon=lambda words: segment(words, ["entry", "shard"], model),
        shard_words=SHARD_WORDS,
    )
    return corpus.map(
        assemble_documents,
        "doc_id long, ids array<int>, n_tokens long, round_trip boolean",
    )


def decode(df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing column of that name.

    Null ids decode to null. Control tokens produce no text, and invalid UTF-8 bytes become U+FFFD. An id outside the
    model's vocabulary fails the job.
    """
    model_broadcast = broadcast_file(df.sparkSession, model_file)

    def decode_batch(ids: pa.ListArray) -> pa.Array:
        model = load_model(model_broadcast.value)
        text_bytes = (
            data.removeprefix(b" " * model.adds_space)
            for data in model.spell(ids).to_pylist()
        )
        null_mask = ids.is_null().to_numpy(zero_copy_only=False)
        return pa.array(
            [data.decode(errors="replace") for data in text_bytes],
            pa.string(),
            mask=null_mask,
        )

    return df.withColumn(
        "text", batch_function(df.sparkSession, decode_batch, "string")(col("ids"))
    )
