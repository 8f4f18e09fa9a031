"""Document scoring with a word n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

    P(w | h) = l0 / (V + 1) + l1 * c(w) / N + l2 * c(h1 w) / c(h1) + l3 * c(h2 h1 w) / c(h2 h1) + ...

The weights depend on the *bucket* of the history: the length of the longest context seen in training, and the log2 of
its count. They are fitted by expectation-maximisation on the *deleted* split of the training documents, using counts
from the *retained* split only. Scoring then uses the counts of all training documents.

No n-grams are pruned. Counts are aggregated in shards, one order at a time, and returned directly to the document
blocks that requested them (see ``blocks``). N-grams are identified by 64-bit hashes.

``score_documents`` trains and scores in a single call. ``train_model`` saves the shards to a folder instead, and the
resulting ``LanguageModel`` scores new text without rereading the training corpus.
"""

import json
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, pmod, when, xxhash64

from conclave.errors import require_choice
from conclave.llm.blocks import (
    MAX_PARTITIONS,
    Block,
    Shards,
    at_spaces,
    map_blocks,
    pack,
    store_blocks,
    unpack,
    unpack_all,
    attach_responses,
)
from conclave.llm.corpus import deduplicate_by_id, texts
from conclave.llm.words import (
    MIX_MULTIPLIERS,
    counts_to_offsets,
    hash_strings,
    hash_ngrams,
)
from conclave.runtime import files
from conclave.runtime.scratch import PARQUET_OPTIONS, Scratch
from conclave.runtime.tasks import map_cogroups, map_groups, to_record_batch
from conclave.runtime.workspace import create_small_dataframe

RETAINED, DELETED, SCORED_ONLY = range(3)
END_TOKEN_HASH = MIX_MULTIPLIERS[1]

BLOCK_BYTES = 4 << 20
SHARD_KEYS = 1_000_000
COUNT_BITS = 64
# Held-out events are grouped by their estimates, quantized to one byte per order. The last level represents zero.
LEVELS_PER_OCTAVE = 4
ZERO_LEVEL = 255
EM_TOLERANCE = 1e-7

_REQUEST_SCHEMA = "block long, shard int, gaps binary, retained binary, deleted binary"
_RESPONSE_SCHEMA = "block long, shard int, seen long, training binary, retained binary"
_COUNT_SCHEMA = "shard int, seen long, gaps binary, training binary, retained binary"
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


class CorpusTotals(NamedTuple):
    documents: int
    tokens: int


class ScoringResult(NamedTuple):
    """Document scores and model weights. Weights have one row per bucket, from the uniform term to the highest order."""

    documents: DataFrame
    weights: np.ndarray
    train_tokens: int
    vocabulary_size: int

    def weight_table(self) -> DataFrame:
        """Return the weights keyed by each bucket's context length in words and minimum context count."""
        rows = [
            (bucket // COUNT_BITS - 1, 1 << bucket % COUNT_BITS, weights.tolist())
            for bucket, weights in enumerate(self.weights)
            if bucket >= COUNT_BITS and 1 << bucket % COUNT_BITS <= self.train_tokens
        ]
        return create_small_dataframe(
            "context_words int, least_count long, weights array<double>", rows
        )


def _hash_tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes, with an end token after each document, and the token count of each document."""
    counts = block.counts()
    return (
        np.insert(
            hash_strings(block.words())[block.codes()],
            counts_to_offsets(counts)[1:],
            END_TOKEN_HASH,
        ),
        counts + 1,
    )


def _build_shard_requests(
    requester_id: int, keys: np.ndarray, uses: list, first_shard: int, shards: int
) -> pa.RecordBatch:
    """Range-partition sorted keys into shard requests. ``uses`` holds their retained and deleted counts, each optional."""
    shard_ids = (keys // np.uint64(min((1 << 64) // shards + 1, 2**64 - 1))).astype(
        np.int32
    )
    offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=-1))
    spans = list(map(slice, offsets, offsets[1:]))
    retained, deleted = (
        [b"" if counts is None else pack(counts[span], np.int64) for span in spans]
        for counts in uses
    )
    return to_record_batch(
        block=np.full(len(spans), requester_id),
        shard=first_shard + shard_ids[offsets[:-1]],
        gaps=pa.array(
            [
                pack(np.diff(keys[span], prepend=np.uint64(0)), np.uint64)
                for span in spans
            ]
        ),
        retained=pa.array(retained),
        deleted=pa.array(deleted),
    )


class _ShardCounts:
    """The distinct keys in one shard's requests, with the aggregated counts of each."""

    def __init__(self, requests: pa.RecordBatch):
        requested_keys = [
            np.cumsum(unpack(deltas, np.uint64))
            for deltas in requests["gaps"].to_pylist()
        ]
        self.keys, positions = np.unique(
            np.concatenate(requested_keys), return_inverse=True
        )
        self.questions = requests
        self.positions = np.split(
            positions, counts_to_offsets(list(map(len, requested_keys)))[1:-1]
        )
        self.retained, self.deleted = np.zeros((2, len(self.keys)), np.int64)
        for totals, name in (self.retained, "retained"), (self.deleted, "deleted"):
            for indices, packed_counts in zip(
                self.positions, requests[name].to_pylist()
            ):
                if packed_counts:
                    totals[indices] += unpack(packed_counts, np.int64)

    def answers(
        self, upstream_responses: pa.RecordBatch | None = None
    ) -> pa.RecordBatch:
        """Build a response to each request, from the local counts or the upstream responses for this shard's keys.

        Only the deleted split needs the ``retained`` counts. Summed over all responses, ``seen`` is the number of
        distinct n-grams in training.
        """
        if upstream_responses is None:
            training = self.retained + self.deleted
            retained = self.retained
            seen = np.count_nonzero(training)
        else:
            columns = upstream_responses.sort_by("source").to_pydict()
            training, retained = (
                unpack_all(columns[name], np.int64) for name in ("training", "retained")
            )
            seen = sum(columns["seen"])
        return self._replies(training, retained, seen)

    def as_stored(self) -> pa.RecordBatch:
        """Serialize the shard as one row of a saved model."""
        return to_record_batch(
            shard=self.questions["shard"][:1],
            seen=np.array([len(self.keys)]),
            gaps=pa.array([pack(np.diff(self.keys, prepend=np.uint64(0)), np.uint64)]),
            training=pa.array([pack(self.retained + self.deleted, np.int64)]),
            retained=pa.array([pack(self.retained, np.int64)]),
        )

    def answers_from(self, stored: pa.RecordBatch) -> pa.RecordBatch:
        """Build responses like ``answers``, using the counts of a saved shard. Missing keys get a count of 0."""
        (row,) = stored.to_pylist()
        stored_keys = np.cumsum(unpack(row["gaps"], np.uint64))
        _, request_indices, stored_indices = np.intersect1d(
            self.keys, stored_keys, assume_unique=True, return_indices=True
        )
        counts = np.zeros((2, len(self.keys)), np.int64)
        counts[:, request_indices] = [
            unpack(row[name], np.int64)[stored_indices]
            for name in ("training", "retained")
        ]
        return self._replies(*counts, len(stored_indices))

    def _replies(
        self, training: np.ndarray, retained: np.ndarray, seen: int
    ) -> pa.RecordBatch:
        requests = zip(self.positions, self.questions["deleted"].to_pylist())
        return to_record_batch(
            block=self.questions["block"],
            shard=self.questions["shard"],
            seen=seen * (np.arange(len(self.positions)) == 0),
            training=pa.array(
                [pack(training[indices], np.int64) for indices in self.positions]
            ),
            retained=pa.array(
                [
                    pack(retained[indices], np.int64) if deleted else b""
                    for indices, deleted in requests
                ]
            ),
        )


class _Corpus(NamedTuple):
    """Encoded blocks. For each split, ``sizes`` counts documents, tokens, per-block distinct words and blocks."""

    blocks: DataFrame
    sizes: np.ndarray

    @classmethod
    def of(
        cls, docs: DataFrame, kind: Column, scratch: Scratch, block_bytes: int
    ) -> "_Corpus":
        texts_df = texts(deduplicate_by_id(docs), kind.alias("kind"))
        blocks = store_blocks(
            texts_df,
            scratch,
            lambda column: at_spaces(pc.ascii_lower(column)),
            block_bytes,
        )
        sizes = np.zeros((3, 4), np.int64)
        aggregations = (
            F.sum("n_docs"),
            F.sum(col("n_docs") + col("n_words")),
            F.sum("n_distinct"),
            count("*"),
        )
        for row in blocks.groupBy("kind").agg(*aggregations).collect():
            sizes[row.kind] = row[1:]
        return cls(blocks, sizes)

    def only(self, kind: int) -> "_Corpus":
        return _Corpus(
            self.blocks.filter(col("kind") == kind),
            self.sizes * (np.arange(3) == kind)[:, None],
        )

    def totals(self, *kinds: int) -> CorpusTotals:
        return CorpusTotals(*self.sizes[list(kinds), :2].sum(axis=0).tolist())

    def shards(self, order: int) -> Shards:
        _, n_tokens, n_distinct, n_blocks = self.sizes.sum(axis=0).tolist()
        return Shards.sized(
            self.blocks.sparkSession,
            n_blocks,
            n_distinct if order == 1 else n_tokens,
            SHARD_KEYS,
        )


def _build_ngram_requests(blocks: DataFrame, order: int, shards: Shards) -> DataFrame:
    """Build count requests for each block's distinct n-grams, addressed to the shards of its section."""

    def build_requests(block: Block):
        keys, counts = np.unique(
            hash_ngrams(*_hash_tokens(block), order), return_counts=True
        )
        counts_by_kind = [
            counts if block.row["kind"] == kind else None
            for kind in (RETAINED, DELETED)
        ]
        yield _build_shard_requests(
            block.row["block"],
            keys,
            counts_by_kind,
            shards.first_for(block),
            shards.per_section,
        )

    return map_blocks(blocks, build_requests, _REQUEST_SCHEMA)


def _forward_requests(requests_df: DataFrame, n_shards: int) -> DataFrame:
    """Aggregate each section shard's requests and forward them to ``n_shards`` global shards, in the same format."""

    def forward(requests: pa.RecordBatch) -> pa.RecordBatch:
        counts = _ShardCounts(requests)
        return _build_shard_requests(
            requests["shard"][0].as_py(),
            counts.keys,
            [counts.retained, counts.deleted],
            0,
            n_shards,
        )

    return map_groups(requests_df, ["shard"], forward, _REQUEST_SCHEMA)


def _relay_responses(requests_df: DataFrame, upstream_df: DataFrame) -> DataFrame:
    """Route the responses to forwarded requests back to the originating blocks."""
    upstream_df = upstream_df.selectExpr(
        "int(block) AS shard", "shard AS source", "seen", "training", "retained"
    )
    return map_cogroups(
        requests_df,
        upstream_df,
        ["shard"],
        lambda requests, responses: _ShardCounts(requests).answers(responses),
        _RESPONSE_SCHEMA,
    )


def _count_ngrams(blocks: DataFrame, order: int, shards: Shards) -> DataFrame:
    """Return responses with the corpus-wide counts of each block's distinct n-grams, in ascending hash order."""

    def build_responses(requests_df: DataFrame) -> DataFrame:
        return map_groups(
            requests_df,
            ["shard"],
            lambda requests: _ShardCounts(requests).answers(),
            _RESPONSE_SCHEMA,
        )

    requests_df = shards.deal(_build_ngram_requests(blocks, order, shards))
    if shards.sections == 1:
        return build_responses(requests_df)
    return _relay_responses(
        requests_df,
        build_responses(
            shards.deal(
                _forward_requests(requests_df, shards.sections * shards.per_section)
            )
        ),
    )


def _write_counts(corpus: _Corpus, order: int, folder: str) -> int:
    """Write the counts for one order, one row per shard including empty shards, and return the number of shards."""
    shards = corpus.shards(order)
    n_shards = shards.sections * shards.per_section
    requests_df = _build_ngram_requests(corpus.blocks, order, shards)
    if shards.sections > 1:
        requests_df = _forward_requests(shards.deal(requests_df), n_shards)
    empty_payload = map(lit, (pack(np.zeros(0), np.uint64), b"", b""))
    padded_df = requests_df.union(
        requests_df.sparkSession.range(n_shards).select(
            "id", expr("int(id)"), *empty_payload
        )
    )
    counts_df = map_groups(
        shards.deal(padded_df),
        ["shard"],
        lambda requests: _ShardCounts(requests).as_stored(),
        _COUNT_SCHEMA,
    )
    counts_df.write.options(**PARQUET_OPTIONS).parquet(f"{folder}/order_{order}")
    return n_shards


def _attach_saved_counts(
    corpus: _Corpus, folder: str, n_shards_by_order: list[int], scratch: Scratch
) -> DataFrame:
    """Attach a saved model's counts to the blocks, replicating shards when the requests far exceed their size."""
    blocks = corpus.blocks
    for order, n_shards in enumerate(n_shards_by_order, 1):
        shards = corpus.shards(order)
        n_salts = -(-shards.sections * shards.per_section // n_shards)
        requests_df = shards.deal(_build_ngram_requests(corpus.blocks, order, shards))
        salted_df = _forward_requests(requests_df, n_shards).withColumn(
            "slice", expr(f"int(pmod(xxhash64(block), {n_salts}))")
        )
        counts_df = blocks.sparkSession.read.schema(_COUNT_SCHEMA).parquet(
            f"{folder}/order_{order}"
        )
        counts_df = counts_df.withColumn(
            "slice", expr(f"explode(sequence(0, {n_salts - 1}))")
        )
        keys = ["shard", "slice"]
        partitioned_dfs = (
            df.repartition(min(n_shards * n_salts, MAX_PARTITIONS), *keys)
            for df in (salted_df, counts_df)
        )
        upstream_df = map_cogroups(
            *partitioned_dfs,
            keys,
            lambda requests, stored: _ShardCounts(requests).answers_from(stored),
            _RESPONSE_SCHEMA,
        )
        blocks = attach_responses(
            blocks,
            _relay_responses(requests_df, upstream_df),
            f"order_{order}",
            scratch,
        )
    return blocks


def _compute_ngram_estimates(
    block: Block, order: int, count_field: str, totals: CorpusTotals
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's history bucket and its maximum-likelihood estimates, with one row per order."""
    tokens, lengths = _hash_tokens(block)
    buckets = np.zeros(len(tokens), np.int32)
    estimates = np.empty((order, len(tokens)))
    context_counts = np.full(len(tokens), totals.tokens)
    for n in range(1, order + 1):
        positions = np.unique(hash_ngrams(tokens, lengths, n), return_inverse=True)[1]
        counts = block.answers(f"order_{n}", count_field, np.int64)[positions]
        estimates[n - 1] = counts / np.maximum(context_counts, 1)
        buckets = np.where(
            context_counts > 0,
            n * COUNT_BITS + np.frexp(context_counts)[1] - 1,
            buckets,
        )
        # Unless it ends a document, an n-gram is always followed by a token, so its count is also its context count.
        context_counts = np.roll(counts, 1)
        context_counts[counts_to_offsets(lengths)[:-1]] = totals.documents
    return buckets, estimates


def fit_mixture_weights(estimates: np.ndarray, events: np.ndarray) -> np.ndarray:
    """Fit mixture weights by EM. Rows of ``estimates`` are components; columns are observations weighted by ``events``.

    Each component gets a pseudocount of one, so no weight is zero and no word has zero probability.
    """
    weights = np.full(len(estimates), 1 / len(estimates))
    log_likelihood = -np.inf
    while True:
        probs = weights @ estimates
        previous = log_likelihood
        log_likelihood = (events @ np.log(probs) + np.log(weights).sum()) / events.sum()
        if not log_likelihood - previous > EM_TOLERANCE:
            return weights
        expected_counts = weights * (estimates @ (events / probs)) + 1
        weights = expected_counts / expected_counts.sum()


def _fit_interpolation_weights(
    blocks: DataFrame, order: int, retained: CorpusTotals, uniform_prob: float
) -> np.ndarray:
    """Fit weights per bucket. A bucket with no held-out events weights all orders with a seen context equally."""

    def count_held_out_events(block: Block):
        buckets, estimates = _compute_ngram_estimates(
            block, order, "retained", retained
        )
        cells = buckets.astype(np.int64)
        with np.errstate(divide="ignore"):
            for row in estimates:
                cells = cells << 8 | np.rint(-LEVELS_PER_OCTAVE * np.log2(row)).clip(
                    0, ZERO_LEVEL
                ).astype(np.int64)
        cells, events = np.unique(cells, return_counts=True)
        yield to_record_batch(bucket=cells >> 8 * order, cell=cells, events=events)

    def fit_bucket(histogram: pa.RecordBatch) -> pa.RecordBatch:
        histogram = histogram.sort_by("cell")
        max_order = histogram["bucket"][0].as_py() // COUNT_BITS
        levels = (
            histogram["cell"].to_numpy()
            >> 8 * np.arange(order - 1, order - 1 - max_order, -1)[:, None]
            & 255
        )
        estimates = np.where(
            levels == ZERO_LEVEL, 0, np.exp2(-levels / LEVELS_PER_OCTAVE)
        )
        weights = fit_mixture_weights(
            np.vstack([np.full(histogram.num_rows, uniform_prob), estimates]),
            histogram["events"].to_numpy(),
        )
        return to_record_batch(
            bucket=histogram["bucket"][:1],
            weights=np.pad(weights, (0, order - max_order))[None],
        )

    counts_df = map_blocks(
        blocks.filter(col("kind") == DELETED),
        count_held_out_events,
        "bucket long, cell long, events long",
    )
    histograms_df = counts_df.groupBy("bucket", "cell").agg(
        F.sum("events").alias("events")
    )
    component_mask = np.repeat(np.tri(order + 1), COUNT_BITS, axis=0)
    weights = component_mask / component_mask.sum(axis=1, keepdims=True)
    for bucket, fitted_weights in map_groups(
        histograms_df, ["bucket"], fit_bucket, "bucket long, weights array<double>"
    ).collect():
        weights[bucket] = fitted_weights
    return weights


def _assign_split(training: Column, deleted: Column | None) -> Column:
    deleted = pmod(xxhash64("doc_id"), lit(8)) == 0 if deleted is None else deleted
    return (
        when(training & deleted, DELETED)
        .when(training, RETAINED)
        .otherwise(SCORED_ONLY)
    )


def _score_blocks(
    blocks: DataFrame,
    weights: np.ndarray,
    totals: CorpusTotals,
    vocabulary_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Return one row of scores per document. The blocks must already have their n-gram counts attached."""
    order = weights.shape[1] - 1
    uniform_prob = 1 / (vocabulary_size + 1)

    def score_block(block: Block):
        buckets, estimates = _compute_ngram_estimates(block, order, "training", totals)
        probs = sum(
            weights[:, n][buckets] * estimate
            for n, estimate in enumerate([uniform_prob, *estimates])
        )
        counts = np.rint(estimates[0] * totals.tokens)
        offsets = counts_to_offsets(block.counts() + 1)
        yield to_record_batch(
            doc_id=block.doc_ids(),
            held_out=np.full(len(offsets) - 1, block.row["kind"] == SCORED_ONLY),
            n_tokens=np.diff(offsets),
            n_known=np.add.reduceat(counts > 0, offsets[:-1], dtype=np.int64),
            base_score=np.add.reduceat(
                np.log10((counts + 1) / (totals.tokens + vocabulary_size + 1)),
                offsets[:-1],
            ),
            score=np.add.reduceat(np.log10(probs), offsets[:-1]),
        )

    scores_df = scratch.result(map_blocks(blocks, score_block, _SCORE_SCHEMA))
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
    )


def score_documents(
    docs: DataFrame,
    training: Column,
    order: int = 3,
    deleted: Column | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> ScoringResult:
    """Train on the rows where ``training`` is true and score all rows.

    Text is split on ASCII whitespace, with A-Z lowercased and an end token appended. ``deleted`` selects the training
    rows used to fit the weights, by default one eighth chosen by id hash. The output for each document includes:

    - ``held_out``: whether it was excluded from training. Only these scores are out-of-sample;
    - ``n_tokens`` and ``n_known``: the number of tokens, and how many of them were seen in training;
    - ``base_score``: the log10 probability under an add-one smoothed unigram model, as a baseline;
    - ``score`` and ``perplexity``: the log10 probability under the model, and the per-token perplexity.

    A null or empty text has only the end token. Null and duplicate ids are handled by ``deduplicate_by_id``; identical
    texts with different ids are all counted. With no training rows, every score is 0. Other columns are ignored, each
    text must fit in a single task, and empty input produces no rows.
    """
    require_choice("order", order, range(1, 5))
    with Scratch(docs.sparkSession, "language-model") as scratch:
        corpus = _Corpus.of(
            docs, _assign_split(training, deleted), scratch, block_bytes
        )
        blocks, totals = corpus.blocks, corpus.totals(RETAINED, DELETED)
        for n in range(1, order + 1):
            blocks = attach_responses(
                blocks,
                _count_ngrams(corpus.blocks, n, corpus.shards(n)),
                f"order_{n}",
                scratch,
            )
            if n == 1:
                vocabulary_size = (
                    blocks.select(explode("order_1.seen")).groupBy().sum().first()[0]
                    or 0
                )
        weights = _fit_interpolation_weights(
            blocks, order, corpus.totals(RETAINED), 1 / (vocabulary_size + 1)
        )
        return ScoringResult(
            _score_blocks(blocks, weights, totals, vocabulary_size, scratch),
            weights,
            totals.tokens,
            vocabulary_size,
        )


class LanguageModel(NamedTuple):
    """A saved model: ``model.json`` plus one Parquet table per order, with a row of hashes and counts per shard."""

    folder: str
    weights: np.ndarray
    totals: CorpusTotals
    vocabulary_size: int
    shards: list[int]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        if not files.exists(spark, f"{folder}/model.json"):
            raise FileNotFoundError(f"{folder} holds no finished language model")
        metadata = json.loads(files.read_bytes(spark, f"{folder}/model.json"))
        return cls(
            folder,
            np.array(metadata.pop("weights")),
            CorpusTotals(*metadata.pop("totals")),
            **metadata,
        )

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Score documents as ``score_documents`` does, edge cases included, but without the ``held_out`` column."""
        with Scratch(docs.sparkSession, "language-model") as scratch:
            corpus = _Corpus.of(docs, lit(SCORED_ONLY), scratch, block_bytes)
            blocks = _attach_saved_counts(corpus, self.folder, self.shards, scratch)
            return _score_blocks(
                blocks, self.weights, self.totals, self.vocabulary_size, scratch
            ).drop("held_out")


def train_model(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    deleted: Column | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> LanguageModel:
    """Train on all rows as ``score_documents`` does, and save the model to a new folder.

    Counts are written directly from the shards. ``model.json`` is written last, so a failed run leaves no loadable model.
    """
    require_choice("order", order, range(1, 5))
    spark = docs.sparkSession
    if files.names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    with Scratch(spark, "language-model") as scratch:
        corpus = _Corpus.of(
            docs, _assign_split(lit(True), deleted), scratch, block_bytes
        )
        n_shards_by_order = [
            _write_counts(corpus, n, folder) for n in range(1, order + 1)
        ]
        vocabulary_size = (
            spark.read.schema(_COUNT_SCHEMA)
            .parquet(f"{folder}/order_1")
            .agg(F.sum("seen"))
            .first()[0]
        )
        held_out_blocks = _attach_saved_counts(
            corpus.only(DELETED), folder, n_shards_by_order, scratch
        )
        weights = _fit_interpolation_weights(
            held_out_blocks, order, corpus.totals(RETAINED), 1 / (vocabulary_size + 1)
        )
    totals = corpus.totals(RETAINED, DELETED)
    metadata = {
        "weights": weights.tolist(),
        "totals": totals,
        "vocabulary_size": vocabulary_size,
        "shards": n_shards_by_order,
    }
    files.write_bytes(spark, f"{folder}/model.json", json.dumps(metadata).encode())
    return LanguageModel.load(spark, folder)
