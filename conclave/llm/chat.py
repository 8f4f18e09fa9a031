"""Format conversations as training sequences, with a loss mask that selects the assistant's tokens.

Each conversation is rendered in full and tokenized once. Turns and tokens are then two sorted lists of character
spans, so two binary searches per turn find the tokens that contribute to the loss. A turn is rendered as

    <|im_start|>role<|im_sep|>text<|im_end|>

followed by a newline. Each marker is a single token, so no token crosses a text boundary. To prevent marker injection
through roles or texts, ``<|`` is escaped by inserting a backslash between its characters. If backslashes are already
there, one more is added, which keeps the escaping reversible.

Input columns are ``conv_id, turn, role, text``. Turns are ordered by turn number (nulls last), then role and text;
duplicate rows are kept as repeated turns. A null role or text is treated as empty, rows with a null ``conv_id`` form
one conversation, other columns are ignored, and empty input produces no rows. Nothing is truncated.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    floor,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from conclave.llm.corpus import sanitize_text
from conclave.llm.span_tokenizer import SpanTokenizer
from conclave.llm.vocabulary import read_file
from conclave.runtime.joins import broadcast_if_small
from conclave.runtime.tasks import map_partitions
from conclave.runtime.workspace import checkpoint

START, SEPARATOR, END = MARKERS = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TURN_PATTERN = re.compile(
    f"{re.escape(START)}(.*?){re.escape(SEPARATOR)}(.*?){re.escape(END)}\n", re.DOTALL
)
BATCH_ROWS = 64

SEQUENCE_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "n_turns": pa.int64(),
        "formatted": pa.string(),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
        "loss_tokens": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatFormat:
    """Chat formatting options. ``tokenizer`` is a ``tokenizers`` file with lossless decoding, e.g. a byte-level one.

    The loss mask selects the texts of ``learned_roles``, plus their end markers if ``learn_end`` is set.

    By default each conversation is one row and must fit in one task. If ``window_chars`` is set, longer conversations
    are split into rows of about that many characters, at turn boundaries but never between a prompt and its reply.
    Concatenating the rows' token ids gives the full sequence, and a very long conversation is spread across tasks.
    """

    tokenizer: str = "byte_bpe_50k.json"
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_end: bool = False
    window_chars: int | None = None


def escape(text: str) -> str:
    return re.sub(r"<(?=\\*+\|)", r"<\\", text) if "|" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<\\(?=\\*+\|)", "<", text) if "|" in text else text


def render(
    turns: Iterable[tuple[str, str]], config: ChatFormat
) -> tuple[str, np.ndarray]:
    """Render (role, text) turns and return the text and the sorted character spans that contribute to the loss."""
    parts, loss_spans, length = [], [], 0
    for role, text in turns:
        header = f"{START}{escape(role)}{SEPARATOR}"
        body = escape(text)
        start = length + len(header)
        span_length = len(body) + len(END) * config.learn_end
        if span_length and role in config.learned_roles:
            loss_spans.append((start, start + span_length))
        parts.append(f"{header}{body}{END}\n")
        length += len(parts[-1])
    return "".join(parts), np.array(loss_spans, np.int64).reshape(-1, 2)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse text produced by ``render`` back into (role, text) turns."""
    return [
        (unescape(role), unescape(text))
        for role, text in TURN_PATTERN.findall(formatted)
    ]


def build_loss_mask(token_spans: np.ndarray, loss_spans: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that overlap a loss span. Both inputs are sorted (start, end) rows."""
    deltas = np.zeros(len(token_spans) + 1, np.int64)
    np.add.at(
        deltas, np.searchsorted(token_spans[:, 1], loss_spans[:, 0], side="right"), 1
    )
    np.add.at(
        deltas, np.searchsorted(token_spans[:, 0], loss_spans[:, 1], side="left"), -1
    )
    return np.cumsum(deltas[:-1]) > 0


def _cells(column: pa.Array) -> list:
    """Return a column's values, converting lists to NumPy arrays to avoid one Python object per token."""
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    ends = np.cumsum(column.value_lengths().to_numpy())
    return np.split(column.flatten().to_numpy(zero_copy_only=False), ends[:-1])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        names = batch.schema.names
        for start in range(0, batch.num_rows, BATCH_ROWS):
            for values in zip(*map(_cells, batch.slice(start, BATCH_ROWS).columns)):
                yield dict(zip(names, values))


def _map_rows(df: DataFrame, function, schema: pa.Schema) -> DataFrame:
    """Stream each partition's rows through a generator, in small batches to limit memory use."""

    def process_partition(batches):
        for chunk in batched(function(_rows(batches)), BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(
                [dict(zip(schema.names, row)) for row in chunk], schema
            )

    return map_partitions(df, process_partition, from_arrow_schema(schema))


def _split_by_conversation_ids(
    df: DataFrame, conv_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (unmatched, matched) rows using a null-safe join against ``conv_ids``."""
    lookup_df = broadcast_if_small(
        checkpoint(conv_ids.select(col("conv_id").alias("listed")))
    )
    join_condition = col("conv_id").eqNullSafe(col("listed"))
    return df.join(lookup_df, join_condition, "left_anti"), df.join(
        lookup_df, join_condition, "left_semi"
    )


def _assign_windows(turns: DataFrame, config: ChatFormat) -> DataFrame:
    """Add ``part``, the index of the window in which each turn starts. A reply uses its prompt's window."""
    turn_length = F.length("role") + F.length("text") + len("".join(MARKERS))
    is_reply = col("role").isin(*config.learned_roles)
    lengths = turns.groupBy("conv_id").agg(F.sum(turn_length).alias("length"))
    short_df, long_df = _split_by_conversation_ids(
        turns, lengths.where(col("length") > config.window_chars)
    )

    # Compute the running length as a two-level prefix sum: within each sorted partition and across partitions.
    long_df = checkpoint(
        long_df.orderBy("conv_id", *_turn_order()).withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    long_df = long_df.withColumn(
        "stretch", struct("conv_id", shiftright("serial", 33).alias("task"))
    )
    prompt_length = when(is_reply, 0).otherwise(turn_length)
    conv_window = Window.partitionBy("stretch.conv_id").orderBy("stretch.task")
    segments = long_df.groupBy("stretch").agg(
        F.sum(turn_length).alias("length"),
        max_by(prompt_length, "serial").alias("last"),
    )
    segment_offset = (F.sum("length").over(conv_window) - col("length")).alias(
        "earlier"
    )
    segments = segments.select(
        "stretch", segment_offset, lag("last", 1, 0).over(conv_window).alias("prompt")
    )

    segment_window = Window.partitionBy("stretch").orderBy("serial")
    prev_prompt_length = when(
        is_reply, coalesce(lag(prompt_length).over(segment_window), "prompt")
    ).otherwise(0)
    start = (
        col("earlier")
        + F.sum(turn_length).over(segment_window)
        - turn_length
        - prev_prompt_length
    )
    long_df = long_df.join(segments, "stretch").select(
        *turns.columns, floor(start / config.window_chars).alias("part")
    )
    return long_df.union(short_df.withColumn("part", lit(0)))


def _turn_order() -> list:
    return [asc_nulls_last("turn"), "role", "text"]


def format_conversations(
    turns: DataFrame, config: ChatFormat = ChatFormat()
) -> DataFrame:
    """Render and tokenize conversations into ``conv_id, part, n_turns, formatted, input_ids, loss_mask`` rows.

    ``part`` orders the windows within a conversation.
    """
    tokenizer = SpanTokenizer(read_file(config.tokenizer), MARKERS)
    if unsafe := [token for token in tokenizer.special if escape(token) == token]:
        raise ValueError(f"texts could forge the tokenizer's special tokens {unsafe}")
    broadcast_tokenizer = turns.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(rows):
        for key, group in groupby(rows, itemgetter("conv_id", "part")):
            messages = list(map(itemgetter("role", "text"), group))
            text, loss_spans = render(messages, config)
            ids, token_spans = broadcast_tokenizer.value.encode(text)
            yield *key, len(messages), text, ids, build_loss_mask(
                token_spans, loss_spans
            )

    df = turns.select(
        col("conv_id").cast("long"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    df = (
        _assign_windows(df, config)
        if config.window_chars
        else df.withColumn("part", lit(0))
    )
    df = df.repartition("conv_id", "part").sortWithinPartitions(
        "conv_id", "part", *_turn_order()
    )
    return _map_rows(df, encode, SEQUENCE_SCHEMA)


def audit_sequences(
    sequences: DataFrame, config: ChatFormat = ChatFormat()
) -> DataFrame:
    """Return per-conversation counts and checksums, decoded from only the model inputs ``input_ids`` and ``loss_mask``.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text selected by the loss mask. ``sequences`` should be a materialized table. Single-row
    conversations are audited without repartitioning. Hashing is order-dependent, so each multi-row conversation is
    streamed through a single task in small batches.
    """
    broadcast_tokenizer = sequences.sparkSession.sparkContext.broadcast(
        SpanTokenizer(read_file(config.tokenizer), MARKERS)
    )

    def audit_partition(rows):
        decode = broadcast_tokenizer.value.decode
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            totals = np.zeros(5, np.int64)
            for row in group:
                ids, mask = row["input_ids"], row["loss_mask"]
                formatted = decode(ids)
                turns = parse(formatted)
                runs = np.flatnonzero(
                    np.diff(mask, prepend=False, append=False)
                ).reshape(-1, 2)
                loss_text = "".join(
                    unescape(decode(ids[start:end], skip_special=True))
                    for start, end in runs
                )
                turns_hash.update(
                    "".join(f"{role}\n{text}\n" for role, text in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                totals += (
                    len(turns),
                    len(loss_text),
                    len(formatted),
                    len(ids),
                    mask.sum(),
                )
            yield conv_id, totals[0], turns_hash.hexdigest(), totals[
                1
            ], loss_hash.hexdigest(), *totals[2:]

    df = sequences.select("conv_id", "part", "input_ids", "loss_mask")
    single_part_df, multi_part_df = _split_by_conversation_ids(
        df, df.groupBy("conv_id").count().where("count > 1")
    )
    sorted_df = multi_part_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return _map_rows(single_part_df, audit_partition, AUDIT_SCHEMA).union(
        _map_rows(sorted_df, audit_partition, AUDIT_SCHEMA)
    )
