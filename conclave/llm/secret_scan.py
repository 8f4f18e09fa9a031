"""Detect and redact credentials in text.

Three kinds are detected by regex alone: ``assign`` (a value assigned to a name such as password), ``access`` (a cloud
access key id) and ``hex``. All others require structural validation: the candidate is decoded from base64 or hex and
must parse as a private key, a signed token or a Basic auth credential, or be text that contains one of those
(``encoded_...``). Images, public keys and certificates are therefore left unchanged despite their high entropy.

Each row is scanned independently and in full, in linear time and without a shuffle. Duplicate rows and rows with a
null id each get a result, null text has no secrets and stays null, and an empty table produces no rows. Other columns
are ignored or passed through, regardless of their names.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    transform,
    when,
)

from conclave.llm.corpus import sanitize_text, texts
from conclave.llm.key_formats import (
    from_base64,
    is_basic_auth_credential,
    is_signed_token,
    classify_private_key,
)
from conclave.runtime.tasks import batch_function, map_batches, to_record_batch
from conclave.runtime.workspace import fresh_name, spread

PATTERN_KINDS = ("assign", "access", "hex")
MIN_VALUE_LENGTH = 8
MAX_DECODE_DEPTH = 3

SECRET_NAME_PATTERN = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
ASSIGNMENT = re.compile(
    SECRET_NAME_PATTERN + r"""\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
LOWER_HEX = re.compile(r"[0-9a-f]{32,}")

# Also match escaped line breaks (a literal \n), as in a JSON string.
LINE_BREAK = r"(?:\s|\\[rn])"
PEM_BLOCK = re.compile(
    r"-----BEGIN ([A-Z0-9 ]{1,40})-----((?:[^-]++|-(?!----))*+)-----END \1-----"
)
ENCRYPTION_HEADERS = re.compile(
    rf"Proc-Type: ?4,ENCRYPTED{LINE_BREAK}+DEK-Info: ?[A-Z0-9-]+,[0-9A-Fa-f]{{16,32}}"
)
MULTILINE_ENCODED_BLOCK = re.compile(
    rf"(?<![\w+/-])(?:[\w+/-]{{40,}}+{LINE_BREAK}*+)+[\w+/-]*+={{0,2}}", re.ASCII
)
ENCODED_LINE = re.compile(r"\\[rn]|([\w+/-]+={0,2})", re.ASCII)
JWT = re.compile(r"(?<![\w-])(?=(e[wy][\w-]{10,}+\.[\w-]++\.[\w-]++))", re.ASCII)
BASIC_AUTH = re.compile(r"\bBasic +([A-Za-z0-9+/]{8,}={0,2})")
HEX_BYTES = re.compile(r"(?:0x)?((?:[0-9A-Fa-f]{2})++)")

# Any text with a detectable secret matches this pattern. Arrow evaluates it in one pass, with no per-row Python calls.
PREFILTER_PATTERN = rf"(?i:{SECRET_NAME_PATTERN})|AKIA|-----BEGIN |Basic +[A-Za-z0-9+/]{{8}}|[A-Za-z0-9+/_-]{{32}}"

SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    """A secret's kind and zero-based code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _find_pattern_spans(text: str, with_names: bool) -> Iterator[Span]:
    assignments = (
        match
        for match in ASSIGNMENT.finditer(text)
        if len(match[1]) >= MIN_VALUE_LENGTH
    )
    yield from (
        Span("assign", *match.span(0 if with_names else 1)) for match in assignments
    )
    yield from (Span("access", *match.span()) for match in ACCESS_KEY.finditer(text))
    yield from (Span("hex", *match.span()) for match in LOWER_HEX.finditer(text))


def _classify_encoded_value(encoded: str, max_depth: int) -> str | None:
    hex_match = HEX_BYTES.fullmatch(encoded)
    decoded = bytes.fromhex(hex_match[1]) if hex_match else from_base64(encoded)
    if kind := classify_private_key(decoded):
        return kind
    nested_span = (
        next(_find_validated_spans(decoded.decode("latin-1"), max_depth - 1), None)
        if max_depth
        else None
    )
    return nested_span and "encoded_" + nested_span.kind.removeprefix("encoded_")


def _classify_pem_block(label: str, body: str, max_depth: int) -> str | None:
    body, encrypted = ENCRYPTION_HEADERS.subn("", body)
    # Keys embedded in source code have quotes and comment markers between lines, as well as line breaks.
    encoded = re.sub(r"""\\[rn]|["']\s*\+|[^A-Za-z0-9+/=]""", "", body)
    if not encrypted:
        return _classify_encoded_value(encoded, max_depth)
    size = len(from_base64(encoded))
    return (
        "encrypted_key"
        if label.endswith("PRIVATE KEY") and size and size % 8 == 0
        else None
    )


def _find_encoded_spans(text: str, block: re.Match, max_depth: int) -> Iterator[Span]:
    """Yield the secrets in a block of base64 or hex lines.

    Try the block as one value, then without its last line (which may be an unrelated word), then line by line.
    """
    lines = [line for line in ENCODED_LINE.finditer(text, *block.span()) if line[1]]
    for candidate in (lines, lines[:-1]):
        if len(candidate) > 1 and (
            kind := _classify_encoded_value(
                "".join(line[1] for line in candidate), max_depth
            )
        ):
            yield Span(kind, candidate[0].start(), candidate[-1].end())
            return
    yield from (
        Span(kind, *line.span())
        for line in lines
        if (kind := _classify_encoded_value(line[1], max_depth))
    )


def _find_validated_spans(text: str, max_depth: int) -> Iterator[Span]:
    pem_spans = [
        Span(kind, *match.span())
        for match in PEM_BLOCK.finditer(text)
        if (kind := _classify_pem_block(*match.groups(), max_depth))
    ]
    yield from pem_spans
    yield from (
        Span("signed_token", *match.span(1))
        for match in JWT.finditer(text)
        if is_signed_token(match[1])
    )
    yield from (
        Span("login", *m.span(1))
        for m in BASIC_AUTH.finditer(text)
        if is_basic_auth_credential(from_base64(m[1]))
    )
    for start, end in zip(
        [0, *(span.end for span in pem_spans)],
        [*(span.start for span in pem_spans), len(text)],
    ):
        for block in MULTILINE_ENCODED_BLOCK.finditer(text, start, end):
            yield from _find_encoded_spans(text, block, max_depth)


def find_secret_spans(text: str, with_names: bool = False) -> list[Span]:
    """Return all secret spans, sorted by start offset and then kind. Spans may overlap.

    Kinds in ``PATTERN_KINDS`` sort first, in declaration order, followed by the rest alphabetically.
    """

    def sort_key(span: Span):
        return span.start, (*PATTERN_KINDS, span.kind).index(span.kind), span.kind

    return sorted(
        [
            *_find_pattern_spans(text, with_names),
            *_find_validated_spans(text, MAX_DECODE_DEPTH),
        ],
        key=sort_key,
    )


def _scan_column(
    column: pa.Array, with_names: bool = False
) -> Iterator[tuple[int, str, list[Span]]]:
    for row_idx in np.flatnonzero(
        pc.match_substring_regex(column, PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
    ):
        text = column[row_idx].as_py()
        if spans := find_secret_spans(text, with_names):
            yield row_idx, text, spans


def find_secrets(docs: DataFrame, with_names: bool = False) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of ``kind, start, end``, for each row. Secret values are omitted.

    An ``assign`` span covers only the value, or the whole assignment including the name if ``with_names`` is set.
    """

    def scan_batch(batch: pa.RecordBatch):
        spans = [[]] * batch.num_rows
        for row_idx, _, row_spans in _scan_column(batch["text"], with_names):
            spans[row_idx] = row_spans
        yield to_record_batch(doc_id=batch["doc_id"], spans=pa.array(spans, SPANS_TYPE))

    return map_batches(
        texts(docs),
        scan_batch,
        "doc_id long, spans array<struct<kind: string, start: long, end: long>>",
    )


def listed(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def redact(
    docs: DataFrame,
    marker: str = "[SECRET]",
    length_column: str | None = None,
    verify=False,
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with ``marker``.

    Rows without secrets are returned unchanged. In redacted rows, the integer ``length_column``, if given, is set to
    the new text length. With ``verify``, it is updated only where it matched the original length.
    """

    def redact_batch(column: pa.Array) -> pa.Array:
        redacted_texts = [None] * len(column)
        for row_idx, text, spans in _scan_column(column):
            segments, cursor = [], 0
            for span in spans:
                if span.start >= cursor:
                    segments.append(text[cursor : span.start])
                cursor = max(cursor, span.end)
            redacted_texts[row_idx] = marker.join([*segments, text[cursor:]])
        return pa.array(redacted_texts, pa.string())

    redacted_col = fresh_name("redacted")
    updates = {"text": coalesce(redacted_col, "text")}
    if length_column:
        should_update = col(length_column) == length("text") if verify else lit(True)
        updates[length_column] = coalesce(
            when(should_update, length(redacted_col)), length_column
        )
    redacted = spread(docs).withColumn(
        redacted_col,
        batch_function(docs.sparkSession, redact_batch, "string")(sanitize_text()),
    )
    return redacted.withColumns(updates).drop(redacted_col)
