"""Encode text to token ids with character offsets, and decode it again, using NumPy arrays.

The tokenizers library computes offsets by tracking the alignment of every character, which costs several times as much
as the BPE merges. Plain byte-level BPE tokens cover the text's bytes without gaps or overlaps, so for those models
tiktoken does the merging, offsets are cumulative sums of token lengths, and decoding is a table lookup. Both paths
produce the same ids and offsets.
"""

import json
from functools import cached_property
from itertools import pairwise

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from conclave.llm.vocabulary import load_tokenizer

# The byte-level pre-tokenizer splits text into contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WINDOW_CHARS = 512


class SpanTokenizer:
    """A tokenizer loaded from a ``tokenizers`` file, with extra ``special`` tokens. Create it once and broadcast it."""

    def __init__(self, content: bytes, special: tuple[str, ...] = ()):
        self.content, self.further = content, special
        added_tokens = self._library().get_added_tokens_decoder()
        self.special = {
            token.content: token_id
            for token_id, token in added_tokens.items()
            if token.special
        }
        self.ranks = _build_mergeable_ranks(self._library())

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and their (start, end) offsets. A character split across tokens is in each token's span."""
        if self.ranks is None or _has_long_run(text):
            encoded = self._library().encode(text, add_special_tokens=False)
            return np.array(encoded.ids, np.int32), np.array(
                encoded.offsets, np.int64
            ).reshape(-1, 2)
        ids = self._merger.encode_to_numpy(text, allowed_special="all").astype(np.int32)
        chars_started, chars_covered = self._lengths
        ends = np.cumsum(chars_started[ids])
        return ids, np.array([ends - chars_covered[ids], ends]).T

    def decode(self, ids: np.ndarray, skip_special: bool = False) -> str:
        if self.ranks is None:
            return self._library().decode(
                ids.tolist(), skip_special_tokens=skip_special
            )
        output_ids = ids[self._is_ordinary[ids]] if skip_special else ids
        return b"".join(self._spellings[output_ids].tolist()).decode(errors="replace")

    def _library(self) -> Tokenizer:
        tokenizer = load_tokenizer(self.content, self.further)
        # A post-processor may trim spaces from offsets, which would leave whitespace tokens with empty spans.
        tokenizer.post_processor = None
        return tokenizer

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "own",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self.special,
        )

    @cached_property
    def _spellings(self) -> np.ndarray:
        vocab = self.ranks | {
            token.encode(): token_id for token, token_id in self.special.items()
        }
        id_to_bytes = np.full(max(vocab.values()) + 1, b"", object)
        id_to_bytes[list(vocab.values())] = np.array(list(vocab), object)
        return id_to_bytes

    @cached_property
    def _is_ordinary(self) -> np.ndarray:
        return np.isin(
            np.arange(len(self._spellings)), list(self.special.values()), invert=True
        )

    @cached_property
    def _lengths(self) -> tuple[np.ndarray, np.ndarray]:
        """Per token id, the number of characters that start in the token and the number it fully or partly covers."""
        continuation_bytes = bytes(range(0x80, 0xC0))
        chars_started = np.array(
            [
                len(token.translate(None, continuation_bytes))
                for token in self._spellings
            ]
        )
        return chars_started, chars_started + [
            b"\x80" <= token < b"\xc0" for token in self._spellings
        ]


def _has_long_run(text: str) -> bool:
    """Check for a pre-token longer than two windows, allowing false positives.

    tiktoken may take quadratic time or fail on such input.
    """
    windows = (
        text[end - WINDOW_CHARS : end]
        for end in range(WINDOW_CHARS, len(text) + 1, WINDOW_CHARS)
    )
    return any(" " not in window or window.isspace() for window in windows)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    model, pre_tokenizer, decoder = (
        config[section] or {} for section in ("model", "pre_tokenizer", "decoder")
    )
    return (
        (model.get("type"), pre_tokenizer.get("type"), decoder.get("type"))
        == ("BPE", "ByteLevel", "ByteLevel")
        and pre_tokenizer["use_regex"]
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(token["special"] for token in config["added_tokens"])
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )


def _build_mergeable_ranks(tokenizer: Tokenizer) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None if merging by lowest id is not guaranteed to match the tokenizer.

    The results match if ids increase in merge order and each token's bytes merge back to that token. Two adjacent
    tokens that concatenate to another token must then be the pair given for it in the merge list.
    """
    config = json.loads(tokenizer.to_str())
    if not _is_plain_byte_level_bpe(config):
        return None
    # Printable bytes represent themselves; the rest are remapped to code points starting at U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 0x100))
    alphabet = {
        chr(code)
        for code in range(0x100 + len(remapped_bytes))
        if code not in remapped_bytes
    }

    added_tokens = {token["content"] for token in config["added_tokens"]}
    model = tokenizer.model
    vocab = {
        token: token_id
        for token, token_id in config["model"]["vocab"].items()
        if token not in added_tokens
    }
    merged_ids = [
        vocab.get(left + right, -1) for left, right in config["model"]["merges"]
    ]
    if not set("".join(vocab)) <= alphabet <= vocab.keys() or any(
        a >= b for a, b in pairwise([-1, *merged_ids])
    ):
        return None
    if config["model"]["ignore_merges"] or any(
        len(model.tokenize(token)) != 1 for token in vocab
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in vocab.items()
    }
