import json
import pickle

import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from conclave.llm.chat import MARKERS
from conclave.llm.span_tokenizer import SpanTokenizer
from conclave.llm.vocabulary import read_file

TOKENIZER_FILE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0　é😀語9'",
    "'s",
    "  ",
    "\n\n",
    " the",
    "<|endoftext|>",
    *MARKERS,
]


def load_tokenizer_pair(tokenizer_json: bytes) -> tuple[SpanTokenizer, Tokenizer]:
    reference = Tokenizer.from_buffer(tokenizer_json)
    reference.add_special_tokens(list(MARKERS))
    reference.post_processor = None
    return pickle.loads(pickle.dumps(SpanTokenizer(tokenizer_json, MARKERS))), reference


def assert_tokenizers_match(tokenizer: SpanTokenizer, reference: Tokenizer, text: str):
    (ids, spans), expected = tokenizer.encode(text), reference.encode(text)
    assert (
        ids.tolist() == expected.ids
        and list(map(tuple, spans.tolist())) == expected.offsets
    )
    assert tokenizer.decode(ids) == reference.decode(
        expected.ids, skip_special_tokens=False
    )
    assert tokenizer.decode(ids[1:], skip_special=True) == reference.decode(
        expected.ids[1:]
    )


@pytest.fixture(scope="module")
def plain():
    tokenizer, reference = load_tokenizer_pair(read_file(TOKENIZER_FILE))
    assert tokenizer.ranks is not None
    return tokenizer, reference


@settings(deadline=None, max_examples=300)
@given(
    parts=strategies.lists(
        strategies.sampled_from(EDGE_CASE_FRAGMENTS) | strategies.text(max_size=5)
    )
)
def test_ids_offsets_and_decoded_text_match_reference(plain, parts):
    assert_tokenizers_match(*plain, "".join(parts))


@pytest.mark.parametrize("run", ["ab", " ", "語"])
def test_long_character_runs_match_reference(plain, run):
    assert_tokenizers_match(*plain, f"before {run * 20_000}after")


@pytest.mark.parametrize(
    "change", ["normalizer", "order of merges", "unreachable token"]
)
def test_nonstandard_tokenizer_configs_match_reference(change):
    config = json.loads(read_file(TOKENIZER_FILE))
    if change == "normalizer":
        config["normalizer"] = {"type": "Lowercase"}
    elif change == "order of merges":
        config["model"]["merges"].reverse()
    else:
        del config["model"]["merges"][0]
    tokenizer, reference = load_tokenizer_pair(json.dumps(config).encode())
    assert tokenizer.ranks is None
    assert_tokenizers_match(
        tokenizer, reference, f"Then the other thing{MARKERS[0]} 😀"
    )
