"""Tokenizer file loading. Files are read on the driver and broadcast, so executors do not need a local copy."""

import os
from functools import lru_cache
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

MAX_FILE_BYTES = 64 << 20


def read_file(name_or_path: str) -> bytes:
    """Read a tokenizer file, resolving bare file names against the ``TOKENIZER_DIR`` environment variable."""
    path = (
        Path(name_or_path)
        if os.sep in str(name_or_path)
        else Path(os.environ["TOKENIZER_DIR"], name_or_path)
    )
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    return path.read_bytes()


def broadcast_file(spark: SparkSession, name_or_path: str) -> Broadcast:
    return spark.sparkContext.broadcast(read_file(name_or_path))


@lru_cache(maxsize=2)
def load_tokenizer(content: bytes, special: tuple[str, ...] = ()) -> Tokenizer:
    """Load a tokenizer, disable truncation and padding, and add the ``special`` tokens. Cached per worker."""
    # Spark gives a task one core, so the library's own thread pool would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens(list(special))
    return tokenizer
