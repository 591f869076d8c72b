"""Tokenizer files: read on the driver, shipped to the tasks.

Executors need not hold the vocabulary files. The driver reads a file (one or
two megabytes, refused above ``MAX_FILE_BYTES``) and broadcasts its text; each
Python worker builds the tokenizer once and keeps it.
"""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

MAX_FILE_BYTES = 64 << 20


def default_folder() -> str:
    """The folder named by TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to broadcast")
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=2)
def tokenizer(text: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
    return Tokenizer.from_str(text)
