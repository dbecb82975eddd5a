"""Locate and broadcast tokenizer files, and build each tokenizer once per worker process."""

import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

from riskloom.storage.files import read_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"name the folder of {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return f"{directory}/{filename}"


class TokenizerFactory[Tool]:
    """Holds a tokenizer file's content and a builder function. Each process lazily builds its own instance."""

    def __init__(self, content: bytes, builder: Callable[[bytes], Tool]):
        self._content = content
        self._build = builder

    @cached_property
    def tool(self) -> Tool:
        """The cached tokenizer instance, which retains its state across tasks."""
        return self._build(self._content)


def broadcast_vocabulary[Tool](
    spark: SparkSession, path: str, builder: Callable[[bytes], Tool]
) -> "Broadcast[Recipe[Tool]]":
    """Broadcast a fixed-size vocabulary file so that executors do not need a local copy.

    A path without a URI scheme is read from the local filesystem.
    """
    content = read_bytes(spark, path) if "://" in path else Path(path).read_bytes()
    return spark.sparkContext.broadcast(TokenizerFactory(content, builder))
