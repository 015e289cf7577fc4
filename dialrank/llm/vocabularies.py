"""Locate the vocabulary files of public tokenizers and broadcast them to the executors."""

from __future__ import annotations

import os
from contextlib import closing

from pyspark import Broadcast
from pyspark.sql import SparkSession

from dialrank.sources.files import Location

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_MERGES = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

_MAX_BYTES = 64 << 20


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the local TOKENIZER_DIR."""
    if not folder and not os.environ.get("TOKENIZER_DIR"):
        raise ValueError(
            f"name the folder that holds {name}, or set TOKENIZER_DIR to it"
        )
    return f"{folder or 'file:' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a file of up to 64 MB, so the executors do not need direct access to it."""
    file = Location(spark, path)
    file.require("vocabulary")
    if file.file_system.getFileStatus(file.hadoop_path).getLen() > _MAX_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    with closing(file.file_system.open(file.hadoop_path)) as stream:
        return spark.sparkContext.broadcast(bytes(stream.readAllBytes()))
