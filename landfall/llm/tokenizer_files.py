"""Locate tokenizer files and broadcast them to the executors."""

import os

from pyspark import Broadcast
from pyspark.sql import SparkSession

from landfall.operators.joins import BROADCAST_LIMIT_BYTES
from landfall.storage.paths import StoragePath


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the URI of `name` in `directory` (default: the TOKENIZER_DIR environment variable)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise LookupError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return (
        f"{directory}/{name}"
        if ":/" in directory
        else f"file:{os.path.abspath(directory)}/{name}"
    )


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Check a tokenizer file's size and broadcast its bytes. Only one machine needs the file."""
    file = StoragePath(spark, path)
    if file.size() > BROADCAST_LIMIT_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    return spark.sparkContext.broadcast(file.read_bytes())
