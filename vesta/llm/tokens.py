"""Byte-level BPE vocabularies, read from any store that Spark reads."""

from __future__ import annotations

import base64
import json

import tiktoken
from pyspark.sql import SparkSession

# How texts are split before merges apply; merges never cross a match.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def ranks_from_rank_file(content: bytes) -> dict[bytes, int]:
    """Ranks of a ``.tiktoken`` file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def byte_of_character() -> dict[str, int]:
    """The printable characters that byte-level vocabularies in JSON write for the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def ranks_from_tokenizer_json(content: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE ``tokenizer.json``, without its special tokens."""
    data, byte = json.loads(content), byte_of_character()
    special = {t["content"] for t in data.get("added_tokens", []) if t.get("special")}
    return {bytes(byte[c] for c in token): i for token, i in data["model"]["vocab"].items() if token not in special}


def load_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a vocabulary file, ``.tiktoken`` or ``.json``."""
    content = bytes(spark.read.format("binaryFile").load(path).select("content").head()[0])
    return ranks_from_tokenizer_json(content) if path.endswith(".json") else ranks_from_rank_file(content)


def make_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """An encoder without special tokens: their strings in a text are ordinary text."""
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
