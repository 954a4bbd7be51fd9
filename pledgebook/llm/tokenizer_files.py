"""Count tokens with a pretrained tokenizer whose file is broadcast to the executors."""

import re
from base64 import b64decode
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from pledgebook.llm.cluster import ship_package

MAX_FILE_BYTES = 64 << 20
# Tokenizers take quadratic time or overflow on very long runs of whitespace or non-whitespace.
MAX_RUN_CHARS = 10_000

# Byte-level BPE pre-tokenization: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LONG_RUN = re.compile(rf"\s{{{MAX_RUN_CHARS}}}|\S{{{MAX_RUN_CHARS}}}")

TokenCounter = Callable[[str], int]


@dataclass(frozen=True)
class TokenizerFile:
    """A `.tiktoken`, `.json` or `.model` file. Its `version` includes a hash of its content."""

    version: str
    kind: str
    content: bytes = field(compare=False, repr=False)

    @classmethod
    def read(cls, path: str | Path) -> "TokenizerFile":
        path = Path(path)
        if path.suffix not in _LOADERS or path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(
                f"{path} is no {' or '.join(_LOADERS)} file of a tokenizer's size"
            )
        content = path.read_bytes()
        return cls(
            f"{path.name}@{sha256(content).hexdigest()[:12]}", path.suffix, content
        )

    def count_tokens(self, spark: SparkSession, text: Column) -> Column:
        """Count tokens without truncating or adding special tokens. A null text counts as 0.

        Runs of tens of thousands of whitespace or non-whitespace characters are counted in chunks.
        """
        ship_package(spark)
        broadcast_file = spark.sparkContext.broadcast(self)

        @arrow_udf("long")
        def count_tokens_udf(texts: pa.Array) -> pa.Array:
            count = _load_token_counter(broadcast_file.value)
            return pa.array(
                [sum(map(count, _split_long_runs(t.as_py() or ""))) for t in texts],
                pa.int64(),
            )

        return count_tokens_udf(text)


def _split_long_runs(text: str) -> list[str]:
    split_points = [
        pos + MAX_RUN_CHARS
        for pos in range(0, len(text), MAX_RUN_CHARS)
        if _LONG_RUN.match(text, pos)
    ]
    return [
        text[start:end]
        for start, end in zip(
            [0, *split_points], [*split_points, len(text)], strict=True
        )
    ]


@lru_cache(maxsize=2)
def _load_token_counter(file: TokenizerFile) -> TokenCounter:
    return _LOADERS[file.kind](file.content)


def _load_tiktoken(content: bytes) -> TokenCounter:
    from tiktoken import Encoding

    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text))


def _load_huggingface(content: bytes) -> TokenCounter:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece(content: bytes) -> TokenCounter:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_huggingface,
    ".model": _load_sentencepiece,
}
