"""Byte-pair encoding that encodes content-defined chunks once and repairs their joins."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How byte-level vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of an average and of the shortest chunk, and of the chunks that a worker remembers at most.
CHUNK, SHORTEST, REMEMBERED = 2048, 256, 1 << 22
_PIECE = 1 << 20
_WINDOW = 32
_STEP = np.uint64(0xD6E8FEB86659FD93)
# The split pattern runs out of stack on white space of some 500,000 characters. \s of re also has \x1c to \x1f, which are none here.
_LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{20000,}")
# A space between two visible characters always starts a new word for SPLIT, whatever stands around it.
_JOINT = re.compile(r"(?<=\S) (?=\S)")


def _byte_letters() -> dict[str, int]:
    """The letters by which vocabulary files write the 256 bytes: visible ones as they are, the others from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def load_encoding(definition: str) -> tiktoken.Encoding:
    """A byte-level vocabulary from the text of its JSON file. Its ids must follow the order of its merges."""
    spec = json.loads(definition)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): number for token, number in spec["model"]["vocab"].items() if token not in special}
    merged = [spec["model"]["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's ids don't follow its merges")
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def cut_points(text: str) -> list[int]:
    """Where a text is cut: wherever a rolling hash of the last characters says so, so equal passages are cut alike."""
    cuts, last = [], 0
    for start in range(0, len(text), _PIECE):
        piece = text[max(0, start - _WINDOW + 1):start + _PIECE]
        chars = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
        with np.errstate(over="ignore"):
            width = 1
            while width < _WINDOW and len(chars) > width:
                chars = chars[:-width] * _STEP ** np.uint64(width) + chars[width:]
                width *= 2
            marks = np.flatnonzero((chars * _STEP) >> np.uint64(64 - CHUNK.bit_length() + 1) == 0) if width == _WINDOW else []
        for end in marks:
            at = max(0, start - _WINDOW + 1) + int(end) + _WINDOW
            if at - last >= SHORTEST and at < len(text):
                cuts.append(at)
                last = at
    return cuts


class ChunkEncoder:
    """Encodes texts chunk by chunk and remembers the chunks it has seen, over all texts of a worker."""

    def __init__(self, definition: str):
        self.encoding = load_encoding(definition)
        self.seen: dict[str, tuple[int, int, np.ndarray]] = {}
        self.held = 0

    def _plain(self, text: str) -> np.ndarray:
        """Ids of a text in one go.

        Very long white space is one piece for the split pattern, without its
        last character if a word follows, so it is merged without the pattern.
        """
        ids, start = [], 0
        for blank in _LONG_BLANK.finditer(text):
            end = blank.end()
            if end < len(text) and not text.startswith(tuple(self.encoding.special_tokens_set), end):
                end -= 1
            ids += self.encoding.encode(text[start:blank.start()], allowed_special="all")
            ids += self.encoding._encode_single_piece(text[blank.start():end])
            start = end
        return np.array(ids + self.encoding.encode(text[start:], allowed_special="all"), dtype="<u4")

    def _chunk(self, chunk: str) -> tuple[int, int, np.ndarray]:
        """First and last joint of a chunk, and the ids of what lies between: these are the same in every text."""
        if (known := self.seen.pop(chunk, None)) is None:
            first = _JOINT.search(chunk)
            joints = [0, 0]
            if first:
                width, last = 64, None
                while last is None:
                    for last in _JOINT.finditer(chunk, max(0, len(chunk) - width)):
                        pass
                    width *= 8
                joints = [first.start(), last.start()]
            known = (*joints, self._plain(chunk[joints[0]:joints[1]]))
            self.held += len(chunk)
        self.seen[chunk] = known  # at the end: chunks that no text has used for longest go first
        while self.held > REMEMBERED:
            oldest = next(iter(self.seen))
            del self.seen[oldest]
            self.held -= len(oldest)
        return known

    def __call__(self, text: str) -> np.ndarray:
        """Token ids of a whole text, exactly as if it were encoded in one go.

        The end of one chunk and the start of the next are encoded together,
        from the last joint before the cut to the first one after it; a chunk
        without a joint becomes part of that stretch.
        """
        cuts = cut_points(text)
        ids, open_ = [], ""
        for start, end in zip([0, *cuts], [*cuts, len(text)]):
            chunk = text[start:end]
            first, last, inner = self._chunk(chunk)
            if len(inner):
                ids += [self._plain(open_ + chunk[:first]), inner]
                open_ = chunk[last:]
            else:
                open_ += chunk
        return np.concatenate([*ids, self._plain(open_)])

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids, special tokens included."""
        return self.encoding.decode_bytes(ids.tolist()).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _worker_encoder(definition: str) -> ChunkEncoder:
    return ChunkEncoder(definition)


def encode_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``tokens`` to every document: ``ids``, its whole text's tokens as little-endian 32-bit numbers, and ``decoded``, what they decode to.

    ``vocabulary`` is the path of a byte-level vocabulary in JSON, read where
    the job is started. Null and empty texts have no tokens.
    """
    shared = _shared_vocabulary(documents.sparkSession, vocabulary)

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _worker_encoder(shared.value)
        for texts in batches:
            coded = [encoder(text or "") for text in texts]
            yield pd.DataFrame({"ids": [ids.tobytes() for ids in coded], "decoded": [encoder.decode(ids) for ids in coded]}, dtype=object)

    return documents.withColumn("tokens", F.pandas_udf(encode, "ids binary, decoded string")("text"))


def _shared_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """The text of one vocabulary file, a few megabytes, for all executors."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def token_count() -> Column:
    """Number of tokens in ``tokens``."""
    return F.floor(F.octet_length("tokens.ids") / 4).cast("long")


def token_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: what encoding and decoding every document gave."""
    return encode_documents(documents.select("doc_id", "text"), vocabulary).select(
        "doc_id", token_count().alias("n_tokens"), F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("tokens.decoded").cast("binary"), 256).alias("decoded_sha256"))


def tokenized_corpus(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, lang, source, n_tokens, ids`` and ``intact``, which tells whether the ids decode to the text again."""
    return encode_documents(documents.select("doc_id", "lang", "source", "text"), vocabulary).select(
        "doc_id", "lang", "source", token_count().alias("n_tokens"), "tokens.ids",
        (F.col("tokens.decoded") == F.coalesce("text", F.lit(""))).alias("intact"))
