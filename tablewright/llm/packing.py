"""Packing of tokenised documents into training sequences, in order and with little padding.

The documents of a block are one stream of token ids. A dynamic programme
chooses where to cut it into windows of at most ``sequence_tokens`` ids. Its
cost is the padding of each window plus a penalty for a window that ends inside
a document: small after a sentence, larger inside one. With

    best(j) = penalty(j) + min over i in [j - L, j) of best(i) + L - (j - i)

the minimum slides over a window of the stream, so a monotone queue gives every
cut in constant time.
"""

from __future__ import annotations

import json
import os
import re
from base64 import b64decode
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.blocks import text_blocks

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
ADDED_TOKENS_FILE = "byte_bpe_50k.json"  # strings with an id of their own, such as <|endoftext|>
# How the vocabulary's texts were split before merging bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_DOCUMENT = 0
SENTENCE_PENALTY = 2
INSIDE_PENALTY = 16
LONGEST_STEP = 64  # ids between possible cuts inside a long sentence
BLOCK_BYTES = 4 << 20
CACHED_WORDS = 300_000

_WORDS = re.compile(r" ?[^ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+(?![^ \t\n\x0b\f\r])|[ \t\n\x0b\f\r]+")
_OTHER_SPACES = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


class _WordIds(dict):
    """Ids of words as little-endian uint32 bytes, encoded on first use."""

    def __init__(self, encode: Callable[[str], list[int]]) -> None:
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = np.array(self.encode(word), "<u4").tobytes()
        return ids


def _encoder(folder: str) -> Callable[[str], np.ndarray]:
    """Token ids of a text. Words never merge across the white space before them, so each is encoded once."""
    import tiktoken

    with open(os.path.join(folder, VOCABULARY_FILE), "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.join(folder, ADDED_TOKENS_FILE), encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)
    words = _WordIds(encoding.encode_ordinary)

    def ids(text: str) -> np.ndarray:
        if _OTHER_SPACES.search(text) or any(token in text for token in added):
            return np.array(encoding.encode(text, allowed_special="all"), "<u4")
        return np.frombuffer(b"".join(map(words.__getitem__, _WORDS.findall(text))), "<u4")

    return ids


def choose_cuts(positions: list[int], penalties: list[int], length: int) -> list[int]:
    """Cheapest cuts of a stream, out of ``positions`` (ascending, none further than ``length`` from the last).

    The last position is the end of the stream and always a cut. Equal costs
    go to the longest window.
    """
    best, came_from = [0], [0]
    queue = deque([0])  # candidates i with rising best(i) + position(i)
    at = [0, *positions]
    weight = [0]
    for j in range(1, len(at)):
        while at[queue[0]] < at[j] - length:
            queue.popleft()
        i = queue[0]
        came_from.append(i)
        best.append(weight[i] + length - at[j] + penalties[j - 1])
        weight.append(best[j] + at[j])
        while queue and weight[queue[-1]] > weight[j]:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = came_from[j]
    return cuts[::-1]


def _possible_cuts(ids: np.ndarray, lengths: np.ndarray, ends_sentence: np.ndarray) -> tuple[list[int], list[int]]:
    """Where the stream may be cut, and what each cut costs."""
    penalty = np.full(len(ids) + 1, -1, np.int16)
    penalty[np.arange(0, len(ids), LONGEST_STEP)] = INSIDE_PENALTY
    penalty[np.flatnonzero(ends_sentence[ids]) + 1] = SENTENCE_PENALTY
    penalty[np.cumsum(lengths)] = 0
    at = np.flatnonzero(penalty[1:] >= 0) + 1
    return at.tolist(), penalty[at].tolist()


def _pack(batches: Iterator[pa.RecordBatch], length: int, folder: str, id_column: str) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    encode = _encoder(folder)
    ends_sentence = np.zeros(1 << 17, bool)
    ends_sentence[np.concatenate([encode(mark) for mark in (".", "!", "?", "\n", ".\n")])] = True
    sequence = TaskContext.get().partitionId() << 33
    for rows, texts in text_blocks(batches, "text", BLOCK_BYTES):
        end = np.array([END_OF_DOCUMENT], "<u4")
        documents = [np.concatenate([encode(t.decode()), end]) for t in texts]
        stream, lengths = np.concatenate(documents), np.fromiter(map(len, documents), np.int64, len(documents))
        cuts = np.array(choose_cuts(*_possible_cuts(stream, lengths, ends_sentence), length))
        first = np.cumsum(lengths) - lengths
        # A piece starts wherever a document or a sequence does.
        starts = np.union1d(first, np.concatenate([[0], cuts[:-1]]))
        stops = np.append(starts[1:], len(stream))
        owner = np.searchsorted(first, starts, "right") - 1
        window = np.searchsorted(cuts, starts, "right")
        offsets = starts - np.concatenate([[0], cuts])[window]
        data = stream.tobytes()
        yield pa.RecordBatch.from_arrays(
            [
                rows.column(id_column).take(pa.array(owner)),
                pa.array(starts - first[owner]),
                pa.array(stops - starts),
                pa.array([data[4 * a : 4 * b] for a, b in zip(starts.tolist(), stops.tolist(), strict=True)], pa.binary()),
                pa.array(lengths[owner]),
                pa.array(sequence + window),
                pa.array(offsets),
            ],
            [id_column, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        )
        sequence += len(cuts)


def pack_documents(
    docs: DataFrame, sequence_tokens: int = 1024, tokenizer_dir: str | None = None, id_column: str = "doc_id"
) -> DataFrame:
    """Pieces of documents laid out in sequences of at most ``sequence_tokens`` token ids.

    A document is its text's ids followed by id 0; a null text counts as empty.
    Per piece: the document's id, ``start`` (ids of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` (unique, not gapless) and ``offset`` in the sequence.
    Documents keep the order of the input and are not shuffled; each block of a
    task's input ends its last sequence, so padding there stays below one
    sequence in some thousand. ``tokenizer_dir`` holds the vocabulary files and
    defaults to the environment variable TOKENIZER_DIR of each process.
    """
    schema = T.StructType([docs.schema[id_column]])
    for name in ("start", "length", "ids", "doc_tokens", "sequence_id", "offset"):
        schema = schema.add(name, "binary" if name == "ids" else "long")
    return docs.select(id_column, F.col("text").cast("string").alias("text")).mapInArrow(
        lambda batches: _pack(batches, sequence_tokens, tokenizer_dir or os.environ["TOKENIZER_DIR"], id_column), schema
    )
