"""SentencePiece encoding and decoding by shared-prefix Viterbi search.

A text's best segmentation into vocabulary pieces splits at word starts, so each
distinct word is solved once. The words of a block are sorted, which lays them
out as a trie in depth-first order: the best scores at the positions of a word's
beginning are those of the word before it, as far as both agree.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.blocks import text_blocks

MODEL_FILE = "piece_bpe_32k.model"
UNKNOWN_PENALTY = 10.0  # below the worst piece, for a character without a piece of its own
BLOCK_BYTES = 1 << 20
SOLVED_CHARS = 4 << 20  # of words whose ids a task keeps for its next blocks
_WORDS = re.compile(" *[^ ]+| +")  # a word is marked by the spaces before it


@dataclass(frozen=True)
class Vocabulary:
    pieces: dict[str, tuple[int, float]]  # text with plain spaces: id and log probability
    endings: dict[str, tuple[int, float] | None]  # the pieces and all that they end with, None where that is no piece
    byte_ids: tuple[int, ...]

    def surfaces(self) -> dict[int, bytes]:
        """The bytes that each id stands for."""
        return {i: p.encode() for p, (i, _) in self.pieces.items()} | {i: bytes([b]) for b, i in enumerate(self.byte_ids)}


def load_vocabulary(model_file: str) -> Vocabulary:
    """Pieces of a SentencePiece model with byte fallback.

    A byte-pair model stores merge ranks (down to minus its size) instead of log
    probabilities; they are turned into log probabilities by Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = [model.get_score(i) for i in ids]
    if min(scores) < -1000:
        scores = [-math.log(rank + 2) for rank in range(len(ids))]
    pieces = {model.id_to_piece(i).replace("\u2581", " "): (i, s) for i, s in zip(ids, scores, strict=True)}
    endings = {p[i:]: None for p in pieces for i in range(1, len(p))} | pieces
    return Vocabulary(pieces, endings, tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256)))


def segment_words(words: list[str], vocabulary: Vocabulary) -> Iterator[list[int]]:
    """Best ids of each word; ``words`` must be sorted. Equal scores go to the segmentation with the longer last piece."""
    endings = vocabulary.endings
    unknown = min(score for _, score in vocabulary.pieces.values()) - UNKNOWN_PENALTY
    best, start, piece = [0.0], [0], [-1]  # per position: score, where its last piece starts, the piece's id
    before = ""
    for word in words:
        same = 0
        for a, b in zip(word, before, strict=False):
            if a != b:
                break
            same += 1
        del best[same + 1 :], start[same + 1 :], piece[same + 1 :]
        for end in range(same + 1, len(word) + 1):
            top, origin, chosen = -math.inf, end - 1, -1
            if endings.get(word[end - 1]) is None:
                top = best[end - 1] + unknown
            for i in range(end - 1, -1, -1):
                ending = word[i:end]
                if ending not in endings:
                    break
                found = endings[ending]
                if found and best[i] + found[1] >= top:
                    top, origin, chosen = best[i] + found[1], i, found[0]
            best.append(top)
            start.append(origin)
            piece.append(chosen)
        ids: list[int] = []
        at = len(word)
        while at:
            if piece[at] < 0:
                ids.extend(vocabulary.byte_ids[b] for b in reversed(word[start[at] : at].encode()))
            else:
                ids.append(piece[at])
            at = start[at]
        yield ids[::-1]
        before = word


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    ids: dict[str, bytes] = {}
    held = 0
    for rows, texts in text_blocks(batches, "text", BLOCK_BYTES):
        if held > SOLVED_CHARS:
            ids, held = {}, 0
        split = [_WORDS.findall(" " + t.decode()) if t else [] for t in texts]
        new = sorted(set().union(*split) - ids.keys())
        held += sum(map(len, new))
        ids.update((w, np.array(i, "<u4").tobytes()) for w, i in zip(new, segment_words(new, vocabulary), strict=True))
        encoded = [b"".join(map(ids.__getitem__, words)) for words in split]
        yield _extended(rows, "piece_ids", pa.array(encoded, pa.binary()))


def _decode(batches: Iterator[pa.RecordBatch], surfaces: dict[int, bytes]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            b"".join(map(surfaces.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))[1:].decode("utf-8", "replace")
            for ids in batch.column("piece_ids").to_pylist()
        ]
        yield _extended(batch, "decoded_text", pa.array(texts, pa.string()))


def _extended(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, name])


def _model_path(model_file: str | None) -> str:
    return model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def _with_columns(docs: DataFrame, source: str, added: dict[str, str], function: Callable) -> DataFrame:
    """``docs`` with the columns that ``function`` appends to batches of ``row`` (all other columns) and ``source``."""
    kept = [c for c in docs.columns if c not in added]
    others = [F.col(c) for c in kept if c != source] or [F.lit(0).alias("none")]
    rows = docs.select(F.struct(*others).alias("row"), source)
    schema = T.StructType(list(rows.schema.fields))
    for name, kind in added.items():
        schema = schema.add(name, kind)
    return rows.mapInArrow(function, schema).select(
        *(F.col(c) if c == source else F.col("row")[c].alias(c) for c in kept), *added
    )


def encode_pieces(docs: DataFrame, model_file: str | None = None, decode: bool = False) -> DataFrame:
    """Adds ``piece_ids``, the ids of the text's best segmentation as little-endian unsigned 32-bit integers.

    The text is taken as it is, after one space in front; characters without a
    piece become bytes, so ``decode_pieces`` gives back every text exactly. A
    null or empty text has no ids. With ``decode``, ``decoded_text`` is added in
    the same pass, to check the ids without sending them to Python again.
    ``model_file`` is read where the job is started and defaults to MODEL_FILE
    in the folder that TOKENIZER_DIR names.
    """
    vocabulary = load_vocabulary(_model_path(model_file))
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, vocabulary.surfaces() if decode else {}))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, surfaces = shared.value
        encoded = _encode(batches, vocabulary)
        return _decode(encoded, surfaces) if decode else encoded

    return _with_columns(docs, "text", {"piece_ids": "binary"} | ({"decoded_text": "string"} if decode else {}), encode)


def decode_pieces(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """Adds ``decoded_text``, the text that ``piece_ids`` stand for; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(load_vocabulary(_model_path(model_file)).surfaces())
    return _with_columns(encoded, "piece_ids", {"decoded_text": "string"}, lambda batches: _decode(batches, shared.value))
