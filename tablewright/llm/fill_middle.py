"""Fill-in-the-middle: texts rearranged so that a model learns to write a missing middle part.

A text is cut twice, and a sentinel goes before each of its three parts. The
parts change places inside one byte buffer: two neighbouring segments are
exchanged by reversing each of them and then both together. The same
rotation, with the lengths exchanged, undoes it, so every text comes back exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.blocks import text_blocks

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SENTINEL_BYTES = 3
PLAIN, PSM, SPM = "plain", "psm", "spm"
BLOCK_BYTES = 4 << 20


def _exchange(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Swap the neighbouring segments ``[start:middle]`` and ``[middle:end]`` in place."""
    data = np.frombuffer(buffer, np.uint8)
    for a, b in ((start, middle), (middle, end), (start, end)):
        data[a:b] = data[a:b][::-1]


def _byte_offset(text: bytes, characters: int) -> int:
    """Where in the UTF-8 bytes the given number of characters ends."""
    if text.isascii():
        return characters
    firsts = np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
    return int(firsts[characters]) if characters < len(firsts) else len(text)


def rearrange(text: bytes, prefix_chars: int, middle_chars: int, form: str) -> bytes:
    """The text's three parts, each behind its sentinel, in the order of ``form``."""
    if form == PLAIN:
        return text
    first, second = _byte_offset(text, prefix_chars), _byte_offset(text, prefix_chars + middle_chars)
    buffer = bytearray(text)
    buffer[second:second] = SUFFIX
    buffer[first:first] = MIDDLE
    buffer[0:0] = PREFIX
    middle_at, suffix_at = first + SENTINEL_BYTES, second + 2 * SENTINEL_BYTES
    _exchange(buffer, middle_at if form == PSM else 0, suffix_at, len(buffer))
    return bytes(buffer)


def restore(output: bytes, form: str) -> bytes:
    """The text that :func:`rearrange` was given; the sentinels tell where its parts lie."""
    if form == PLAIN:
        return output
    buffer = bytearray(output)
    start, after = output.index(SUFFIX), output.index(MIDDLE if form == PSM else PREFIX)
    _exchange(buffer, start, after, len(buffer))  # the suffix returns to the end
    for at in (len(buffer) - (after - start), buffer.index(MIDDLE), 0):
        del buffer[at : at + SENTINEL_BYTES]
    return bytes(buffer)


def _draw(digest: Column, number: int) -> Column:
    """The number-th group of 8 hexadecimal digits as an unsigned integer."""
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame,
    id_column: str = "doc_id",
    *,
    seed: int = 1,
    rearranged_percent: int = 90,
    suffix_first_percent: int = 20,
    with_restored: bool = False,
) -> DataFrame:
    """Adds ``fim_text``, ``fim_form``, ``n``, ``prefix_chars`` and ``middle_chars`` to every row.

    ``n`` is the text's length in characters. The cuts and the form follow from the seed and the row's id alone, so
    a rerun gives the same texts: of the texts, ``rearranged_percent`` are rearranged, and of these
    ``suffix_first_percent`` begin with the suffix (``spm``), the others with the prefix (``psm``).
    A null text counts as empty. Empty texts and texts that hold a sentinel themselves stay
    ``plain``, with null lengths. Rows with equal ids are cut by the same draws; a null id draws
    like the empty text. ``with_restored`` adds ``restored_text``, the text rebuilt from the output.
    Existing columns of these names are replaced. A task holds a few copies of its longest text.
    """
    sentinels = [F.coalesce("text", F.lit("")).contains(s.decode()) for s in (PREFIX, SUFFIX, MIDDLE)]
    text_id = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    digest = F.sha2(F.encode(F.concat(F.lit(f"{seed}:"), text_id), "UTF-8"), 256)
    length = F.char_length(F.coalesce("text", F.lit(""))).cast("long")
    plain = (F.col("n") == 0) | sentinels[0] | sentinels[1] | sentinels[2] | (_draw(F.col("digest"), 2) % 100 >= rearranged_percent)
    form = F.when(plain, PLAIN).when(_draw(F.col("digest"), 3) % 100 < suffix_first_percent, SPM).otherwise(PSM)
    cuts = [_draw(F.col("digest"), i) % (F.col("n") + 1) for i in (0, 1)]
    rows = (
        docs.select(F.struct("*").alias("row"), "text", length.alias("n"), digest.alias("digest"))
        .select("row", "text", "n", form.alias("form"), F.least(*cuts).alias("low"), F.greatest(*cuts).alias("high"))
    )
    names = ["fim_text", "restored_text"] if with_restored else ["fim_text"]

    def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches, "text", BLOCK_BYTES):
            forms, lows, highs = (block.column(c).to_pylist() for c in ("form", "low", "high"))
            outputs = [rearrange(t, a, b - a, f) for t, f, a, b in zip(texts, forms, lows, highs, strict=True)]
            columns = [outputs, list(map(restore, outputs, forms))] if with_restored else [outputs]
            kept = [block.column(c) for c in ("row", "n", "form", "low", "high")]
            yield pa.RecordBatch.from_arrays(
                [*kept, *(pa.array(c, pa.binary()) for c in columns)], ["row", "n", "form", "low", "high", *names]
            )

    kept = T.StructType([rows.schema[c] for c in ("row", "n", "form", "low", "high")])
    for name in names:
        kept = kept.add(name, "binary")
    added = {
        **{name: F.col(name).cast("string") for name in names},
        "fim_form": F.col("form"),
        "n": F.col("n"),
        "prefix_chars": F.when(F.col("form") != PLAIN, F.col("low")),
        "middle_chars": F.when(F.col("form") != PLAIN, F.col("high") - F.col("low")),
    }
    return rows.mapInArrow(rearranged, kept).select(
        *(F.col("row")[c].alias(c) for c in docs.columns if c not in added), *(c.alias(name) for name, c in added.items())
    )
