"""Deduplicate passages across a corpus using content-defined chunking.

A rolling gear hash is computed over the UTF-8 bytes of each text, and a chunk ends where the hash is a local
minimum within ``radius`` bytes on either side. Boundaries therefore depend only on nearby bytes: an insertion
changes only the closest ones, so a passage is chunked the same way wherever it appears. Chunks are then
deduplicated by digest.

Chunks are short to limit how much is missed at the ends of a passage, but short strings recur by chance in a large
corpus. Each digest therefore covers a shingle: a chunk plus enough following chunks to reach ``min_bytes``.

A passage of short words may contain no such shingle between the boundaries shared by its copies. The same hash is
therefore also used to select word shingles, at least one in every window of ``min_words`` words, based only on
the bytes in that window.
"""

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from domuscope.llm.execution import make_batched_udf, stored, stores_result
from domuscope.llm.rows import left_join_by_key, with_struct_fields
from domuscope.llm.sequences import SPANS_SCHEMA, total_span_length

# The hash is 16 bits wide and shifts one bit per byte, so it depends only on the last 16 bytes.
_GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([byte])) & 0xFFFF for byte in range(256)], np.uint16
)
_WHITE_SPACE = re.compile(rb"\s")
_IS_WORD_BYTE = np.array([not _WHITE_SPACE.match(bytes([byte])) for byte in range(256)])


@dataclass(frozen=True)
class Chunker:
    """Splits text into content-defined chunks and computes digests for duplicate detection.

    Attributes:
        radius: Lower bound on chunk size in bytes. Chunks average about twice this and are at most eight times it.
        min_bytes: Minimum length of a chunk sequence that counts as a duplicate. About ``5 * radius`` bytes at the
            ends of a passage are chunked differently in each copy, so the defaults detect most passages of 200
            bytes or more.
        min_words: Duplicate passages with at least this many words are always detected, regardless of byte length.
    """

    radius: int = 16
    min_bytes: int = 128
    min_words: int = 50

    def __post_init__(self):
        if self.radius < 4 or self.min_bytes < 1 or self.min_words < 15:
            raise ValueError(
                "radius must be at least 4, min_bytes at least 1 and min_words at least 15"
            )

    def cuts(self, text: bytes) -> np.ndarray:
        """Return the chunk boundaries: the start offset of each chunk, followed by the length of ``text``."""
        hashes, radius = gear_hashes(text), self.radius
        inner_boundaries = np.zeros(0, np.int64)
        if len(hashes) > 2 * radius:
            window_min = _sliding_minimum(hashes, radius)
            center = hashes[radius:-radius]
            inner_boundaries = (
                np.flatnonzero(
                    (center < window_min[: -radius - 1])
                    & (center <= window_min[radius + 1 :])
                )
                + radius
                + 1
            )
        boundaries = np.concatenate(([0], inner_boundaries, [len(text)]))
        # Text with a short period has no unique minimum hash. Splitting at the first minimum keeps chunks aligned.
        forced_boundaries = []
        for chunk_idx in np.flatnonzero(np.diff(boundaries) > 8 * radius):
            position = boundaries[chunk_idx]
            while boundaries[chunk_idx + 1] - position > 4 * radius:
                position += (
                    radius
                    + 1
                    + hashes[position + radius : position + 3 * radius].argmin()
                )
                forced_boundaries.append(position)
        return (
            np.sort(np.append(boundaries, forced_boundaries))
            if forced_boundaries
            else boundaries
        )

    def word_runs(self, text: bytes) -> list[tuple[int, int]]:
        """Select word shingles by winnowing and return their start and end offsets.

        In each window of ``min_words`` words, pick the shingle of two thirds that length that ends on the lowest
        hash. Shingles are longer than the 16-byte hash window, so bytes outside those words never affect the choice.
        """
        in_word = _IS_WORD_BYTE.take(np.frombuffer(b" " + text + b" ", np.uint8))
        starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
        if len(starts) < self.min_words:
            return []
        shingle_size = 2 * self.min_words // 3
        ends = ends[shingle_size - 1 :]
        sort_keys = gear_hashes(text)[ends - 1].astype(np.int64) << 32 | np.arange(
            len(ends)
        )
        selected = np.unique(
            _sliding_minimum(sort_keys, self.min_words - shingle_size + 1) & 0xFFFFFFFF
        )
        return list(zip(starts[selected].tolist(), ends[selected].tolist()))

    def digests(self, text: bytes) -> list[tuple[int, int, int]]:
        """Return the start, end and signed 64-bit digest of each shingle, sorted by position.

        Includes the chunk shingle starting at each boundary, one extending to the end of the text, and word shingles.
        """
        boundaries = self.cuts(text)
        end_indices = np.searchsorted(boundaries, boundaries + self.min_bytes)
        spans = list(
            zip(
                boundaries.tolist(),
                boundaries[end_indices[end_indices < len(boundaries)]].tolist(),
            )
        )
        if spans and spans[-1][1] < len(text):
            spans.append((spans[-1][0], len(text)))
        spans = sorted({*spans, *self.word_runs(text)})
        return [
            (start, end, xxh3_64_intdigest(text[start:end]) - (1 << 63))
            for start, end in spans
        ]


def gear_hashes(text: bytes) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` after each byte, vectorised by recursive doubling."""
    hashes = _GEAR_TABLE.take(np.frombuffer(text, np.uint8))
    for lag in (1, 2, 4, 8):
        hashes[lag:] += hashes[:-lag] << lag
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def remove_repeated_passages(
    docs_df: DataFrame,
    chunker: Chunker = Chunker(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, or earlier in the same document.

    No rows are dropped. Adds ``removed`` (the removed spans, in code points of the original text, end exclusive)
    and ``n_removed_chars``, replacing existing columns of the same name. Spans are trimmed to word boundaries.

    Null texts stay null, and texts shorter than both ``min_bytes`` and ``min_words`` are unchanged. Long texts are
    never truncated. Rows that share an id are not compared with each other, so duplicate rows get the same result,
    and a row with a null id is only deduplicated against itself. Empty input produces empty output.
    """

    def deduplicate_text(
        text: bytes | None, duplicate_digests: list[int] | None
    ) -> tuple[str | None, list]:
        if text is None:
            return None, []
        spans = _find_repeated_spans(
            chunker.digests(text), set(duplicate_digests or ())
        )
        return _remove_byte_spans(
            text,
            [
                _trim_to_word_boundaries(text, start, end, chunker.radius)
                for start, end in spans
            ],
        )

    dedup_udf = make_batched_udf(
        docs_df.sparkSession,
        deduplicate_text,
        f"struct<`{text_col}`: string, removed: {SPANS_SCHEMA}>",
    )
    texts_df = docs_df.select(
        F.col(id_col).alias("key"), F.col(text_col).cast("binary").alias("text")
    )
    joined_df = left_join_by_key(
        docs_df, F.col(id_col), _find_duplicate_digests(texts_df.dropna(), chunker)
    )
    result_df = with_struct_fields(
        joined_df, dedup_udf(F.col(text_col).cast("binary"), "removed")
    )
    return result_df.withColumn("n_removed_chars", total_span_length("removed"))


@stores_result
def _find_duplicate_digests(texts: DataFrame, chunker: Chunker) -> DataFrame:
    """For each ``key``, collect the digests that also occur under a smaller key into the ``removed`` array."""
    digests_udf = make_batched_udf(
        texts.sparkSession,
        lambda text: list({shingle[2] for shingle in chunker.digests(text)}),
        "array<long>",
    )
    digests_df = stored(
        texts.select("key", F.explode(digests_udf("text")).alias("digest"))
    )
    digest_stats_df = digests_df.groupBy("digest").agg(
        F.min("key").alias("owner"), F.count("*").alias("copies")
    )
    duplicates_df = digests_df.join(
        stored(digest_stats_df.filter("copies > 1").drop("copies")), "digest"
    ).filter("key > owner")
    return duplicates_df.groupBy("key").agg(F.collect_list("digest").alias("removed"))


def _find_repeated_spans(
    shingles: list[tuple[int, int, int]], seen: set[int]
) -> list[list[int]]:
    spans = []
    for start, end, digest in shingles:
        if digest not in seen:
            seen.add(digest)
        elif spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return spans


def _trim_to_word_boundaries(
    text: bytes, start: int, end: int, radius: int
) -> tuple[int, int]:
    """Trim a span to start and end after whitespace or, if there is none nearby, on UTF-8 character boundaries."""
    if start and (
        space := _WHITE_SPACE.search(text, start - 1, min(start + 2 * radius, end))
    ):
        start = space.end()
    if end < len(text) and (
        space := _WHITE_SPACE.search(text[max(end - 2 * radius, start) : end][::-1])
    ):
        end -= space.start()
    while start < end and text[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def _remove_byte_spans(
    text: bytes, spans: list[tuple[int, int]]
) -> tuple[str, list[tuple[int, int]]]:
    """Remove the byte ``spans`` from ``text``, returning the remaining text and the spans as code point offsets."""
    kept_segments = []
    removed_spans = []
    byte_offset = 0
    char_offset = 0
    for start, end in spans:
        if start < end:
            kept_segments.append(text[byte_offset:start].decode(errors="replace"))
            char_start = char_offset + len(kept_segments[-1])
            byte_offset = end
            char_offset = char_start + len(text[start:end].decode(errors="replace"))
            removed_spans.append((char_start, char_offset))
    return (
        "".join(kept_segments) + text[byte_offset:].decode(errors="replace"),
        removed_spans,
    )
