"""Encode and decode with a pretrained BPE tokenizer; long texts are encoded in parallel and tree-merged.

A long text is recursively split at its midpoint, ignoring token boundaries, and the leaves are encoded in
separate tasks. Adjacent segments are then merged by re-encoding a window around the split point, doubling
the window until its tokens align with both sides. The result is identical to encoding the whole text.
"""

import unicodedata
from collections.abc import Callable, Sequence
from copy import copy
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode_outer,
    sequence,
    sha2,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, IntegerType
from tokenizers import Tokenizer

from foliotrail.llm.arrays import (
    Ragged,
    iter_chunk_slices,
    gather_slices,
    from_bytes,
    from_lists,
    sizes_to_offsets,
)
from foliotrail.llm.execution import Batches, select_id_and_text, map_batches, phase

_TOKEN_IDS_TYPE = pa.list_(pa.int32())

_FIRST_WINDOW_CHARS = 64
# One matching token is enough for BPE. The extra tokens cover the pre-tokenizer regex's lookahead.
_MIN_MATCHING_TOKENS = 4
_WORD_CACHE_SIZE = 500_000
# Latin-1 letters. Their Unicode normalisation and case mapping never depend on adjacent letters.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))


class EncodedSegment(NamedTuple):
    """A text segment and its token ids."""

    text: str
    ids: np.ndarray


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.argmax(np.append(left[:length] != right[:length], True)))


def join(
    left: EncodedSegment, right: EncodedSegment, encode: Callable[[str], np.ndarray]
) -> EncodedSegment:
    """Merge two adjacent encoded segments by re-encoding a window around their boundary.

    Each half of the window is also encoded separately. A token is aligned if the half shares it with both
    its segment, counting from the boundary, and the window, counting from the outer edge.
    """
    radius = _FIRST_WINDOW_CHARS
    while True:
        tail_text = left.text[-radius:]
        head_text = right.text[:radius]
        tail_ids = encode(tail_text)
        head_ids = encode(head_text)
        window_ids = encode(tail_text + head_text)
        prefix_len = _common_prefix_length(tail_ids, window_ids)
        suffix_len = _common_prefix_length(
            head_ids[::-1], window_ids[prefix_len:][::-1]
        )
        sides = (
            (
                tail_text,
                left,
                prefix_len
                + _common_prefix_length(tail_ids[::-1], left.ids[::-1])
                - len(tail_ids),
            ),
            (
                head_text,
                right,
                suffix_len + _common_prefix_length(head_ids, right.ids) - len(head_ids),
            ),
        )
        # Normalisation can reorder any number of combining marks, so each half must contain a base character.
        if all(
            len(half) == len(segment.text)
            or (
                n_matching >= _MIN_MATCHING_TOKENS
                and not all(map(unicodedata.combining, half))
            )
            for half, segment, n_matching in sides
        ):
            left_ids = left.ids[: len(left.ids) - len(tail_ids) + prefix_len]
            right_ids = right.ids[len(head_ids) - suffix_len :]
            ids = np.concatenate(
                [
                    left_ids,
                    window_ids[prefix_len : len(window_ids) - suffix_len],
                    right_ids,
                ]
            )
            return EncodedSegment(left.text + right.text, ids)
        radius *= 2


def tree_merge_segments(
    leaves: Sequence[EncodedSegment], encode: Callable[[str], np.ndarray]
) -> EncodedSegment:
    middle = len(leaves) // 2
    return (
        join(
            tree_merge_segments(leaves[:middle], encode),
            tree_merge_segments(leaves[middle:], encode),
            encode,
        )
        if middle
        else leaves[0]
    )


def bisect_text(text: str, leaf_chars: int) -> list[str]:
    middle = len(text) // 2
    return (
        [text]
        if len(text) <= leaf_chars
        else bisect_text(text[:middle], leaf_chars)
        + bisect_text(text[middle:], leaf_chars)
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of guaranteed token boundaries in UTF-8 data.

    A boundary precedes each space after non-whitespace, each comma or full stop after a lowercase letter,
    and each letter separated from preceding non-whitespace by a single line feed.
    """
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    delimiters = (
        np.flatnonzero(
            (code_points[1:] == ord(" "))
            | (code_points[1:] == ord(","))
            | (code_points[1:] == ord("."))
        )
        + 1
    )
    prev_chars = code_points[delimiters - 1].view("<U1")
    follows_lowercase = np.strings.isalpha(prev_chars) & np.strings.islower(prev_chars)
    is_word_end = np.where(
        code_points[delimiters] == ord(" "),
        ~np.strings.isspace(prev_chars),
        follows_lowercase,
    )
    line_starts = np.flatnonzero(code_points[1:-1] == ord("\n")) + 2
    is_word_start = np.strings.isalpha(
        code_points[line_starts].view("<U1")
    ) & ~np.strings.isspace(code_points[line_starts - 2].view("<U1"))
    return np.flatnonzero(data & 0xC0 != 0x80)[
        np.append(delimiters[is_word_end], line_starts[is_word_start])
    ]


def build_plain_word_translation(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a ``str.translate`` table to preprocess *plain* words: Latin-1 letters with an optional leading space.

    Normalisation and pre-tokenization take twice as long as the BPE merges, and usually just map each letter.
    The table is derived from the tokenizer, and is empty if it would split such a word or match an added token.
    """
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = (
        token.content.replace(" ", "")
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if pre_tokenizer is None or any(
        not content or content.isalpha() for content in added_tokens
    ):
        return {}

    def preprocess(text: str) -> list[str]:
        return [
            part
            for part, _ in pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text) if normalizer else text
            )
        ]

    table = {ord(letter): "".join(preprocess(letter)) for letter in _LETTERS}
    table[ord(" ")] = "".join(preprocess(" a")).removesuffix(table[ord("a")])
    probes = _LETTERS, f" {_LETTERS[::-1]}"
    return (
        table
        if all(preprocess(probe) == [probe.translate(table)] for probe in probes)
        else {}
    )


class _CachedTokenizer:
    """Per-task tokenizer wrapper. Most words repeat, so ``by_word`` caches each word's token ids."""

    def __init__(self, definition: Broadcast, by_word: bool):
        self._definition = definition
        self._by_word = by_word
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        )

    @cached_property
    def _spelling(self) -> dict[int, str]:
        return build_plain_word_translation(self.tokenizer)

    def encode_one(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return self._encode_each(texts)
        data, offsets = from_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        for rows in iter_chunk_slices(texts):
            is_boundary[
                offsets[rows.start]
                + _find_word_boundaries(data[offsets[rows.start] : offsets[rows.stop]])
            ] = True
        boundaries = np.flatnonzero(is_boundary)
        cache_indices = self._remember(Ragged(data, boundaries).to_binary())
        cached_ids = from_lists(self._ids)
        ids = gather_slices(
            cached_ids.values,
            cached_ids.offsets[cache_indices],
            cached_ids.sizes[cache_indices],
        )
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, offsets)]
        ).to_lists()

    def decode(self, column: pa.Array) -> pa.Array:
        ids = from_lists(column)
        decoder = self.tokenizer.decoder
        ids = ids.where((ids.values >= 0) & (ids.values < len(self._tokens)))
        tokens = Ragged(
            self._tokens.take(ids.values.astype(np.int32, copy=False)), ids.offsets
        ).to_lists()
        return (
            pa.array(map(decoder.decode, tokens.to_pylist()))
            if decoder
            else pc.binary_join(tokens, " ")
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Cache any new words and return each word's cache index.

        Eviction keeps the oldest entries, since they include the most common words.
        """
        self._words, self._ids = (
            self._words[:_WORD_CACHE_SIZE],
            self._ids[:_WORD_CACHE_SIZE],
        )
        dict_encoded = words.dictionary_encode()
        # Look up in this direction to build the hash table on the batch's words, not the much larger cache.
        dict_indices = pc.index_in(self._words, value_set=dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices.drop_null().to_numpy()] = np.flatnonzero(
            dict_indices.is_valid()
        )
        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_each(new_words.cast(pa.string()))]
        )
        return cache_indices[dict_encoded.indices.to_numpy()]

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        # Avoid the library's batch API, which would start one thread per CPU core in every task.
        encode = self.tokenizer.encode
        tokenize = self.tokenizer.model.tokenize
        translation = self._spelling
        encoded_chunks = []
        for chunk in (texts[rows] for rows in iter_chunk_slices(texts, 1 << 16)):
            plain_mask = np.asarray(
                pc.match_substring_regex(chunk, f"^ ?[{_LETTERS}]+$")
            ) & bool(translation)
            ids = [
                (
                    [token.id for token in tokenize(text.translate(translation))]
                    if is_plain
                    else encode(text, add_special_tokens=False).ids
                )
                for text, is_plain in zip(np.asarray(chunk), plain_mask.tolist())
            ]
            flat_ids = np.fromiter(chain.from_iterable(ids), np.int32)
            encoded_chunks.append(
                Ragged(
                    flat_ids, sizes_to_offsets(np.fromiter(map(len, ids), np.int64))
                ).to_lists()
            )
        return pa.chunked_array(encoded_chunks, _TOKEN_IDS_TYPE).combine_chunks()


class TokenizerCodec:
    """Encode and decode with a ``tokenizers`` file. It is read once and broadcast, so executors need no copy.

    ``by_word`` assumes a token boundary wherever a space, comma or full stop follows a word, and wherever a
    word starts a line, as with common pre-tokenizers. Disable it for a tokenizer that does not split there.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, by_word: bool = True):
        definition = spark.sparkContext.broadcast(
            Path(tokenizer_file).read_text(encoding="utf-8")
        )
        self._vocabulary = _CachedTokenizer(definition, by_word)

    def encode(
        self, docs: DataFrame, leaf_chars: int = 32_768, round_trip: bool = False
    ) -> DataFrame:
        """Return each row's ``doc_id`` and token ``ids``. Null or empty text yields an empty array.

        No special tokens are added, and nothing is truncated or padded. Only texts longer than
        ``leaf_chars`` are shuffled. Rows with a null ``doc_id`` are encoded as usual. ``round_trip`` adds a
        ``decoded`` column without the second Python worker that :meth:`decode` would start.
        """
        texts = select_id_and_text(docs)
        is_long = F.length("text") > leaf_chars
        # Materialise the long texts first so that later tasks do not each need an extra Python worker and tokenizer.
        long_docs = phase(self._joined)(
            self._encoded_leaves(texts.where(is_long), leaf_chars)
        )
        short_docs = self._with_ids(texts.where(~is_long), ["doc_id"], round_trip)
        return short_docs.unionByName(
            long_docs.withColumn("decoded", self.decode(col("ids"))).select(
                short_docs.columns
            )
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text, keeping special tokens. Null is treated as empty; unknown ids are skipped."""
        tokenizer = self._vocabulary

        @arrow_udf("string")
        def decode_ids(column: pa.Array) -> pa.Array:
            return tokenizer.decode(column)

        return decode_ids(ids)

    def _with_ids(
        self, df: DataFrame, passthrough_cols: list[str], round_trip: bool = False
    ) -> DataFrame:
        base_tokenizer = self._vocabulary

        def encode_batches(batches: Batches) -> Batches:
            tokenizer = copy(base_tokenizer)
            for chunk in (
                batch[rows]
                for batch in batches
                for rows in iter_chunk_slices(batch["text"], 1 << 20)
            ):
                encoded = chunk.select(passthrough_cols).append_column(
                    "ids", tokenizer.encode(chunk["text"])
                )
                yield (
                    encoded.append_column("decoded", tokenizer.decode(encoded["ids"]))
                    if round_trip
                    else encoded
                )

        schema = df.select(passthrough_cols).schema.add("ids", ArrayType(IntegerType()))
        return map_batches(
            df,
            encode_batches,
            schema.add("decoded", "string") if round_trip else schema,
        )

    def _encoded_leaves(self, texts: DataFrame, leaf_chars: int) -> DataFrame:
        @arrow_udf("array<string>")
        def split_texts(column: pa.Array) -> pa.Array:
            return pa.array(
                [bisect_text(text, leaf_chars) for text in column.to_pylist()]
            )

        leaves = (
            texts.select(
                "doc_id",
                sha2("text", 256).alias("digest"),
                split_texts("text").alias("leaves"),
            )
            .select(
                "doc_id", "digest", posexplode_outer("leaves").alias("place", "text")
            )
            # This shuffle distributes a text's leaves across tasks and collapses duplicate rows into a count.
            .groupBy("doc_id", "digest", "place", "text")
            .agg(count("*").alias("copies"))
        )
        return self._with_ids(leaves, leaves.columns)

    def _joined(self, leaves: DataFrame) -> DataFrame:
        tokenizer = self._vocabulary

        @arrow_udf("array<int>")
        def merge_leaves(column: pa.Array) -> pa.Array:
            segments_per_doc = (
                [
                    EncodedSegment(leaf["text"].as_py(), leaf["ids"].values.to_numpy())
                    for leaf in row
                ]
                for row in column
            )
            return pa.array(
                [
                    tree_merge_segments(segments, tokenizer.encode_one).ids
                    for segments in segments_per_doc
                ],
                _TOKEN_IDS_TYPE,
            )

        sorted_leaves = sort_array(collect_list(struct("place", "text", "ids")))
        return (
            leaves.groupBy("doc_id", "digest", "copies")
            .agg(merge_leaves(sorted_leaves).alias("ids"))
            .select("doc_id", "ids", explode(sequence(lit(1), "copies")).alias("copy"))
            .drop("copy")
        )
