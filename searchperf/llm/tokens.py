"""Distributed tokenization using a tokenizer file from the `tokenizers` library.

In DataFrames, a document's `ids` are stored as binary: little-endian unsigned 32-bit integers.
"""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from searchperf.llm.batches import (
    to_binary_column,
    iter_chunks,
    flatten_binary_column,
    lookup_indices,
    configure_arrow_batch_size,
)
from searchperf.llm.documents import get_document_texts

ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 12 << 20

# Latin and Cyrillic letters that are unchanged by Unicode normalisation and lowercase to a single character.
_PLAIN_WORD = "[A-Za-zÀ-ÖØ-öø-įı-žА-я]+"

# Byte-level models map printable bytes to the same code point, and all other bytes to code points from U+0100 up.
_IS_NON_PRINTABLE_BYTE = np.isin(
    np.arange(256), [*range(0x21), *range(0x7F, 0xA1), 0xAD]
)
_BYTE_CHARACTERS = np.where(
    _IS_NON_PRINTABLE_BYTE, 0xFF + np.cumsum(_IS_NON_PRINTABLE_BYTE), np.arange(256)
).astype("<u2")

# Pre-tokenizer split pattern for BPE vocabularies with end-of-word markers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Two (normalizer, pre-tokenizer) configs in which tokens never cross a word boundary or depend on the following text.
_BYTE_LEVEL = (
    None,
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    },
)
_LOWER_CASE_WORDS = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
)


class TextCodec:
    """Tokenizer wrapper with a per-word cache and no truncation, padding or added special tokens.

    Most words in a corpus are repeats, so a bounded cache is several times faster than calling the library and
    produces the same ids. Tokenizers that aren't known to encode words independently receive whole texts instead.
    """

    def __init__(self, definition: str):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._prepare = _get_word_normalizer(json.loads(definition))
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode_one(self, text: str) -> np.ndarray:
        """Encode a single text with the underlying tokenizer, bypassing the cache."""
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending `end_id` to each text if given."""
        data, text_offsets = flatten_binary_column(texts, np.uint8)
        is_boundary = (
            _find_word_ends(data) if self._prepare else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids_per_word = self._look_up(to_binary_column(data, boundaries))
        ids = ids_per_word.values.to_numpy()
        offsets = ids_per_word.offsets.to_numpy()[
            np.searchsorted(boundaries, text_offsets)
        ]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def decode(self, ids: bytes) -> str:
        """Decode binary token ids to text, including special tokens."""
        return self.tokenizer.decode(
            np.frombuffer(ids, ID_TYPE).tolist(), skip_special_tokens=False
        )

    def _look_up(self, words: pa.Array) -> pa.LargeListArray:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._words, self._ids = (
                column[: len(column) // 4] for column in (self._words, self._ids)
            )
        dict_encoded = words.dictionary_encode()
        cache_indices = lookup_indices(self._words, dict_encoded.dictionary)
        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(new_words.cast(pa.string()))]
        )
        return self._ids.take(cache_indices[dict_encoded.indices.to_numpy()])

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words, passing plain ones directly to the tokenizer's model to avoid most per-call overhead."""
        normalized = (
            self._prepare(words) if self._prepare else pa.repeat("", len(words))
        )
        data, word_offsets = flatten_binary_column(normalized, np.uint8)
        byte_level_text = _BYTE_CHARACTERS[data].tobytes().decode("utf-16-le")
        tokenize_word = self.tokenizer.model.tokenize
        ids = array("I")
        offsets = array("q", [0])
        for i, (start, stop) in enumerate(pairwise(word_offsets.tolist())):
            if start < stop:
                ids.fromlist(
                    [token.id for token in tokenize_word(byte_level_text[start:stop])]
                )
            else:
                ids.fromlist(self.encode_one(words[i].as_py()).tolist())
            offsets.append(len(ids))
        return pa.LargeListArray.from_arrays(
            np.asarray(offsets), np.asarray(ids, ID_TYPE)
        )


def _get_word_normalizer(settings: dict) -> Callable[[pa.Array], pa.Array] | None:
    """Return a function that normalizes plain words and maps all others to an empty string.

    Return None if the tokenizer isn't known to encode words independently.
    """

    def normalize_byte_level(words: pa.Array) -> pa.Array:
        return pc.if_else(
            pc.match_substring_regex(words, f"^ ?{_PLAIN_WORD}$"), words, ""
        )

    def normalize_lower_case(words: pa.Array) -> pa.Array:
        trimmed = pc.ascii_ltrim_whitespace(words)
        return pc.if_else(
            pc.match_substring_regex(trimmed, f"^{_PLAIN_WORD}$"),
            pc.utf8_lower(trimmed),
            "",
        )

    has_simple_added_tokens = all(
        re.fullmatch("<[A-Za-z<|>]+", token["content"])
        and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
        for token in settings["added_tokens"]
    )
    if settings["model"].get("dropout") or not has_simple_added_tokens:
        return None
    pipeline = (settings["normalizer"], settings["pre_tokenizer"])
    return (
        normalize_byte_level
        if pipeline == _BYTE_LEVEL
        else normalize_lower_case if pipeline == _LOWER_CASE_WORDS else None
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets in UTF-8 bytes that are guaranteed word boundaries.

    A word ends before a space or newline that follows a visible ASCII character or a two-byte character from U+00C0 up,
    and between an ASCII letter and a digit or common punctuation.
    """
    is_end = np.zeros(len(data) + 1, bool)
    lead_byte = data[:-2]
    prev_byte = data[1:-1]
    next_byte = data[2:]
    is_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    is_letter = (prev_byte | 0x20) - ord("a") < 26
    is_end[2:-1] = is_visible & ((next_byte == ord(" ")) | (next_byte == ord("\n")))
    is_end[2:-1] |= is_letter & (next_byte < ord("<"))
    return is_end


def broadcast_codec(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], TextCodec]:
    """Broadcast a tokenizer file and return a codec getter for tasks. Only the driver needs access to the file.

    The codec is stored in the broadcast value, so a worker's tasks share one cache, which is freed when the job ends.
    """
    configure_arrow_batch_size(spark)
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def get_codec() -> TextCodec:
        if "codec" not in broadcast.value:
            broadcast.value["codec"] = TextCodec(broadcast.value["definition"])
        return broadcast.value["codec"]

    return get_codec


def narrowest_id_type(tokenizer_path: str, end_id: int) -> np.dtype:
    """Return uint16 if it can hold `end_id` and every id in the vocabulary, otherwise `ID_TYPE`."""
    max_id = max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values())
    return np.dtype("<u2") if max_id < 1 << 16 else ID_TYPE


def tokenize(
    docs: DataFrame, tokenizer_path: str, end_id: int, id_type: np.dtype = ID_TYPE
) -> DataFrame:
    """Tokenize each document into (doc_id, ids), appending `end_id`. Null or empty text yields only `end_id`."""
    get_codec = broadcast_codec(docs.sparkSession, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            ids, offsets = get_codec().encode(chunk["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "ids": to_binary_column(ids.astype(id_type), offsets),
                }
            )

    return get_document_texts(docs).mapInArrow(
        encode_batches, "doc_id long, ids binary"
    )
