"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has an exemplar text, stored as a suffix automaton. A text is greedily parsed into phrases, each the
longest match in the exemplar. A phrase costs the bits needed to encode its position and length, so phrases per byte,
weighted by that cost, estimate the text's cross-entropy. The language with the lowest cross-entropy is predicted.

Automata are bounded in size and built on the executors, one per language. Prediction is a single scan with no shuffle.
"""

import math
import zlib
from itertools import chain, zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchperf.llm.batches import (
    chunk_slices,
    flatten_binary_column,
    sizes_to_offsets,
    indices_within_segments,
    configure_arrow_batch_size,
)
from searchperf.llm.documents import UNDETERMINED_LANGUAGE, sample_per_language
from searchperf.session import materialize

MAX_LANGUAGES = 256

_CHUNK_BYTES = 160
_LENGTH_BITS = 8

# Texts are split into segments of this length for vectorized parsing. Each split adds at most one phrase per language.
SEGMENT_BYTES = 512
_PADDING = 0


class Automaton(NamedTuple):
    """Suffix automaton transitions for one language's exemplar text. State 0 is the initial state."""

    lang: str
    exemplar_bytes: int
    transitions: bytes

    @property
    def bits_per_phrase(self) -> float:
        return math.log2(self.exemplar_bytes) + _LENGTH_BITS


def train_language_model(
    labelled_docs: DataFrame, max_documents: int = 400, exemplar_bytes: int = 1 << 16
) -> Broadcast:
    """Train one automaton per `lang` on the `text` of labelled rows.

    Each exemplar contains at most `exemplar_bytes`, sampled from across at most `max_documents` distinct texts in its
    language, and its automaton uses at most 36 bytes per exemplar byte. Rows with no language or no letters are
    ignored; if no rows remain, the model is empty.
    """

    def build_automaton(texts: pa.Table) -> pa.Table:
        exemplar = _build_exemplar(texts["text"].combine_chunks(), exemplar_bytes)
        automaton = Automaton(
            texts["lang"][0].as_py(),
            len(exemplar),
            build_suffix_automaton(exemplar).tobytes(),
        )
        return pa.Table.from_pylist([automaton._asdict()])

    configure_arrow_batch_size(labelled_docs.sparkSession)
    # No text can contribute more than a full exemplar, so take a substring of that length to bound task memory.
    start = (
        F.pmod(
            F.xxhash64("text"), F.greatest(F.length("text") - exemplar_bytes, F.lit(1))
        ).cast("int")
        + 1
    )
    excerpt = F.substring("text", start, exemplar_bytes)
    sample = materialize(
        sample_per_language(labelled_docs, max_documents).withColumn("text", excerpt),
        "labelled-texts",
    )
    if sample.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    automata = sample.groupBy("lang").applyInArrow(
        build_automaton, "lang string, exemplar_bytes long, transitions binary"
    )
    return labelled_docs.sparkSession.sparkContext.broadcast(
        sorted(map(tuple, automata.collect()))
    )


def predict_language(text: Column, model: Broadcast) -> Column:
    """Predict the whole text's language as a struct of `lang_pred`, confidence `score` (0 to 1) and `bits_per_byte`.

    Ties are broken by language name, ascending. If the text is null or has no letters, or the model is empty, the
    result is `und` with a score of 0 and null entropy.
    """

    @F.arrow_udf("lang_pred string, score double, bits_per_byte double")
    def cross_parse(texts: pa.Array) -> pa.Array:
        automata = [Automaton(*fields) for fields in model.value]
        return pa.concat_arrays(
            [_predict(texts[row_slice], automata) for row_slice in chunk_slices(texts)]
        )

    return cross_parse(F.make_valid_utf8(text))


def filter_by_language_score(
    docs: DataFrame, model: Broadcast, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose language score is at least `min_score`, which must be positive. All columns are preserved.

    The filter depends only on the text, so null and duplicate ids get no special handling. Null and empty texts are
    dropped, and empty input returns no rows.
    """
    return docs.where(predict_language(F.col("text"), model)["score"] >= min_score)


def build_suffix_automaton(exemplar: bytes) -> np.ndarray:
    """Return (state, byte, next state) rows of the minimal automaton whose paths match the substrings of `exemplar`."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last_state = 0
    for symbol in exemplar:
        state, new_state = last_state, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[last_state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = new_state
            state = suffix_links[state]
        if state >= 0:
            target = suffix_links[new_state] = transitions[state][symbol]
            if max_lengths[target] != max_lengths[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                suffix_links.append(suffix_links[target])
                max_lengths.append(max_lengths[state] + 1)
                suffix_links[target] = suffix_links[new_state] = clone
                while state >= 0 and transitions[state].get(symbol) == target:
                    transitions[state][symbol] = clone
                    state = suffix_links[state]
        last_state = new_state
    return np.array(
        [
            (state, *edge)
            for state, edges in enumerate(transitions)
            for edge in edges.items()
        ],
        np.int32,
    )


def count_phrases(texts: pa.Array, automata: list[Automaton]) -> np.ndarray:
    """Return a matrix of phrase counts with one row per text and one column per automaton."""
    data, offsets = flatten_binary_column(texts, np.uint8)
    sizes = np.diff(offsets)
    segments_per_text = np.maximum(1, -(-sizes // SEGMENT_BYTES))
    remaining_bytes = np.repeat(
        sizes, segments_per_text
    ) - SEGMENT_BYTES * indices_within_segments(segments_per_text)
    segments = np.full((len(remaining_bytes), SEGMENT_BYTES), _PADDING, np.uint8)
    segments[np.arange(SEGMENT_BYTES) < remaining_bytes[:, None]] = data
    symbols_by_position = np.ascontiguousarray(segments.T)
    phrase_counts = np.column_stack(
        [
            _count_greedy_phrases(symbols_by_position, automaton)
            for automaton in automata
        ]
    )
    return np.add.reduceat(phrase_counts, sizes_to_offsets(segments_per_text)[:-1])


def _count_greedy_phrases(
    symbols_by_position: np.ndarray, automaton: Automaton
) -> np.ndarray:
    table, column_by_byte = _build_transition_table(automaton)
    row_offsets = np.full(
        symbols_by_position.shape[1], table.size - table.shape[1], np.int32
    )
    phrase_counts = np.zeros_like(row_offsets)
    for symbols in symbols_by_position:
        entries = table.take(row_offsets + column_by_byte.take(symbols))
        phrase_counts += entries & 1
        row_offsets = entries >> 1
    return phrase_counts


def _build_transition_table(automaton: Automaton) -> tuple[np.ndarray, np.ndarray]:
    """Return a transition table indexed by state and byte, and the mapping from byte to column.

    Each entry is twice the offset of the next state's row, plus 1 if the byte ends the match and starts a new phrase.
    The last row is a reset state with no match to extend: parsing starts there and returns there after an unknown byte.
    """
    states, symbols, targets = (
        np.frombuffer(automaton.transitions, np.int32).reshape(-1, 3).T
    )
    alphabet = symbols[states == 0]
    unknown_column = len(alphabet)
    padding_column = len(alphabet) + 1
    width = len(alphabet) + 2
    column_by_byte = np.full(256, unknown_column, np.int32)
    column_by_byte[alphabet] = np.arange(len(alphabet))
    column_by_byte[_PADDING] = padding_column
    reset_state = targets.max() + 1
    table = np.empty((reset_state + 1, width), np.int32)
    table[:] = [
        *(2 * width * targets[states == 0] + 1),
        2 * width * reset_state + 1,
        2 * width * reset_state,
    ]
    table[states, column_by_byte[symbols]] = 2 * width * targets
    return table, column_by_byte


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and collapse the separators between words into a single space."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts.fill_null("")), r"[^\pL\pM]{2,}|[^\pL\pM ]", " "
    )


def _build_exemplar(texts: pa.Array, max_bytes: int) -> bytes:
    """Concatenate deduplicated chunks, taken round-robin from the texts so that long texts don't dominate."""
    chunks_by_text = [
        sorted(
            (
                text[start : start + _CHUNK_BYTES]
                for start in range(0, len(text), _CHUNK_BYTES)
            ),
            key=zlib.crc32,
        )
        for text in sorted(_normalize_texts(texts).cast(pa.binary()).to_pylist())
    ]
    unique_chunks = dict.fromkeys(
        filter(None, chain.from_iterable(zip_longest(*chunks_by_text)))
    )
    return b" ".join(unique_chunks)[:max_bytes]


def _predict(texts: pa.Array, automata: list[Automaton]) -> pa.StructArray:
    languages = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
    scores = np.zeros(len(texts))
    entropies = np.full(len(texts), np.nan)
    normalized = _normalize_texts(texts)
    valid_indices = np.flatnonzero(pc.match_substring_regex(normalized, r"\pL"))
    if automata and len(valid_indices):
        normalized = normalized.take(valid_indices)
        phrase_costs = np.array([automaton.bits_per_phrase for automaton in automata])
        bits = count_phrases(normalized, automata) * phrase_costs
        min_bits = bits.min(axis=1)
        languages[valid_indices] = [
            automata[best_index].lang for best_index in bits.argmin(axis=1)
        ]
        # Each extra phrase relative to the best language divides a language's odds by e.
        scores[valid_indices] = 1 / np.exp(
            (min_bits[:, None] - bits) / phrase_costs.mean()
        ).sum(axis=1)
        entropies[valid_indices] = min_bits / pc.binary_length(normalized).to_numpy()
    fields = [
        pa.array(languages, pa.string()),
        pa.array(scores),
        pa.array(entropies, from_pandas=True),
    ]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "bits_per_byte"])
