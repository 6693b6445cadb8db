"""Deobfuscate leetspeak, spaced-out letters and repeated letters using a noisy channel model.

Each word that looks obfuscated is expanded into a lattice, in which every run of identical characters has candidate
decodings with associated edit costs. Viterbi decoding selects the most likely path given these costs and a character
n-gram model of the corpus. Other words are not decoded.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import permutations
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from musterroll.llm.documents import text_or_empty
from musterroll.llm.viterbi import NGRAM_ORDER, NUM_SYMBOLS, Readings, find_best_paths
from musterroll.llm.workers import (
    distributed_bincount,
    slice_by_bytes,
    text_function,
    get_utf8_buffers,
)

# Maps each digit or symbol to the letters it can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "+": "t",
    "!": "il",
    "|": "il",
}
SEPARATORS = " .-_*"

# Channel model costs, as negative log probabilities.
SUBSTITUTION_COST = 1.0
SYMBOL_IN_WORD_COST = 11.0
SYMBOL_BESIDE_WORD_COST = 7.0
EXTRA_SYMBOL_COST = 1.0
DOUBLING_COST = 8.0
STRETCHING_COST = 1.0
RESPELLED_REPEAT_COST = 7.0
JOINING_COST = 2.0
BREAK_IN_SPELLING_COST = 6.0

_SMOOTHING = 2.0
# a-z map to symbols 1-26, non-ASCII characters to 27-31 by their final byte, and everything else to 0 (word boundary).
_BYTE_TO_SYMBOL = bytes(
    27 + byte % 5 if byte >= 0x80 else ascii_lowercase.find(chr(byte)) + 1
    for byte in range(256)
)
_LEADING_BYTES = bytes(range(0xC0, 0x100))

_GLYPH_PATTERN = r"(?:[^\W_]|[@$+]|[!|](?=[.\-_*]?(?:[^\W_]|[@$+])))"
_SPELLED_OUT_PATTERN = re.compile(
    rf"{_GLYPH_PATTERN}(?:[ .\-_*]{_GLYPH_PATTERN}){{2,}}(?!{_GLYPH_PATTERN})"
)
_SPAN_PATTERN = re.compile(
    rf"({_SPELLED_OUT_PATTERN.pattern}|{_GLYPH_PATTERN}++(?:[.\-_*]{_GLYPH_PATTERN}++)*+)"
)
_REPEATED_CHAR_PATTERN = re.compile(r"(\w)\1\1")
# Prefilter, evaluated in Arrow: a line with no match and no tripled letter contains no obfuscated word.
_OBFUSCATION_PATTERN = (
    r"[\pN@$+]|[!|][.\-_*]?\pL|\pL[.\-_*]\pL|(^|\PL)\pL \pL \pL(\PL|$)"
)
# For each ASCII character, a bitmask of the letters a-z that it can represent.
_LETTER_BITS = np.array(
    [
        sum(
            1 << bit
            for bit, letter in enumerate(ascii_lowercase)
            if letter in LEETSPEAK.get(char, char)
        )
        for char in map(chr, range(128))
    ]
)
_DECODE_BATCH_BYTES = 1 << 18


@dataclass
class CharacterModel:
    """Character n-gram language model.

    ``costs`` is a flat array of the negative log probability of each symbol given the previous three.
    """

    costs: np.ndarray = field(repr=False)

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts and decode their obfuscated words."""
        lines_per_text = pc.split_pattern(pc.utf8_lower(texts), "\n")
        lines = lines_per_text.flatten()
        is_candidate = _flag_candidate_lines(lines)
        if is_candidate.true_count:
            restored = self.restore_words(
                "\n".join(lines.filter(is_candidate).to_pylist())
            ).split("\n")
            lines = pc.replace_with_mask(
                lines, is_candidate, pa.array(restored, pa.string())
            )
        return pc.binary_join(
            pa.ListArray.from_arrays(lines_per_text.offsets, lines), "\n"
        )

    def restore_words(self, text: str) -> str:
        """Decode the obfuscated words in a lowercase text. Each distinct word is decoded only once."""
        parts = _SPAN_PATTERN.split(text)
        spans = list(filter(_is_obfuscated, set(parts[1::2])))
        decodings = {}
        for batch_slice in (
            slice_by_bytes(pa.array(spans), _DECODE_BATCH_BYTES) if spans else ()
        ):
            decodings.update(
                zip(
                    spans[batch_slice],
                    self.best_readings(spans[batch_slice]),
                    strict=True,
                )
            )
        parts[1::2] = map(decodings.get, parts[1::2], parts[1::2])
        return "".join(parts)

    def best_readings(self, spans: Sequence[str]) -> list[str]:
        """Return the Viterbi decoding of each span. Candidates are generated once per distinct run type."""
        code_points = _to_code_points("\n".join([*spans, ""]))
        run_starts = np.flatnonzero(np.diff(code_points, prepend=-1))
        run_chars = code_points[run_starts]
        is_end = code_points[run_starts] == ord("\n")
        letter_bits = _LETTER_BITS.take(run_chars, mode="clip")
        spelled_out = np.array(
            [bool(_SPELLED_OUT_PATTERN.fullmatch(span)) for span in spans]
        )[np.cumsum(is_end) - is_end]
        within_word = ~(np.roll(is_end, 1) | np.roll(is_end, -1))
        may_repeat = letter_bits & np.roll(letter_bits, 1) > 0
        features = (
            run_chars,
            np.diff(run_starts, append=len(code_points)),
            within_word,
            spelled_out,
            may_repeat,
        )
        run_types = np.ravel_multi_index(
            features, [int(feature.max()) + 1 for feature in features]
        )
        _, first_indices, run_types = np.unique(
            run_types, return_index=True, return_inverse=True
        )

        type_features = zip(
            *(feature[first_indices].tolist() for feature in features), strict=True
        )
        candidates = [
            get_candidate_decodings(chr(code) * length, *flags)
            for code, length, *flags in type_features
        ]
        texts = [text for options in candidates for text in options]
        counts = np.array([len(options) for options in candidates])
        # Beyond its first few characters, the cost of a long run is independent of the preceding context.
        tail_costs = (
            (
                self.read(self.read(0, text[:NGRAM_ORDER])[0], text[NGRAM_ORDER:])[1]
                if text[NGRAM_ORDER:]
                else 0
            )
            for text in texts
        )
        fixed_costs = np.add(
            [cost for options in candidates for cost in options.values()],
            list(tail_costs),
        )
        decodings = Readings.of(
            [_to_symbols(text[:NGRAM_ORDER]) for text in texts], fixed_costs
        )
        best_paths = find_best_paths(
            self.costs,
            decodings,
            (np.cumsum(counts) - counts)[run_types],
            counts[run_types],
            is_end,
        )
        return "".join(np.array(texts, object)[best_paths].tolist()).split("\n")[:-1]

    def read(self, context: int, text: str) -> tuple[int, float]:
        """Score ``text`` starting from ``context``, and return the final context and the total cost."""
        cost = 0.0
        for symbol in _to_symbols(text):
            if symbol or context:
                ngram_id = context * NUM_SYMBOLS + symbol
                cost += self.costs.item(ngram_id)
                context = ngram_id % NUM_SYMBOLS ** (NGRAM_ORDER - 1) if symbol else 0
        return context, cost


def get_candidate_decodings(
    run: str, within_word: bool, spelled_out: bool, may_repeat: bool
) -> dict[str, float]:
    """Return the candidate decodings of a run of identical characters, mapped to their costs.

    ``may_repeat`` indicates that the run can represent the same letter as the previous run.
    """
    if run[0] in SEPARATORS:
        return (
            {"": 0.0, run: BREAK_IN_SPELLING_COST}
            if spelled_out
            else {"": JOINING_COST, run: 0.0}
        )
    if run.isalpha():
        decodings = _get_repeat_decodings(run[0], len(run), 0.0) | {run: 0.0}
    else:
        letters = LEETSPEAK.get(run[0], "")
        literal_cost = SYMBOL_IN_WORD_COST if within_word else SYMBOL_BESIDE_WORD_COST
        decodings = {run: literal_cost + (len(run) - 1) * EXTRA_SYMBOL_COST}
        for letter in letters:
            decodings |= _get_repeat_decodings(letter, len(run), SUBSTITUTION_COST)
        if len(run) == 2:
            decodings |= dict.fromkeys(
                map("".join, permutations(letters, 2)), 2 * SUBSTITUTION_COST
            )
    return decodings | {"": RESPELLED_REPEAT_COST} if may_repeat else decodings


def _is_obfuscated(span: str) -> bool:
    return (
        bool(_REPEATED_CHAR_PATTERN.search(span))
        if span.isalpha()
        else any(map(str.isalpha, span))
    )


def _flag_candidate_lines(lines: pa.Array) -> pa.Array:
    """Return a boolean mask of the lines that may contain an obfuscated word."""
    is_candidate = pc.match_substring_regex(lines, _OBFUSCATION_PATTERN).to_numpy(
        zero_copy_only=False
    )
    codes = _to_code_points(get_utf8_buffers(lines)[0].tobytes().decode())
    repeat_starts = np.flatnonzero(
        (codes[2:] == codes[1:-1]) & (codes[2:] == codes[:-2]) & (codes[2:] >= ord("a"))
    )
    is_candidate[
        np.cumsum(pc.utf8_length(lines).to_numpy()).searchsorted(repeat_starts, "right")
    ] = True
    return pa.array(is_candidate)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def _to_symbols(text: str) -> bytes:
    return text.encode().translate(_BYTE_TO_SYMBOL, _LEADING_BYTES)


def _get_repeat_decodings(
    letter: str, run_length: int, cost: float
) -> dict[str, float]:
    if run_length > 2:
        return {letter: cost + STRETCHING_COST, 2 * letter: cost + STRETCHING_COST}
    return {letter: cost + DOUBLING_COST, run_length * letter: cost}


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a character n-gram model on the corpus, smoothing each order with the next lower order."""
    counts = distributed_bincount(
        docs.select(text_or_empty().alias("text")),
        _extract_char_ngrams,
        NUM_SYMBOLS**NGRAM_ORDER,
    ).reshape((NUM_SYMBOLS,) * NGRAM_ORDER)
    probabilities = np.full(NUM_SYMBOLS, 1 / NUM_SYMBOLS)
    for num_summed_axes in reversed(range(NGRAM_ORDER)):
        marginals = counts.sum(axis=tuple(range(num_summed_axes)))
        probabilities = (marginals + _SMOOTHING * probabilities) / (
            marginals.sum(axis=-1, keepdims=True) + _SMOOTHING
        )
    return CharacterModel(-np.log(probabilities).astype(np.float32).ravel())


def _extract_char_ngrams(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    content, _ = get_utf8_buffers(
        pc.binary_join_element_wise(
            pc.utf8_lower(batch["text"].cast(pa.string())), "", " "
        )
    )
    symbols = np.frombuffer(
        bytes(NGRAM_ORDER)
        + content.tobytes().translate(_BYTE_TO_SYMBOL, _LEADING_BYTES),
        np.uint8,
    )
    ngram_ids = symbols[NGRAM_ORDER:].astype(np.int32)
    in_word = True
    for lag in range(1, NGRAM_ORDER):
        lagged_symbols = symbols[NGRAM_ORDER - lag : -lag] * in_word
        ngram_ids += lagged_symbols * np.int32(NUM_SYMBOLS**lag)
        in_word = lagged_symbols > 0
    yield ngram_ids[ngram_ids > 0].astype(np.int64)


def deobfuscate(spark: SparkSession, text: Column, model: CharacterModel) -> Column:
    """Lowercase a text column and decode its obfuscated words. The column must not contain nulls."""
    broadcast_model = spark.sparkContext.broadcast(model)
    return text_function(
        spark, lambda texts: broadcast_model.value.restore(texts), "string"
    )(text)
