"""Noisy-channel deobfuscation: recover the most likely text given the language model and the observed spelling.

Each observed character has several candidates: itself, a letter it resembles, or a deletion if it is padding or a
repeat. Viterbi search finds the lowest-cost path through that lattice. Text with a single plausible path decodes to
itself, so only spans containing an ambiguous character are searched.
"""

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowferry.llm.arrays import sizes_to_offsets
from rowferry.llm.character_model import (
    BITS,
    CELLS,
    DIGIT,
    FIRST_LETTER,
    FIRST_OTHER,
    GAP,
    ORDER,
    ngram_cell_indices,
    code_points,
    char_to_symbol,
    code_points_to_symbols,
)

# Substitutes for Latin letters: leetspeak, then Cyrillic and Greek homoglyphs.
CHAR_SUBSTITUTIONS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "gb",
        "7": "t",
        "8": "b",
        "9": "g",
    },
    **{"@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e"},
    **{
        "а": "a",
        "е": "e",
        "і": "i",
        "о": "o",
        "р": "p",
        "с": "c",
        "ѕ": "s",
        "у": "y",
        "х": "x",
        "ο": "o",
    },
}
# Characters inserted between the letters of a word; the last four are invisible.
PADDING_CHARS = " .-_*~/\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"

# Channel costs, in nats. The repeat cost applies to a whole run, regardless of its length.
_SUBSTITUTION_COST = 1.5
_PADDING_COST = 0.7
_REPEAT_COST = 6.0
# The model groups digits, punctuation and other letters outside a-z into classes; this is the cost of one member.
_CLASS_MEMBER_COST = math.log(10)

# Many adjacent words are also plausible as one word, so a space is ambiguous only if removing it saves this much.
_SPLIT_COST = 6.0

_BEAM_THRESHOLD = 12.0
_CONTEXTS = CELLS >> BITS
_MARGIN = "\n" * (ORDER + 1)
_REST_OF_WORD = re.compile(r"[^\x00- ]*")


class Decoder:
    """Deobfuscates texts using a character model from `fit_character_model`."""

    def __init__(self, costs: np.ndarray):
        # Once a word has ended, further punctuation and whitespace carry no information about its spelling.
        self._costs = np.where(np.arange(CELLS) % (1 << 2 * BITS) == GAP, 0, costs)
        self._cost_of = memoryview(self._costs)
        self._decode_cached = lru_cache(1 << 16)(self.decode)
        self._is_stand_in = _build_membership_table(CHAR_SUBSTITUTIONS)
        self._is_padding = _build_membership_table(PADDING_CHARS)

    def restore(self, texts: pa.Array) -> list[str]:
        """Return the most likely deobfuscated form of each text, in lower case."""
        restored = pc.utf8_lower(texts).to_pylist()
        joined = _MARGIN.join(["", *restored, ""])
        codes = code_points(joined)
        text_offsets = sizes_to_offsets(
            [len(text) + len(_MARGIN) for text in restored]
        ) + len(_MARGIN)
        ambiguous_idx = self._doubtful_places(codes)
        whitespace_idx = np.flatnonzero(codes <= ord(" "))
        word_starts = (
            whitespace_idx[np.searchsorted(whitespace_idx, ambiguous_idx) - 1] + 1
        )
        bounds = np.searchsorted(ambiguous_idx, text_offsets)
        for row in np.flatnonzero(np.diff(bounds)).tolist():
            in_row = slice(bounds[row], bounds[row + 1])
            text, offset, parts, cursor = restored[row], text_offsets[row], [], 0
            for start, end in _ambiguous_spans(
                text, word_starts[in_row] - offset, ambiguous_idx[in_row] - offset
            ):
                prefix = text[max(start - ORDER + 1, 0) : start]
                parts += [
                    text[cursor:start],
                    self._decode_cached(prefix, text[start:end]),
                ]
                cursor = end
            restored[row] = "".join([*parts, text[cursor:]])
        return restored

    def decode(self, prefix: str, written: str) -> str:
        """Return the lowest-cost decoding of `written`, which follows `prefix` and ends at a word boundary."""
        context = 0
        for character in prefix:
            context = (context << BITS | char_to_symbol(character)) % _CONTEXTS
        # Map each context to its best (cost, path), with the path stored as a linked list in reverse order.
        paths: dict[int, tuple[float, tuple]] = {context: (0.0, ())}
        for candidates in _build_lattice(written):
            next_paths: dict[int, tuple[float, tuple]] = {}
            for candidate, channel_cost in candidates:
                symbol = char_to_symbol(candidate) if candidate else None
                for context, (cost, path) in paths.items():
                    cost += channel_cost
                    if candidate:
                        cell = context << BITS | symbol
                        context, cost, path = (
                            cell % _CONTEXTS,
                            cost + self._cost_of[cell],
                            (candidate, path),
                        )
                    if context not in next_paths or cost < next_paths[context][0]:
                        next_paths[context] = cost, path
            beam_cutoff = min(cost for cost, _ in next_paths.values()) + _BEAM_THRESHOLD
            paths = {
                context: entry
                for context, entry in next_paths.items()
                if entry[0] <= beam_cutoff
            }
        _, path = paths[
            min(
                paths,
                key=lambda context: paths[context][0]
                + self._cost_of[context << BITS | GAP],
            )
        ]
        reversed_chars = []
        while path:
            candidate, path = path
            reversed_chars.append(candidate)
        return "".join(reversed(reversed_chars))

    def _doubtful_places(self, codes: np.ndarray) -> np.ndarray:
        """Return positions flagged by `_is_doubtful`, treating a padding run as one character (a space if present)."""
        is_padding = self._is_padding[codes]
        run_starts = np.flatnonzero(~(is_padding & np.roll(is_padding, 1)))
        is_ambiguous = self._is_doubtful(np.minimum.reduceat(codes, run_starts))
        return np.flatnonzero(
            np.repeat(is_ambiguous, np.diff(run_starts, append=len(codes)))
        )

    def _is_doubtful(self, codes: np.ndarray) -> np.ndarray:
        """Flag substitutes outside numbers, padding in words (even spelt-out or split ones), and unlikely repeats."""
        symbols = code_points_to_symbols(codes)
        is_letter = symbols >= FIRST_LETTER
        is_substitute = self._is_stand_in[codes]
        is_padding = self._is_padding[codes]
        is_latin = is_letter & (symbols < FIRST_OTHER)
        is_word_char = is_letter | is_substitute
        is_inner_padding = (
            is_padding & np.roll(is_word_char, 1) & np.roll(is_word_char, -1)
        )
        between_single_chars = (
            is_inner_padding & ~np.roll(is_word_char, 2) & ~np.roll(is_word_char, -2)
        )
        next_to_letter = np.roll(is_letter, 1) | np.roll(is_letter, -1)
        is_repeat = is_letter & (codes == np.roll(codes, 1))
        is_number = (symbols == DIGIT) & np.roll(symbols == DIGIT, 1)
        is_ambiguous = (
            is_substitute
            & (
                np.roll(is_latin, 1)
                | np.roll(is_latin, -1)
                | np.roll(is_substitute, 1) & ~is_number
            )
            | is_inner_padding & next_to_letter & (codes != ord(" "))
            | between_single_chars
            & (
                next_to_letter
                | np.roll(next_to_letter, 2)
                | np.roll(next_to_letter, -2)
            )
            & (np.roll(between_single_chars, 2) | np.roll(between_single_chars, -2))
            | is_repeat & np.roll(is_repeat, 1)
        )
        # Spaces and double letters are very common, so compare the costs of keeping and dropping them in bulk.
        for mask, min_saving in (
            (is_repeat, _REPEAT_COST),
            (is_inner_padding & next_to_letter, _SPLIT_COST),
        ):
            positions = np.flatnonzero(mask)
            windows = symbols[positions[:, None] + np.arange(1 - ORDER, ORDER)]
            paths = windows, np.delete(windows, ORDER - 1, 1)
            keep_cost, drop_cost = (
                self._costs[ngram_cell_indices(path)].sum(axis=1) for path in paths
            )
            is_ambiguous[positions[drop_cost + min_saving < keep_cost]] = True
        return is_ambiguous


def _build_membership_table(characters: str | dict) -> np.ndarray:
    table = np.zeros(0x110000, bool)
    table[list(map(ord, characters))] = True
    return table


def _ambiguous_spans(
    text: str, word_starts: np.ndarray, positions: np.ndarray
) -> list[list[int]]:
    """Return the word spans around the ambiguous `positions`; an ambiguous space merges the two adjacent words."""
    spans: list[list[int]] = []
    for start, position in zip(word_starts.tolist(), positions.tolist()):
        if not spans or start > spans[-1][1]:
            spans.append([start, start])
        if position >= spans[-1][1]:
            spans[-1][1] = _REST_OF_WORD.match(text, position + 1).end()
    return spans


def _build_lattice(written: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the (candidate, channel cost) pairs for each character."""
    run_lengths = (len(list(run)) for _, run in groupby(written))
    repeats = (
        size - 1 if offset else 0 for size in run_lengths for offset in range(size)
    )
    for position, (character, repeats_in_run) in enumerate(zip(written, repeats)):
        has_own_symbol = (
            character == " " or FIRST_LETTER <= char_to_symbol(character) < FIRST_OTHER
        )
        candidates = [
            (character, 0.0 if has_own_symbol or repeats_in_run else _CLASS_MEMBER_COST)
        ]
        candidates += [
            (letter, _SUBSTITUTION_COST)
            for letter in CHAR_SUBSTITUTIONS.get(character, "")
        ]
        if character in PADDING_CHARS and 0 < position < len(written) - 1:
            candidates.append(("", _PADDING_COST))
        elif repeats_in_run and (
            character.isalpha() or character in CHAR_SUBSTITUTIONS
        ):
            candidates.append(("", _REPEAT_COST / repeats_in_run))
        yield candidates
