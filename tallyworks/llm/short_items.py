"""Exact whole-word matching for benchmark items that are too short for edit-distance matching."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable

import ahocorasick

# A match on fewer words is as likely to be coincidence as contamination.
MIN_DISTINCTIVE_WORDS = 3

# Scripts that are written without spaces: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
_UNSPACED_SCRIPTS = re.compile("[฀-໿က-႟ក-៿぀-ヿ㐀-鿿\U00020000-\U00033fff]")


class ShortItemMatcher:
    """Aho-Corasick matcher over normalized benchmark items, given as (id, text) pairs."""

    def __init__(self, items: Iterable[tuple[int | None, str]]):
        ids_by_pattern = defaultdict(list)
        for item_id, text in items:
            ids_by_pattern[_pad_words(text)].append(item_id)
        self._automaton = ahocorasick.Automaton()
        for pattern, ids in ids_by_pattern.items():
            self._automaton.add_word(
                pattern, (tuple(ids), len(pattern.split()) >= MIN_DISTINCTIVE_WORDS)
            )
        self._automaton.make_automaton()

    def hits(self, text: str) -> tuple[list, list]:
        """Return the ids of distinctive matches and of all matches in a normalized text."""
        matches = {value for _, value in self._automaton.iter(_pad_words(text))}
        distinctive_ids = [
            item_id
            for ids, is_distinctive in matches
            if is_distinctive
            for item_id in ids
        ]
        return distinctive_ids, [item_id for ids, _ in matches for item_id in ids]


def _pad_words(text: str) -> str:
    """Surround each word with spaces. In unspaced scripts, each character counts as a word."""
    return " ".join(["", *_UNSPACED_SCRIPTS.sub(r" \g<0> ", text).split(), ""])
