"""License notices inside documents: winnowed fingerprints, then banded alignment.

Templates and texts are compared as lower-case words of letters and digits. The
templates' winnowed word triples form an inverted index, which every task holds
(it is as large as the templates). A text's own winnowed triples look up
candidate places. In short templates a few changed words can break every triple,
so these are also looked up by single words, one more than may be missing. There the text is aligned with the template, a few words to
either side of the diagonal; changed, missing and extra words lower the coverage
but do not hide the notice. Of overlapping matches the best one counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.word_ids import ragged
from folio.llm.words import Words, split_words, text_pieces, windows

#: Short notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-2.0-only": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
_GNU = (
    "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by "
    "the Free Software Foundation; {2}."
)
_LATER = "either version {} of the License, or (at your option) any later version"
_CREATIVE_COMMONS = "This work is licensed under a Creative Commons {} 4.0 International License."
#: Standard headers by SPDX identifier, as source files and web pages carry them.
HEADERS = {
    "AGPL-3.0-only": _GNU.format("program", "Affero General Public License", "version 3 of the License"),
    "AGPL-3.0-or-later": _GNU.format("program", "Affero General Public License", _LATER.format("3")),
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
    "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on "
    'an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
    "specific language governing permissions and limitations under the License.",
    "CC-BY-4.0": _CREATIVE_COMMONS.format("Attribution"),
    "CC-BY-NC-4.0": _CREATIVE_COMMONS.format("Attribution-NonCommercial"),
    "CC-BY-SA-4.0": _CREATIVE_COMMONS.format("Attribution-ShareAlike"),
    "GPL-2.0-only": _GNU.format("program", "General Public License", "version 2 of the License"),
    "GPL-2.0-or-later": _GNU.format("program", "General Public License", _LATER.format("2")),
    "GPL-3.0-only": _GNU.format("program", "General Public License", "version 3 of the License"),
    "GPL-3.0-or-later": _GNU.format("program", "General Public License", _LATER.format("3")),
    "LGPL-2.1-only": _GNU.format("library", "Lesser General Public License", "version 2.1 of the License"),
    "LGPL-2.1-or-later": _GNU.format("library", "Lesser General Public License", _LATER.format("2.1")),
    "LGPL-3.0-only": _GNU.format("library", "Lesser General Public License", "version 3 of the License"),
    "LGPL-3.0-or-later": _GNU.format("library", "Lesser General Public License", _LATER.format("3")),
    "MPL-2.0": NOTICES["MPL-2.0"] + " If a copy of the MPL was not distributed with this file, You can obtain one at "
    "http://mozilla.org/MPL/2.0/.",
}
GRAM_WORDS = 3
WINNOW = 2  # of so many neighbouring triples at least one is a fingerprint
BAND = 4  # for short templates; long ones gain and lose more words
MOST_BAND = 16
WORDS_PER_HIT = 50  # of a template, for each fingerprint that a candidate must share
SHORT_WORDS = 16  # templates from this length on keep four words in a row at MIN_COVERAGE
MIN_COVERAGE = 0.8
ALIGNED_CELLS = 1 << 21  # words of templates times places near the diagonal that are aligned at once

_FOLD = np.full(256, 32, dtype=np.uint8)
_FOLD[128:] = np.arange(128, 256)
_FOLD[48:58] = np.arange(48, 58)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)


def known_licenses() -> dict[str, list[str]]:
    """Short notices, standard headers and full texts by SPDX identifier."""
    known: dict[str, list[str]] = {}
    full = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in resources.files("folio.llm").joinpath("licenses").iterdir()}
    for texts in (NOTICES, HEADERS, full):
        for name, text in texts.items():
            known.setdefault(name, []).append(text)
    # The conditions alone, without the disclaimer.
    for name in ("BSD-2-Clause", "BSD-3-Clause"):
        known[name].append(full[name].partition("THIS SOFTWARE IS PROVIDED")[0])
    return known


def fingerprints(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed word triples: hashes and the words they start at. Each run of ``WINNOW`` triples gives its least one."""
    grams, runs = windows(words.hashes(), words.first, GRAM_WORDS)
    count = np.diff(runs)
    at = np.arange(len(grams)) + np.repeat(words.first[:-1] - runs[:-1], count)
    if not len(grams):
        return grams, at
    last = np.repeat(runs[1:], count) - 1
    least = np.arange(len(grams))
    for k in range(1, WINNOW):
        other = np.minimum(np.arange(len(grams)) + k, last)
        least = np.where(grams[other] < grams[least], other, least)
    chosen = np.unique(least)
    return grams[chosen], at[chosen]


def align(
    template: np.ndarray, text: np.ndarray, start: np.ndarray, low: np.ndarray, high: np.ndarray, band: int, most_missing: int
) -> np.ndarray:
    """Align ``template`` with the text from each ``start`` on, at most ``band`` words off.

    The words of place i lie in ``text[low[i]:high[i]]``. A changed or missing
    word of the template costs 5, an extra word of the text 1. Returns the
    matched words and the first and last of them (index into ``text``) for each
    place; no matched words if more than ``most_missing`` must be missing.

    Costs are tried in rising order. For each cost and distance from the diagonal
    only the furthest alignment counts, and runs of equal words are passed in one
    step, so the time grows with the differences, not with the template.
    """
    n, width = len(template), 2 * band + 1
    at = (start + np.arange(-band, band + 1)[:, None]) + np.arange(n)[:, None, None]
    same = (at >= low) & (at < high) & (text[np.clip(at, 0, len(text) - 1)] == template[:, None, None])
    # Words from each one on that the text does not hold anywhere near the diagonal: every alignment misses them.
    lost = np.zeros((n + 1, len(start)), dtype=np.int64)
    lost[:n] = np.cumsum(~same.any(axis=1)[::-1], axis=0)[::-1]
    able = np.flatnonzero(lost[0] <= most_missing)
    result = np.zeros((3, len(start)), dtype=np.int64)
    same, lost, start, places = same[:, :, able], lost[:, able], start[able], len(able)
    # For every word of the template, the next one that differs.
    stop = np.full((n + 1, width, places), n, dtype=np.int64)
    stop[:n] = np.where(same, n, np.arange(n)[:, None, None])
    stop = np.minimum.accumulate(stop[::-1])[::-1]
    distance, place = np.ogrid[:width, :places]
    shift, scale = start + distance - band, n + 2

    # An alignment: words of the template behind it and (as the lower part) how few are missing; first and last match.
    none = np.full((3, width, places), -1, dtype=np.int64)
    begun = none.copy()
    begun[0] = scale - 1
    waves, open_places = [begun], np.ones(places, dtype=bool)
    for cost in range(6 * most_missing + width + 1 if places else 0):
        best = waves[-1].copy() if cost == 0 else none.copy()
        if cost:  # an extra word of the text
            best[:, 1:] = waves[-1][:, :-1]
        if cost >= 5:
            before = waves[-5]
            further = (before[0] >= 0) & (before[0] < n * scale)
            changed = np.where(further, before[0] + scale - 1, -1)
            for to, source in ((slice(None), slice(None)), (slice(None, -1), slice(1, None))):
                better = changed[source] > best[0, to]
                best[0, to] = np.where(better, changed[source], best[0, to])
                best[1:, to] = np.where(better, before[1:, source], best[1:, to])
        done, fewest = best[0] // scale, best[0] % scale
        end = np.where(best[0] >= 0, stop[done, distance, place], done)
        ran = end > done
        best[1] = np.where(ran & (best[1] < 0), done + shift, best[1])
        best[2] = np.where(ran, end - 1 + shift, best[2])
        best[0] = np.where((best[0] >= 0) & (scale - 1 - fewest + lost[end, place] <= most_missing), end * scale + fewest, -1)
        top = best[0].argmax(axis=0)
        reached = open_places & (best[0].max(axis=0) >= n * scale)
        if reached.any():
            which = np.flatnonzero(reached)
            code, first, last = best[:, top[which], which]
            result[:, able[which]] = n - (scale - 1 - code % scale), first, last
            open_places &= ~reached
        waves = [*waves[-4:], best]
        if not open_places.any() or max(wave[0].max() for wave in waves) < 0:
            break
    return result


class NoticeIndex:
    """Inverted index of the templates' fingerprints."""

    def __init__(self, notices: Mapping[str, str | Sequence[str]], min_coverage: float = MIN_COVERAGE):
        pairs = [(n, t) for n in sorted(notices) for t in ([notices[n]] if isinstance(notices[n], str) else notices[n])]
        self.names = [name for name, _ in pairs]
        data = [_FOLD[np.frombuffer(text.encode(), dtype=np.uint8)] for _, text in pairs]
        words = split_words(np.concatenate(data), np.concatenate(([0], np.cumsum([len(d) for d in data]))))
        values = words.hashes()
        self.templates = [values[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        if min(len(t) for t in self.templates) < GRAM_WORDS + WINNOW - 1:
            raise ValueError("a notice is too short to be fingerprinted")
        self.band = np.clip(words.count // 16, BAND, MOST_BAND)
        self.least_hits = np.maximum(words.count // WORDS_PER_HIT, 1)
        self.min_coverage = min_coverage
        # The longest words of short templates: of so many at least one is unchanged in every match.
        single = [
            first + np.argsort(first_byte - end_byte, kind="stable")[: int((1 - min_coverage) * n + 1e-9) + 1]
            for first, n in zip(words.first[:-1], words.count, strict=True)
            if n < SHORT_WORDS
            for first_byte, end_byte in [(words.start[first : first + n], words.end[first : first + n])]
        ]
        self.triples = self._inverted(words, *fingerprints(words))
        at = np.concatenate([np.zeros(0, dtype=np.int64), *single])
        self.singles = self._inverted(words, values[at], at)

    @staticmethod
    def _inverted(words: Words, keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
        """Sorted keys, and the template and place in it of each."""
        order = np.argsort(keys, kind="stable")
        template = np.searchsorted(words.first, at[order], side="right") - 1
        return keys[order], template, at[order] - words.first[template]

    @staticmethod
    def _look_up(inverted: tuple[np.ndarray, ...], keys: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Template, word of the text and start of the template there, for every entry that a key of the text meets."""
        known, template, place = inverted
        first, end = np.searchsorted(known, keys), np.searchsorted(known, keys, side="right")
        hit = np.flatnonzero(end > first)
        count = (end - first)[hit]
        entry = np.repeat(first[hit] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        word = np.repeat(at[hit], count)
        return np.stack((template[entry], word, word - place[entry]))

    def search(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple]:
        """Matches in the texts: (text, template, first word, end word, matched words)."""
        words = split_words(_FOLD[data], offsets)
        values, found = words.hashes(), []
        hits = self._look_up(self.triples, *fingerprints(words)), self._look_up(self.singles, values, np.arange(len(values)))
        template, word, start = np.concatenate(hits, axis=1)
        if not len(template):
            return []
        text = np.searchsorted(words.first, word, side="right") - 1
        places = self._places(template, text, start)
        # The largest match of each text so far: matched words, first and end word. Templates come in falling size.
        largest = np.zeros((3, len(offsets) - 1), dtype=np.int64)
        for template in sorted(np.unique(places[0]).tolist(), key=lambda t: -len(self.templates[t])):
            _, text, start = places[:, places[0] == template]
            able = self._can_match(template, values, start, words.first[text], words.first[text + 1])
            able &= ~self._inside(template, start - words.first[text], *largest[:, text])
            text, start = text[able], start[able]
            size, band = len(self.templates[template]), self._reach(template)
            most_missing = int((1 - self.min_coverage) * size + 1e-9)
            together = max(ALIGNED_CELLS // (size * (2 * band + 1)), 1)
            for i in range(0, len(text), together):
                low, high = words.first[text[i : i + together]], words.first[text[i : i + together] + 1]
                matched, begin, last = align(
                    self.templates[template], values, start[i : i + together], low, high, band, most_missing
                )
                good = matched >= size - most_missing
                rows = (text[i : i + together], np.full(len(low), template), begin - low, last + 1 - low, matched)
                for match in zip(*(column[good].tolist() for column in rows), strict=True):
                    found.append(match)
                    if match[4] > largest[0, match[0]]:
                        largest[:, match[0]] = match[4], match[2], match[3]
        return self._best(found)

    def _inside(self, template: int, start: np.ndarray, matched: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Places that only reach words of a larger match than this and all smaller templates can give: that one counts."""
        size, band = len(self.templates[template]), self._reach(template)
        return (matched > size) & (start - band >= begin) & (start + size + band <= end)

    def _reach(self, template: int) -> int:
        """Words to either side of a place that its alignment may use: the band around every start that it stands for."""
        return int(self.band[template] + self.band[template] // 2)

    def _places(self, template: np.ndarray, text: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Places (template, text, start) with enough shared fingerprints inside the band; one stands for all starts near it."""
        least, n_texts = start.min(), text.max() + 1
        width = start.max() - least + 2 * MOST_BAND + 1
        key = np.sort((template * n_texts + text) * width + start - least)
        band = self.band[key // width // n_texts]
        hits = np.searchsorted(key, key + band, side="right") - np.searchsorted(key, key - band)
        key = np.unique(key[hits >= self.least_hits[key // width // n_texts]])
        template, text, start = key // width // n_texts, key // width % n_texts, key % width
        band = self.band[template]
        return np.unique(np.stack((template, text, start // band * band + band // 2 + least)), axis=1)

    def _can_match(self, template: int, values: np.ndarray, start: np.ndarray, low: np.ndarray, high: np.ndarray):
        """Places with enough of the template's words around them, in any order. Only these are worth aligning."""
        size, band = len(self.templates[template]), self._reach(template)
        begin = np.clip(start - band, low, high)
        length = np.clip(start + size + band, low, high) - begin
        known = np.concatenate(([0], np.cumsum(np.isin(values[ragged(begin, length)], self.templates[template]))))
        end = np.cumsum(length)
        return known[end] - known[end - length] >= self.min_coverage * size

    def _best(self, found: list[tuple]) -> list[tuple]:
        """Of overlapping matches in a text, the one with the most matched words, then the largest coverage."""
        found.sort(key=lambda m: (m[0], -m[4], len(self.templates[m[1]]), m[2], m[1]))
        kept: list[tuple] = []
        text, taken = -1, np.zeros(0, dtype=bool)
        for match in found:
            if match[0] != text:
                text, taken = match[0], np.zeros(1 + max(m[3] for m in found if m[0] == match[0]), dtype=bool)
            if not taken[match[2] : match[3]].any():
                taken[match[2] : match[3]] = True
                kept.append(match)
        return kept


def find_notices(
    texts: DataFrame, notices: Mapping[str, str | Sequence[str]] | None = None, id_col: str = "doc_id", text_col: str = "text",
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Find the places in whole texts that hold a license notice, exactly or with small changes.

    Returns one row per match: ``id_col``, license, start_word and end_word (the
    span among the text's words of letters and digits), matched_words and
    coverage (their share of the template). Texts without a match, null and
    empty ones give no row; repeated rows are reported each. ``notices`` maps
    names to one or more templates of four words or more; without it, all
    ``known_licenses`` are looked for.
    """
    notices = known_licenses() if notices is None else notices

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(notices, min_coverage)
        for batch in batches:
            for first, _, data, offsets in text_pieces(batch.column(1)):
                if found := index.search(data, offsets):
                    text, template, start, end, matched = zip(*found, strict=True)
                    sizes = np.array([len(index.templates[t]) for t in template])
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(np.array(text) + first)),
                            pa.array([index.names[t] for t in template]),
                            pa.array(start, pa.int64()),
                            pa.array(end, pa.int64()),
                            pa.array(matched, pa.int64()),
                            pa.array(np.array(matched) / sizes),
                        ],
                        names,
                    )

    names = [id_col, "license", "start_word", "end_word", "matched_words", "coverage"]
    rows = texts.select(F.col(id_col), F.col(text_col))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(
        search,
        f"`{id_col}` {kind}, license string, start_word bigint, end_word bigint, matched_words bigint, coverage double",
    )
