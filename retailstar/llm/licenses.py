"""Licence notices in documents, by Dice coefficient over word bigrams."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from retailstar.llm.words import SYMBOLS, distinct, hash_words, slices, window_hashes

#: Usual short notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}


#: Full texts and standard file headers: <SPDX identifier>[.header].txt.
TEXTS = Path(__file__).with_name("license_texts")


def usual_notices() -> list[tuple[str, str]]:
    """SPDX identifier and text of all short notices, file headers and full texts."""
    files = [(x.stem.removesuffix(".header"), x.read_text(encoding="utf-8")) for x in TEXTS.glob("*.txt")]
    return sorted([*NOTICES.items(), *files])


class _Template(NamedTuple):
    name: str
    grams: np.ndarray  # distinct word bigrams, sorted
    reach: int  # most bigrams of a window


def _template(name: str, text: str, share: float) -> _Template:
    grams, _ = window_hashes(hash_words(pa.array([text]), SYMBOLS, lower=True), 2)
    return _Template(name, np.unique(grams), int(len(grams) / share))


class _Place(NamedTuple):
    start: int
    stop: int
    shared: int
    dice: float
    name: str


def _places(grams: np.ndarray, template: _Template, dice: float) -> Iterator[_Place]:
    """Windows of one text that are alike enough, from left to right. Each
    begins and ends with a bigram of the template."""
    inside = np.isin(grams, template.grams)
    order = np.argsort(grams, kind="stable")
    same = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    before, after = np.full(len(grams), -1), np.full(len(grams), len(grams))  # the same bigram's last and next place
    before[order[same + 1]], after[order[same]] = order[same], order[same + 1]

    def best(new: np.ndarray, hit: np.ndarray) -> tuple[int, int, float]:
        """How far to go for the highest coefficient, the bigrams shared there and the coefficient."""
        shared = np.cumsum(new & hit)
        score = np.where(hit, 2 * shared / (np.cumsum(new) + len(template.grams)), 0.0)
        k = int(np.argmax(score))
        return k, int(shared[k]), float(score[k])

    def ahead(start: int) -> tuple[int, int, float]:
        stop = start + template.reach
        return best(before[start:stop] < start, inside[start:stop])

    # A window that is alike enough shares at least this many bigrams.
    least = len(template.grams) * dice / (2 - dice)
    starts, total = np.flatnonzero(inside), np.append(0, np.cumsum(inside))
    starts = starts[total[np.minimum(starts + template.reach, len(grams))] - total[starts] >= least]
    at = 0
    while at < len(starts):
        start = int(starts[at])
        size, _, score = ahead(start)
        if score < dice:
            at += 1
            continue
        last = start + size
        back, _, _ = best(after[start : last + 1][::-1] > last, inside[start : last + 1][::-1])
        start = last - back
        size, shared, score = ahead(start)
        yield _Place(start, start + size, shared, score, template.name)
        at = int(np.searchsorted(starts, start + size, "right"))


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None, dice: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find licence notices: one row for each input row and licence in it with
    the id, `license`, the best `dice` and `places` (how often it is there).
    Without `notices`, the usual short notices, file headers and full texts
    are looked for.

    Notices are found anywhere in a text, whatever its line breaks: windows of
    words are compared with each notice. Where windows overlap, the one that
    shares most bigrams counts (of equals the most alike, then the first by
    name). Case and symbols don't count. Null and empty texts, and notices of
    one word, match nothing. Rows that repeat an id are reported each.
    """
    chosen = usual_notices() if notices is None else sorted(notices.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = dice / (2 - dice)
        templates = [t for t in (_template(name, text, share) for name, text in chosen) if len(t.grams)]
        least = np.array([len(t.grams) * share for t in templates])
        known = np.unique(np.concatenate([np.zeros(0, np.uint64), *(t.grams for t in templates)]))
        for batch in slices(batches, text_col):
            words = hash_words(batch.column(1), SYMBOLS, lower=True)
            pairs, starts = window_hashes(words, 2)
            owners = words.owners()[starts]
            bounds = np.searchsorted(owners, np.arange(batch.num_rows + 1))
            hit = np.flatnonzero(np.isin(pairs, known))
            row, grams, _ = distinct(owners[hit], pairs[hit])
            near: dict[int, list[_Template]] = {}
            for template, enough in zip(templates, least, strict=True):
                shared = np.bincount(row[np.isin(grams, template.grams)], minlength=batch.num_rows)
                for i in np.flatnonzero(shared >= enough):
                    near.setdefault(int(i), []).append(template)
            found = []
            for i, close in near.items():
                text = pairs[bounds[i] : bounds[i + 1]]
                taken: list[_Place] = []
                for place in sorted((x for t in close for x in _places(text, t, dice)), key=lambda x: (-x.shared, -x.dice, x.name)):
                    if all(place.stop < x.start or place.start > x.stop for x in taken):
                        taken.append(place)
                for name in sorted({x.name for x in taken}):
                    scores = [x.dice for x in taken if x.name == name]
                    found.append((i, name, max(scores), len(scores)))
            at, names, scores, places = zip(*found, strict=True) if found else ((), (), (), ())
            columns = [batch.column(0).take(pa.array(at, pa.int64())), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(places, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "license", "dice", "places"])

    rows = docs.select(id_col, text_col)
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, license string, dice double, places long")
