"""Find licence notices in documents.

Documents are read as overlapping windows of word shingles. Each window has a
MinHash signature, and a template is a candidate where any coordinate of its
own signature agrees: with one row per band, a window that holds three
quarters of a template collides with it in at least one of 64 bands with a
chance above 0.999999. The shingles of the window then show how much of the
template it really contains.

Window sizes double from 4 to twice the longest template, and each template
is looked up in the size that fits it. The minima of a size come from those of
the size below, so all sizes together cost little more than the smallest.
Stretches of text without any shingle of a template are left out beforehand,
as no signature can agree there.

Notices of related licences share most of their words. Where several fit the
same passage, the licence with most shingles in common is reported, and a
notice that names a version only fits where that version is named.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from retail_spark.llm.textbytes import ALPHANUMERIC, Words, mix, run_hashes, run_starts, slices, split_words

BANDS = 64
_NONE = np.uint64(np.iinfo(np.uint64).max)
_FACTORS = mix(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)

_GRANT = "licensed under the {}", "released under the {}", "distributed under the {}", "under the terms of the {}"
_FSF = "the terms of the {} as published by the Free Software Foundation, "
_BSD_START = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
              "that the following conditions are met")
_BSD_CLAUSES = (_BSD_START + ": Redistributions of source code must retain the above copyright notice, this list of "
                "conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
                "copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
                "other materials provided with the distribution. ")
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
              "promote products derived from this software without specific prior written permission. ")
_BSD_END = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""


def _granted(*names: str) -> tuple[str, ...]:
    """One-line notices that grant a licence by one of its names."""
    return tuple(grant.format(name) for name in names for grant in _GRANT)


def _tagged(*names: str) -> tuple[str, ...]:
    return tuple(f"SPDX-License-Identifier: {name}" for name in names)


def _gnu(short: str, title: str, version: str) -> tuple[str, ...]:
    """The notices of one version of a GNU licence."""
    full, brief = f"GNU {title}General Public License", version.removesuffix(".0")
    names = [f"{name}{by}{number}" for name in (full, f"GNU {short}", f"{short} License") for by in (" version ", " v")
             for number in dict.fromkeys((brief, version))]
    return (*_granted(*names), *_tagged(f"{short}-{version}"), _FSF.format(full) + f"either version {brief} of the License",
            _FSF.format(full) + f"version {brief} of the License",
            f"the terms of the {full} version {brief} as published by the Free Software Foundation")


def _creative_commons(terms: str, title: str, version: str) -> tuple[str, ...]:
    """The notices of one version of a Creative Commons licence."""
    full = f"Creative Commons {title} {version}"
    scope = "International" if version == "4.0" else "Unported"
    return (f"licensed under CC {terms} {version}", f"licensed under a CC {terms} {version} license",
            f"licensed under the CC {terms} {version} license", f"licensed under {full}",
            f"licensed under a {full} {scope} License", f"licensed under the {full} {scope} License",
            f"licensed under a {full} License", f"licensed under the {full} License", *_tagged(f"CC-{terms}-{version}"))


#: Notices by SPDX identifier, as their licences ask for them or as commonly
#: written in one line.
NOTICES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        *_granted("Apache License, Version 2.0", "Apache License, Version 2", "Apache License 2.0", "Apache 2.0 License"), *_tagged("Apache-2.0"),
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ),
    "Apache-1.1": (*_granted("Apache License, Version 1.1", "Apache Software License, Version 1.1"),
                   *_tagged("Apache-1.1")),
    "MIT": (
        *_granted("MIT License"), "licensed under the terms of the MIT license", "This project is MIT licensed",
        *_tagged("MIT"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    "ISC": (
        *_granted("ISC License"), *_tagged("ISC"),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "BSD-2-Clause": (*_granted("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
                     *_tagged("BSD-2-Clause"), _BSD_CLAUSES + _BSD_END),
    "BSD-3-Clause": (*_granted("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
                     *_tagged("BSD-3-Clause"), _BSD_START, _BSD_CLAUSES + _BSD_NAMES + _BSD_END),
    **{f"{short}-{version}": _gnu(short, title, version) for short, title, versions in (
        ("GPL", "", ("1.0", "2.0", "3.0")), ("LGPL", "Lesser ", ("2.1", "3.0")), ("AGPL", "Affero ", ("1.0", "3.0")))
       for version in versions},
    "LGPL-2.0": _gnu("LGPL", "Library ", "2.0") + _gnu("LGPL", "Lesser ", "2.0"),
    **{f"MPL-{version}": (
        *_granted(f"Mozilla Public License, version {version}", f"Mozilla Public License {version}"),
        *_tagged(f"MPL-{version}"), f"subject to the terms of the Mozilla Public License, v. {version}",
        f"subject to the Mozilla Public License Version {version}") for version in ("1.1", "2.0")},
    **{f"EPL-{version}": (
        *_granted(f"Eclipse Public License v{version}", f"Eclipse Public License {version}",
                  f"Eclipse Public License v. {version}"), *_tagged(f"EPL-{version}")) for version in ("1.0", "2.0")},
    "Unlicense": (*_tagged("Unlicense"), "This is free and unencumbered software released into the public domain"),
    "CC0-1.0": (*_tagged("CC0-1.0"), "licensed under CC0 1.0 Universal", "dedicated to the public domain under CC0 1.0"),
    **{f"CC-{terms}-{version}": _creative_commons(terms, title, version) for terms, title in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")) for version in ("2.0", "2.5", "3.0", "4.0")},
}


_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_NUMBER = re.compile(r"v?\d+", re.IGNORECASE)


def _version(text: str) -> tuple[int, int] | None:
    """The words that give the last number in a notice: first and end."""
    numeric = [_NUMBER.fullmatch(word) is not None for word in _WORD.findall(text)]
    if True not in numeric:
        return None
    end = first = len(numeric) - numeric[::-1].index(True)
    while first and numeric[first - 1]:
        first -= 1
    return first, end


class Templates:
    """Shingle sets and signatures of notices of at least ``shingle`` words."""

    def __init__(self, notices: list[tuple[str, str]], shingle: int) -> None:
        """notices: name and text of each."""
        self.shingle = shingle
        self.names = [name for name, _ in notices]
        words = split_words(pa.array([text for _, text in notices], pa.string()), ALPHANUMERIC, fold_case=True)
        runs = run_hashes(words.hashes, shingle)
        self.runs = [runs[a:b - shingle + 1] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        self.sets, self.index = zip(*(np.unique(x, return_index=True) for x in self.runs), strict=True)
        self.versions = [self._naming(_version(text), x) for (_, text), x in zip(notices, self.runs, strict=True)]
        self.signatures = np.stack([(s[:, None] * _FACTORS).min(axis=0) for s in self.sets])
        self.steps = np.array([max(2, 1 << (len(s) - 1).bit_length()) for s in self.sets])
        self.known = np.unique(np.concatenate(self.sets))
        self._maybe = np.zeros(1 << 16, dtype=bool)
        self._maybe[self.known & np.uint64(0xFFFF)] = True

    def _naming(self, version: tuple[int, int] | None, runs: np.ndarray) -> np.ndarray | None:
        """The shingles that hold a whole version number."""
        return None if version is None else runs[max(0, version[1] - self.shingle):version[0] + 1]

    def _stretches(self, shingles: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """The blocks of ``top`` shingles in which some template has one, each
        run of blocks followed by an empty one, and where each block starts."""
        places = np.flatnonzero(self._maybe[shingles & np.uint64(0xFFFF)])
        blocks = np.unique(places[np.isin(shingles[places], self.known)] // top)
        after = blocks + 1
        order = np.concatenate([blocks, after[~np.isin(after, blocks)]])
        empty = np.arange(len(order)) >= len(blocks)
        sort = np.argsort(order, kind="stable")
        order, empty = order[sort], empty[sort]
        padded = np.full((len(order), top), _NONE)
        places = order[~empty, None] * top + np.arange(top)
        padded[~empty] = np.where(places < len(shingles), shingles[np.minimum(places, len(shingles) - 1)], _NONE)
        return padded.ravel(), order * top

    def candidates(self, shingles: np.ndarray) -> list[tuple[int, int, int]]:
        """(template, first, end) of the windows that share a band with one."""
        top = int(self.steps.max())
        padded, origin = self._stretches(shingles, top)
        if not len(padded):
            return []
        found: list[np.ndarray] = []
        empty = padded == _NONE
        for band, factor in enumerate(_FACTORS):
            low = padded * factor
            low[empty] = _NONE
            step = 1
            while step < top:
                low, step = np.minimum(low[0::2], low[1::2]), step * 2
                fitting = np.flatnonzero(self.steps == step)
                if len(fitting):
                    windows = np.minimum(low, np.append(low[1:], _NONE))
                    fitting = fitting[np.argsort(self.signatures[fitting, band], kind="stable")]
                    wanted = self.signatures[fitting, band]
                    first = np.searchsorted(wanted, windows)
                    count = np.searchsorted(wanted, windows, side="right") - first
                    which = np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)
                    found.append(fitting[which] * len(padded) + np.repeat(np.arange(len(windows)) * step, count))
        which, at = np.divmod(np.unique(np.concatenate(found)), len(padded))
        begin = origin[at // top] + at % top
        return list(zip(which.tolist(), begin.tolist(), (begin + 2 * self.steps[which]).tolist(), strict=True))


def _templates(notices: Mapping[str, tuple[str, ...]], shingle: int) -> list[Templates]:
    """Templates by shingle length; a shorter notice is a single shingle."""
    groups: dict[int, list[tuple[str, str]]] = {}
    for name, texts in notices.items():
        for text in texts:
            size = len(_WORD.findall(text))
            if not size:
                raise ValueError(f"a notice of {name} has no words")
            groups.setdefault(min(size, shingle), []).append((name, text))
    return [Templates(group, size) for size, group in sorted(groups.items())]


def _matches(words: Words, templates: Templates, share: float) -> Iterator[tuple[int, tuple]]:
    """Text, and (shingles in common, share, licence, first word found, first
    word and end of the passage), of every notice that a window holds."""
    starts = run_starts(words.first, templates.shingle)
    if not len(starts):
        return
    shingles = run_hashes(words.hashes, templates.shingle)[starts]
    for which, begin, end in templates.candidates(shingles):
        wanted, naming = templates.sets[which], templates.versions[which]
        place = np.minimum(np.searchsorted(wanted, shingles[begin:end]), len(wanted) - 1)
        inside = np.flatnonzero(wanted[place] == shingles[begin:end])
        if len(inside) < share * len(wanted):
            continue
        hits, place = starts[begin + inside], place[inside]
        owner = np.searchsorted(words.first, hits, side="right") - 1
        for doc in np.unique(owner):
            own = owner == doc
            common = len(np.unique(place[own]))
            if common < share * len(wanted) or naming is not None and not np.isin(wanted[place[own]], naming).any():
                continue
            offsets, votes = np.unique(hits[own] - templates.index[which][place[own]], return_counts=True)
            low = int(offsets[votes.argmax()])
            yield int(doc), (common + templates.shingle - 1, common / len(wanted), templates.names[which],
                             int(hits[own][0] - words.first[doc]), low, low + len(templates.runs[which]))


def _scan(texts: pa.Array, templates: list[Templates], share: float) -> list[list[dict]]:
    out: list[list[dict]] = []
    for low, high in slices(texts):
        words = split_words(texts[low:high], ALPHANUMERIC, fold_case=True)
        found: list[set[tuple]] = [set() for _ in range(high - low)]
        for group in templates:
            for doc, match in _matches(words, group, share):
                found[doc].add(match)
        for matches in found:
            taken: list[tuple[str, int, int]] = []
            best: dict[str, tuple[float, int]] = {}
            for _, held, name, word, begin, end in sorted(matches, reverse=True):
                if all(name == other or end <= a or b <= begin for other, a, b in taken):
                    taken.append((name, begin, end))
                    best[name] = max(best.get(name, (0.0, 0)), (held, -word))
            out.append([{"license": name, "contained": held, "word": -word} for name, (held, word) in sorted(best.items())])
    return out


def find_licenses(text: Column, notices: Mapping[str, tuple[str, ...]] = NOTICES, shingle: int = 5,
                  share: float = 0.75) -> Column:
    """An array column with the licences whose notices a text contains.

    Words are runs of letters and digits, with A-Z read as a-z. A notice counts
    when a window holds at least ``share`` of its distinct shingles, its version
    number included, and no other licence fits the passage better. Each licence
    appears once, in order of its name, with the largest share contained and the
    word at which that passage starts. Null and empty texts have none.
    """
    templates = _templates(notices, shingle)

    @F.arrow_udf("array<struct<license: string, contained: double, word: long>>")
    def apply(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("license", pa.string()), ("contained", pa.float64()), ("word", pa.int64())])
        return pa.array(_scan(texts, templates, share), pa.list_(kind))

    return apply(text)
