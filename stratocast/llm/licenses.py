"""License notices, found even where they are misspelled or reworded a little.

A notice may differ from its text here by one edit in every 15 characters. Cut into one piece more than
it may have edits, a notice keeps at least one piece intact (the pigeonhole principle). So exact search for
the pieces finds every place worth a bounded-error match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import regex
from pyspark.sql import DataFrame

from stratocast.llm.frames import with_text_columns

#: Phrases that name a license by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Common short notices: lower case, words joined by one space.
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "this work is licensed under the gnu general public license": "gpl",
    "under the terms of the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by nd 4 0": "cc-by-nd",
    "licensed under cc by nc sa 4 0": "cc-by-nc-sa",
    "licensed under cc by nc nd 4 0": "cc-by-nc-nd",
    "licensed under a creative commons attribution": "creative-commons",
    "cc0 1 0 universal": "cc0",
    "creative commons zero": "cc0",
    "dedicated to the public domain": "public-domain",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "boost software license": "boost",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "this software is provided as is without any express or implied warranty": "zlib",
}
CHARACTERS_PER_EDIT = 15

#: How license identifiers begin, with their signs turned into spaces. They differ by single letters, so they must match exactly.
IDENTIFIERS = {
    "0bsd": "bsd", "agpl": "agpl", "apache": "apache", "bsd": "bsd", "bsl": "boost", "cc by 4 0": "cc-by", "cc by nc 4 0": "cc-by-nc",
    "cc by nc nd 4 0": "cc-by-nc-nd", "cc by nc sa 4 0": "cc-by-nc-sa", "cc by nd 4 0": "cc-by-nd", "cc by sa 4 0": "cc-by-sa", "cc0": "cc0",
    "epl": "epl", "eupl": "eupl", "gpl": "gpl", "isc": "isc", "lgpl": "lgpl", "mit": "mit", "mpl": "mpl", "unlicense": "unlicense", "zlib": "zlib",
}
_TAG = "spdx license identifier"

FOUND = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "notices array<struct<label:string,start:int,end:int,edits:int>>"
)

#: Lower-cases A-Z and turns all other ASCII but digits and a-z into spaces.
_PLAIN = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
)
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")


def _pieces(notice: bytes, edits: int) -> Iterator[tuple[int, bytes]]:
    cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
    return ((a, notice[a:b]) for a, b in zip(cuts, cuts[1:], strict=False))


def _places(text: bytes, piece: bytes) -> Iterator[int]:
    at = text.find(piece)
    while at >= 0:
        yield at
        at = text.find(piece, at + 1)


def _scanner():
    phrases = [(f" {phrase} ".encode(), label) for phrase, label in PHRASES.items()]
    searches = []
    tagged = {f" {_TAG} {identifier} ": label for identifier, label in IDENTIFIERS.items()}
    for notice, label in {**NOTICES, **tagged}.items():
        edits = 0 if notice in tagged else len(notice) // CHARACTERS_PER_EDIT
        pattern = regex.compile(b"(?b)(?:%s){e<=%d}" % (notice.encode(), edits))
        searches.append((label, len(notice), edits, pattern, list(_pieces(notice.encode(), edits))))

    def notices(plain: bytes) -> Iterator[tuple[int, int, int, str, int]]:
        for label, length, edits, pattern, pieces in searches:
            checked = -1
            for at in sorted({at - offset for offset, piece in pieces for at in _places(plain, piece)}):
                if at < checked:
                    continue
                match = pattern.search(plain, max(0, at - edits), at + length + edits)
                if match:
                    checked = match.end()
                    yield match.start(), match.end(), sum(match.fuzzy_counts), label, length

    def scan(text: str | None):
        words = (text or "").encode().translate(_PLAIN).split()
        plain = b" %s " % b" ".join(words)
        places = [(at, label) for phrase, label in phrases for at in _places(plain, phrase)]
        every = list(notices(plain))
        if not places and not every:
            return len(words), 0, None, None, "", "", 0.0, []
        spaces = np.flatnonzero(np.frombuffer(plain, np.uint8) == 0x20)
        starts = np.searchsorted(spaces, [at for at, _ in places]).tolist()
        base = {label for _, label in places}
        labels, score, spans = set(base), float(bool(base)), []
        bounds = [m.span() for m in _WORD.finditer(text)] if every else []
        better = bytearray(len(plain))
        for edits, alike in groupby(sorted(every, key=lambda match: match[2]), key=lambda match: match[2]):
            alike = list(alike)
            for start, end, _, label, length in alike:
                if better.find(1, start, end) >= 0:
                    continue  # another notice fits here better
                first, last = (np.searchsorted(spaces, [start + 1, end]) - 1).tolist()
                spans.append({"label": label, "start": bounds[max(first, 0)][0], "end": bounds[min(last, len(bounds) - 1)][1], "edits": edits})
                labels.add(label)
                score = max(score, 1 - edits / length)
            for start, end, *_ in alike:
                better[start:end] = b"\1" * (end - start)
        spans.sort(key=lambda s: (s["start"], s["label"]))
        low, high = (min(starts), max(starts)) if starts else (None, None)
        return len(words), len(starts), low, high, ",".join(sorted(base)), ",".join(sorted(labels)), score, spans

    return scan


def scan_licenses(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the license phrases and notices of each whole text.

    ``n_base`` counts the places of ``PHRASES``, whose first and last start are ``first_word`` and
    ``last_word`` (null without any) and whose labels are ``base_labels``. ``notices`` holds the spans of
    ``NOTICES`` and of tagged ``IDENTIFIERS`` in code points with their edits, ``labels`` all labels, and ``score`` the best agreement,
    from 0 for none to 1. A null text is an empty one.
    """
    return with_text_columns(documents, text, FOUND, _scanner)
