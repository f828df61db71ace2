"""License statements in documents, by an exact set-similarity join with templates.

A text is cut into blocks of consecutive words, each overlapping the next by
half, so that every template of up to half a block's length lies whole in one.
A block matches a template if it contains at least a given share of the
template's distinct words. Words are put in the order of their frequency in
the whole corpus, rarest first. If enough of a template's words are to be in a
block, one of its first few must be (prefix filter); the place of the first one
found bounds how many can still follow (position filter); and a block with
fewer words than needed can't match (length filter). Only pairs that pass are
compared in full.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.texts import map_texts

# Words as bytes of UTF-8 text: ASCII letters, digits and all that is not ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Phrases that name a license wherever their words follow each other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# The statements that licenses ask to be included, by label.
TEMPLATES = {
    "apache": "Licensed under the Apache License, Version 2.0",
    "apache-header": "you may not use this file except in compliance with the License. You may obtain a copy of the "
                     "License at http://www.apache.org/licenses/LICENSE-2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
           "to this work",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
           "General Public License as published by the Free Software Foundation",
    "gpl-notice": "This work is licensed under the GNU General Public License, version 3",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted",
    "mit": "Released under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files, to deal in the Software without restriction",
    "mpl-notice": "Licensed under the Mozilla Public License, Version 2.0",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
}

# Words that tell a statement from others like it; without them a block doesn't match.
NAMES = {"apache": "apache", "cc-by": "creative attribution", "cc-by-nc": "nc", "gpl-notice": "gnu general", "mit": "mit license",
         "mpl": "mozilla", "mpl-notice": "mozilla"}

THRESHOLD = 0.8


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


class Matcher:
    """Finds the blocks that contain enough of a template's words, and all of its names."""

    def __init__(self, templates: Mapping[str, str], frequency: Mapping[bytes, int], threshold: float,
                 names: Mapping[str, str] = NAMES):
        self.names = {label: frozenset(words_of(text)) for label, text in names.items()}
        self.sets: list[tuple[str, frozenset[bytes], int, int]] = []
        self.prefixes: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for label, text in sorted(templates.items()):
            words = words_of(text)
            tokens = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))
            need = math.ceil(threshold * len(tokens) - 1e-9)
            # Half a block is the next power of two, so templates of like length share their blocks.
            half = 1 << max(2, (len(words) - 1).bit_length())
            for place, token in enumerate(tokens[:len(tokens) - need + 1]):
                self.prefixes[token].append((len(self.sets), place))
            self.sets.append((label, frozenset(tokens), need, half))

    def blocks(self, words: list[bytes]) -> list[tuple[str, int, int, float]]:
        """(label, first word, end, share of the template's words) of every matching block."""
        # The rarest word of each template in each block; blocks start at every half, the last one may be short.
        firsts: dict[tuple[int, int], int] = {}
        for at in [i for i, w in enumerate(words) if w in self.prefixes]:
            for k, place in self.prefixes[words[at]]:
                half = self.sets[k][3]
                for block in {max(0, at // half - 1), at // half}:
                    firsts[k, block] = min(place, firsts.get((k, block), place))
        found = []
        for (k, block), place in sorted(firsts.items()):
            label, tokens, need, half = self.sets[k]
            first, end = block * half, min((block + 2) * half, len(words))
            if len(tokens) - place < need or end - first < need:
                continue
            held = tokens.intersection(words[first:end])
            shared = len(held)
            if shared >= need and self.names.get(label, held) <= held:
                found.append((label, first, end, shared / len(tokens)))
        return found


def phrase_places(words: list[bytes], phrases: Mapping[tuple[bytes, ...], str]) -> list[tuple[int, int, str]]:
    """(first word, last word, label) wherever a phrase's words stand one after another."""
    starts = {p[0] for p in phrases}
    return [(i, i + len(p) - 1, label) for i, w in enumerate(words) if w in starts
            for p, label in phrases.items() if tuple(words[i:i + len(p)]) == p]


def word_frequencies(docs: DataFrame, vocabulary: frozenset[bytes], text: str = "text") -> dict[bytes, int]:
    """In how many documents of the corpus each word of a fixed vocabulary stands."""
    def make():
        def count(texts):
            held = Counter(w for t in texts for w in vocabulary.intersection(words_of(t)))
            # One row per text is due; the first carries the counts of them all.
            return {"held": [[{"word": w.decode(), "n": n} for w, n in held.items()] if i == 0 else [] for i in range(len(texts))]}
        return count

    counts = map_texts(docs, text, [], make, "held array<struct<word: string, n: bigint>>")
    rows = counts.select(F.inline("held")).groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {r["word"].encode(): r["n"] for r in rows}


def scan_licenses(docs: DataFrame, id: str = "doc_id", text: str = "text", templates: Mapping[str, str] = TEMPLATES,
                  phrases: Mapping[str, str] = PHRASES, threshold: float = THRESHOLD,
                  names: Mapping[str, str] = NAMES) -> DataFrame:
    """(id, n_words, phrases, blocks) of every document.

    ``phrases`` lists (first, last, label) of each phrase found, in words from 0;
    ``blocks`` lists (label, first, end, share) of each block of words that contains
    at least ``threshold`` of a template's distinct words, and all those that
    ``names`` lists for it. Null and empty texts have neither, repeated rows are
    scanned one by one, and an empty table gives an empty one. The driver gets one
    count for each word of the templates.
    """
    vocabulary = frozenset(w for t in templates.values() for w in words_of(t))
    frequency = word_frequencies(docs, vocabulary, text)
    split = {tuple(words_of(p)): label for p, label in phrases.items()}

    def make():
        matcher = Matcher(templates, frequency, threshold, names)

        def scan(texts):
            out = {"n_words": [], "phrases": [], "blocks": []}
            for words in map(words_of, texts):
                out["n_words"].append(len(words))
                out["phrases"].append([dict(zip(("first", "last", "label"), p)) for p in phrase_places(words, split)])
                out["blocks"].append([dict(zip(("label", "first", "end", "share"), b)) for b in matcher.blocks(words)])
            return out
        return scan

    return map_texts(docs, text, [id], make,
                     "n_words bigint, phrases array<struct<first: bigint, last: bigint, label: string>>, "
                     "blocks array<struct<label: string, first: bigint, end: bigint, share: double>>")
