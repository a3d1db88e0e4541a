"""Find licence notices by matching texts with marked-up templates.

A template is wording with marked regions: ``[[...]]`` may be missing, and
``{{n}}`` stands for up to ``n`` words of any kind. Each template becomes an
automaton over words; a place matches when it can be read from there to the end
of the template with every other word as written. Only letters, digits and
characters beyond ASCII make words, and A-Z count as lower case.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadsense.llm.batches import map_batches
from threadsense.llm.words import PUNCTUATION, WordHasher, as_bytes

#: Short phrases that name a label wherever their words stand together.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices in common use, by label.
TEMPLATES = {
    "apache": ["licensed under the apache [[software]] license [[version 2 0]]",
               "apache license version 2 0 january 2004"],
    "mit": ["[[released]] under the mit license",
            "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files [[the software]] to deal in the software without restriction"],
    "gpl": ["licensed under the gnu [[lesser]] [[affero]] general public license [[version {{1}}]]",
            "this program is free software you can redistribute it and or modify it under the terms of the gnu [[affero]] "
            "general public license as published by the free software foundation [[either]] version {{3}} of the license"],
    "lgpl": ["gnu lesser general public license", "gnu library general public license"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met", "[[released]] under the {{2}} bsd license"],
    "isc": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"],
    "mpl": ["subject to the terms of the mozilla public license [[v]] [[version]] {{2}}"],
    "cc-by": ["licensed under [[a]] [[the]] [[creative commons]] cc by [[nc]] [[sa]] [[nd]]",
              "licensed under a creative commons attribution {{4}} license"],
    "cc0": ["released [[in]] [[into]] the public domain", "cc0 1 0 universal"],
}


def compile_template(text: str) -> list[tuple[str | None, int]]:
    """States in order, as (word, jump): a word to read, None for any word; ``jump`` states may be skipped from here."""
    states: list[list] = []
    opened = None
    for token in re.findall(r"\[\[|\]\]|\{\{\d+\}\}|\S+?(?=\[\[|\]\]|\s|$)", text):
        if token == "[[":
            opened = len(states)
        elif token == "]]":
            states[opened][1] = max(states[opened][1], len(states) - opened)
        elif token.startswith("{{"):
            n = int(token[2:-2])
            states += [[None, n - k] for k in range(n)]
        else:
            states.append([token, 0])
    return [tuple(s) for s in states]


class TemplateMatcher:
    """All templates and phrases over hashed words."""

    def __init__(self, templates: dict[str, list[str]], phrases: dict[str, str]):
        self.hasher = WordHasher(PUNCTUATION)
        code = lambda word: int(self.hasher.words([word.encode()])[0][0])
        self.phrases = [([code(w) for w in phrase.split()], label) for phrase, label in phrases.items()]
        self.automata = []
        for label, texts in templates.items():
            for text in texts:
                states = [(w and code(w), jump) for w, jump in compile_template(text)]
                self.automata.append((label, states, self._first(states)))
        self.firsts = np.unique(np.array([pair for _, _, pairs in self.automata for pair in pairs], dtype=np.uint64)[:, 0])
        self.pairs = {pair for _, _, pairs in self.automata for pair in pairs}

    @staticmethod
    def _reach(states, at: set[int]) -> set[int]:
        """States that can be in turn, after skipping what may be skipped."""
        todo, seen = list(at), set(at)
        while todo:
            s = todo.pop()
            if s < len(states) and states[s][1] and (t := s + states[s][1]) not in seen:
                seen.add(t)
                todo.append(t)
        return seen

    def _first(self, states) -> set[tuple[int, int]]:
        """The first two words that a match can have."""
        pairs = set()
        for s in self._reach(states, {0}):
            for t in self._reach(states, {s + 1}):
                if t < len(states):
                    pairs.add((states[s][0], states[t][0]))
        if any(a is None or b is None for a, b in pairs):
            raise ValueError("a template must start with two fixed words")
        return pairs

    def match(self, states, words: list[int], start: int) -> int | None:
        """The end of the longest match that starts at ``start``."""
        at, k, found = self._reach(states, {0}), start, None
        while at:
            if len(states) in at:
                found = k
            if k == len(words):
                break
            at = self._reach(states, {s + 1 for s in at if s < len(states) and states[s][0] in (None, words[k])})
            k += 1
        return found

    def find(self, texts: list[bytes]) -> tuple[np.ndarray, dict[int, list[tuple[int, int, str, bool]]]]:
        """Words in each text; by text, what was found there: start, end, label, and whether a phrase found it."""
        words, bounds = self.hasher.words(texts)
        found: dict[int, list] = {}

        def note(place: int, end: int, label: str, phrase: bool) -> None:
            text = int(np.searchsorted(bounds, place, side="right")) - 1
            if end <= bounds[text + 1]:
                found.setdefault(text, []).append((place - int(bounds[text]), end - int(bounds[text]), label, phrase))

        for phrase, label in self.phrases:
            places = np.flatnonzero(words[:len(words) - len(phrase) + 1] == np.uint64(phrase[0])) if len(words) >= len(phrase) else []
            for p in places:
                if all(int(words[p + k]) == w for k, w in enumerate(phrase)):
                    note(int(p), int(p) + len(phrase), label, True)
        read: dict[str, int] = {}
        for p in np.flatnonzero(np.isin(words[:-1], self.firsts)).tolist():
            pair = int(words[p]), int(words[p + 1])
            if pair in self.pairs:
                text_end = int(bounds[np.searchsorted(bounds, p, side="right")])
                for label, states, pairs in self.automata:
                    if pair in pairs and p >= read.get(label, 0) and (
                            end := self.match(states, words[p:min(text_end, p + len(states))].tolist(), 0)):
                        note(p, p + end, label, False)
                        read[label] = p + end  # what is left of a notice is no second one
        return np.diff(bounds), found


def scan_licenses(df: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  templates: dict[str, list[str]] = TEMPLATES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """One row per input row: the id, ``n_words`` and ``matches``, an array of
    ``(first_word, end_word, label, phrase)`` in order of place.

    Words are counted from 0 and ``end_word`` is not part of the match; ``phrase`` tells
    fixed phrases from templates. A null or empty text has no words and an empty array.
    Repeated rows are each scanned. Other columns are ignored. Nothing is shuffled.
    """
    matcher = df.sparkSession.sparkContext.broadcast(TemplateMatcher(templates, phrases))

    def run(batch):
        n_words, found = matcher.value.find(as_bytes(batch.column("text")))
        matches = [[dict(zip(("first_word", "end_word", "label", "phrase"), m, strict=True)) for m in sorted(set(found.get(k, [])))]
                   for k in range(batch.num_rows)]
        kind = pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("label", pa.string()), ("phrase", pa.bool_())]))
        return {"id": batch.column("id"), "n_words": pa.array(n_words, pa.int64()), "matches": pa.array(matches, kind)}

    rows = df.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, "text", run, f"id {kind}, n_words long, matches "
                       "array<struct<first_word:long,end_word:long,label:string,phrase:boolean>>").withColumnRenamed("id", id_column)
