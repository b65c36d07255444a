"""Licence notices found by templates with optional and replaceable regions.

A template is the wording of a notice.  ``[...]`` encloses words that may be
left out and ``<n>`` stands for up to ``n`` words of any kind, such as a name or
a year.  Templates are compiled into automata over words; a text is accepted
where the mandatory wording stands exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Wording of licence notices, lower case, without punctuation.
TEMPLATES = [
    ("mit", "released under the [terms of the] mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software <8> to deal in the software without restriction"),
    ("apache", "licensed under the apache license [version 2 0]"),
    ("apache", "you may not use this [file] <8> except in compliance with the license"),
    ("gpl", "[this <3> is] licensed under the [terms of the] gnu [lesser] general public license [version <3>]"),
    ("gpl", "redistribute it and or modify it under the terms of the gnu [lesser] general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "subject to the terms of the mozilla public license [v <3>]"),
    ("cc-by-nc", "licensed under [a] [the] [creative commons] cc by nc"),
    ("cc-by-sa", "licensed under [a] [the] [creative commons] cc by sa"),
    ("cc-by", "licensed under [a] [the] [creative commons] cc by <1> 0"),
    ("proprietary", "all rights reserved [<12>] [no part of] [this <3>] may not be reproduced"),
]
#: ASCII letters become lower case; what is neither letter, digit nor beyond ASCII separates words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_ANY = None


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class Automaton:
    """States are places in the template; a step reads one word, a jump skips an optional region."""

    def __init__(self, template: str):
        self.step: list[bytes | None] = []
        jumps: list[tuple[int, int]] = []
        opened: list[int] = []
        mandatory: list[bytes] = []
        for token in re.findall(r"\[|\]|<\d+>|\w+", template):
            here = len(self.step)
            if token == "[":
                opened.append(here)
            elif token == "]":
                jumps.append((opened.pop(), here))
            elif token[0] == "<":
                n = int(token[1:-1])
                self.step += [_ANY] * n
                jumps += [(here + k, here + n) for k in range(n)]
            else:
                self.step.append(token.encode())
                if not opened:
                    mandatory.append(token.encode())
        self.end = len(self.step)
        self.reach = [{k} for k in range(self.end + 1)]
        for source, target in sorted(jumps, reverse=True):
            self.reach[source] |= self.reach[target]
        #: Every accepted text has this word, which is the longest of the mandatory ones.
        self.key = max(mandatory, key=len)
        self.first = {self.step[k] for k in self.reach[0] if k < self.end}

    def accepts(self, words: list[bytes], begin: int) -> bool:
        """Whether the wording stands at ``begin``."""
        states = self.reach[0]
        for word in words[begin : begin + self.end]:
            if self.end in states:
                return True
            states = set().union(*(self.reach[k + 1] for k in states if self.step[k] in (_ANY, word)))
            if not states:
                return False
        return self.end in states


def places(words: list[bytes], phrase: list[bytes]) -> Iterator[int]:
    """Starts of the places where the words of ``phrase`` follow each other."""
    at = -1
    try:
        while True:
            at = words.index(phrase[0], at + 1)
            if words[at : at + len(phrase)] == phrase:
                yield at
    except ValueError:
        return


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Licences that every whole text of ``docs`` names or grants.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score``: places of the plain phrases, the labels they give, and
    these together with the labels of all templates that the text holds.
    ``score`` is 1 where a template was accepted, 0.5 where only a phrase was
    found, else 0.  A null or empty text has no words and no labels.
    """
    automata = [(label, Automaton(template)) for label, template in templates]
    phrases = [(phrase.encode().split(), label) for phrase, label in PHRASES.items()]

    def scanned(text: bytes) -> tuple:
        words = words_of(text)
        present = set(words)
        base = [(at, label) for phrase, label in phrases if present.issuperset(phrase) for at in places(words, phrase)]
        own = {label for _, label in base}
        granted = {
            label
            for label, automaton in automata
            if automaton.key in present
            and any(automaton.accepts(words, i) for first in automaton.first & present for i in places(words, [first]))
        }
        starts = [at for at, _ in base]
        return (
            len(words), len(base), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(own)), ",".join(sorted(own | granted)), 1.0 if granted else 0.5 if own else 0.0,
        )

    columns = [("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
               ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scanned(t.as_py() or b"") for t in batch.column("text")]
            arrays = [pa.array([x[k] for x in found], kind) for k, (_, kind) in enumerate(columns)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", *(name for name, _ in columns)])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run,
        f"doc_id {id_type}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
    )
