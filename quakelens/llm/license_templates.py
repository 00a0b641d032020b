"""Find licence notices and licence texts by templates with optional and replaceable parts.

A template is plain wording with two kinds of markup::

    <<beginOptional>> the <<endOptional>>      words that may be left out
    <<var;name=version;words=0-3>>             any words, as many as stated

It is compiled into an automaton over words.  A text matches where all wording outside
the markup stands exactly, in order; case, punctuation and white space do not count.
Beside the templates, three fixed phrases are looked up directly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelens.session import read_table

#: Phrases that are labelled wherever their words stand in a row.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_AS_IS = ('THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
          "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO "
          "EVENT SHALL THE <<var;name=holders;words=1-8>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER "
          "IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE "
          "USE OR OTHER DEALINGS IN THE SOFTWARE.")
_BSD_START = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
              "that the following conditions are met: <<var;name=bullet;words=0-1>> Redistributions of source code must "
              "retain the above copyright notice, this list of conditions and the following disclaimer. "
              "<<var;name=bullet;words=0-1>> Redistributions in binary form must reproduce the above copyright notice, "
              "this list of conditions and the following disclaimer in the documentation and/or other materials "
              "provided with the distribution.")
_BSD_END = "THIS SOFTWARE IS PROVIDED BY <<var;name=holders;words=1-12>> AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES"

#: Label, whether the template is a whole licence (else a notice that names one), and its wording.
TEMPLATES: tuple[tuple[str, bool, str], ...] = (
    ("mit", True, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
     "associated documentation files (the \"Software\"), to deal in the Software without restriction, including without "
     "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
     "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
     "The above copyright notice and this permission notice <<beginOptional>>(including the next paragraph)"
     "<<endOptional>> shall be included in all copies or substantial portions of the Software. " + _AS_IS),
    ("isc", True, "Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for "
     "any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission "
     "notice appear in all copies."),
    ("bsd-2-clause", True, _BSD_START + " " + _BSD_END),
    ("bsd-3-clause", True, _BSD_START + " <<var;name=bullet;words=0-1>> Neither the name of <<var;name=holders;words=1-12>>"
     " nor the names of its contributors may be used to endorse or promote products derived from this software without "
     "specific prior written permission. " + _BSD_END),
    ("mit", False, "<<beginOptional>>released<<endOptional>> <<beginOptional>>licensed<<endOptional>> under the MIT License"),
    ("apache-2.0", False, "licensed under the Apache License <<beginOptional>>version<<endOptional>> 2.0"),
    ("gpl-2.0", False, "GNU General Public License <<beginOptional>>as published by the Free Software Foundation either"
     "<<endOptional>> <<beginOptional>>version<<endOptional>> 2"),
    ("gpl-3.0", False, "GNU General Public License <<beginOptional>>as published by the Free Software Foundation either"
     "<<endOptional>> <<beginOptional>>version<<endOptional>> 3"),
    ("cc-by-4.0", False, "licensed under <<beginOptional>>a<<endOptional>> CC BY 4.0"),
    ("cc-by-sa-4.0", False, "licensed under <<beginOptional>>a<<endOptional>> CC BY SA 4.0"),
    ("cc-by-nc-4.0", False, "licensed under <<beginOptional>>a<<endOptional>> CC BY NC 4.0"),
)

#: What a find says about the text's licence, strongest first.
WHOLE_LICENCE, NOTICE, PHRASE = 1.0, 0.8, 0.5

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_MARKUP = re.compile(r"<<(beginOptional|endOptional|var;[^>]*)>>")


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()  # bytes split at ASCII space only


class Automaton(NamedTuple):
    """Per state: the word it asks for (None: any), and the states that are open after it."""

    words: list[bytes | None]
    after: list[frozenset[int]]
    start: frozenset[int]
    anchor: bytes  # wording that every match holds

    def ends(self, words: list[bytes], at: int) -> int:
        """The end of the longest match that starts at word ``at``; -1 if there is none."""
        now, end, done = self.start, -1, len(self.words)
        for place in range(at, len(words) + 1):
            if done in now:
                end = place
            if place == len(words) or not now:
                break
            word = words[place]
            now = frozenset().union(*(self.after[s] for s in now if s != done and self.words[s] in (None, word)))
        return end


def compile_template(template: str) -> Automaton:
    """Turn a template into its automaton; optional parts may be nested."""
    words: list[bytes | None] = []
    skips: dict[int, set[int]] = {}  # from a state to those that may stand in for it
    begun: list[int] = []
    runs, fixed = [], []
    for k, part in enumerate(_MARKUP.split(template)):
        if k % 2 == 0:
            found = words_of(part)
            words += found
            if not begun:
                fixed += found
            continue
        runs.append(fixed)
        fixed = []
        if part == "beginOptional":
            begun.append(len(words))
        elif part == "endOptional":
            skips.setdefault(begun.pop(), set()).add(len(words))
        else:
            least, most = map(int, re.search(r"words=(\d+)-(\d+)", part).groups())
            end = len(words) + most
            for state in range(len(words) + least, end):
                skips.setdefault(state, set()).add(end)
            words += [None] * most
    runs.append(fixed)

    def reach(state: int) -> frozenset[int]:
        found, todo = set(), [state]
        while todo:
            if (s := todo.pop()) not in found:
                found.add(s)
                todo += skips.get(s, ())
        return frozenset(found)

    anchor = max(runs, key=lambda run: sum(map(len, run)))
    return Automaton(words, [reach(s + 1) for s in range(len(words))], reach(0), b" %s " % b" ".join(anchor))


@lru_cache(maxsize=1)
def _compiled() -> tuple[tuple[str, bool, Automaton], ...]:
    return tuple((label, whole, compile_template(text)) for label, whole, text in TEMPLATES)


def template_matches(words: list[bytes], joined: bytes) -> list[tuple[str, bool, int, int]]:
    """``label, whole licence, first word, end`` of every match; ``joined`` has a space around each word."""
    found = []
    for label, whole, automaton in _compiled():
        if automaton.anchor not in joined:
            continue
        first = {automaton.words[s] for s in automaton.start}
        at = 0
        while at < len(words):
            if words[at] in first and (end := automaton.ends(words, at)) > at:
                found.append((label, whole, at, end))
                at = end
            else:
                at += 1
    return found


def phrase_places(joined: bytes, phrases: Mapping[str, str] = PHRASES) -> list[tuple[int, str]]:
    """The first word and the label of each place where a phrase's words stand in a row."""
    found = []
    for phrase, label in phrases.items():
        wanted = b" %s " % phrase.encode()
        at, word, counted = joined.find(wanted), 0, 0
        while at >= 0:
            word, counted = word + joined.count(b" ", counted, at), at
            found.append((word, label))
            at = joined.find(wanted, at + 1)
    return found


SCANNED = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
           "score double, matches array<struct<label:string,first_word:long,end_word:long>>")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Phrases and template matches of every document.

    ``score`` is 1 for a whole licence, 0.8 for a notice that names one, 0.5 for phrases
    alone and else 0.  ``matches`` holds the word spans of the templates.  Null and empty
    texts have no words and no labels.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), *((n, pa.int64()) for n in ("n_words", "n_base", "first_word", "last_word")),
                            ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
                            ("matches", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64())])))])
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                joined = b" %s " % b" ".join(words)
                base, own = phrase_places(joined), template_matches(words, joined)
                places, labels = [p for p, _ in base], {x for _, x in base}
                score = max([0.0, *(PHRASE for _ in base[:1]), *(WHOLE_LICENCE if m[1] else NOTICE for m in own)])
                rows.append({
                    "doc_id": doc_id, "n_words": len(words), "n_base": len(base),
                    "first_word": min(places, default=None), "last_word": max(places, default=None),
                    "base_labels": ",".join(sorted(labels)), "labels": ",".join(sorted(labels | {m[0] for m in own})),
                    "score": score, "matches": [{"label": m[0], "first_word": m[2], "end_word": m[3]} for m in own]})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, SCANNED)


def license_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of the whole ``documents`` table."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
