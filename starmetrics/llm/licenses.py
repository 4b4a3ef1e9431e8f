"""Finding license notices in documents by their wording and by conditional compression.

A notice may stand anywhere: within a long line, or wrapped over several.  So a document is read as
one run of words, and a block of words is cut out around each word that a template can't do without.
Every template that could fit a block is aligned with it word by word.  Words that tell one license
from another, its name and version, have to stand there; small differences are reported.

Where several templates fit the same words, the one that accounts for most of them wins, and then
the one that helps most to compress them: a notice compresses well when the compressor already
knows its template as a raw zstandard dictionary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.llm.license_texts import TEMPLATES

WORD = re.compile(r"\w+(?:[.+-]+\w+)*")
TAG = re.compile(r"SPDX-License-Identifier:([^\n]*)", re.IGNORECASE)
#: Words that say the same in a notice.
SAME = dict.fromkeys(("released", "distributed", "available", "published", "provided"), "licensed")
#: Words that a notice may lack.
FREE = {"a", "an", "the", "this", "work", "is", "version", "v"}
#: One in so many words of a template may be missing besides those.
WORDS_PER_GAP = 20
#: Words that may be added within any notice; a longer one may have as many as its template.
ADDED = 10
#: Nothing may be added within shorter notices, which chance would bring together.
SHORT = 4
LEVEL = 3
#: Costs of a missing free word, another missing word, and one that must not be missing; an added word costs 1.
LACKS_FREE, LACKS_WORD, LACKS_NAME = 2, 10, 1_000_000


class Notice(NamedTuple):
    """A template found in a document; ``places`` are the numbers of the words that match."""

    license: str
    template: str
    places: list[int]
    named: set[int]
    added: list[str]
    missing: list[str]


class Template:
    """One wording of a license, ready to be looked for."""

    def __init__(self, license: str, text: str) -> None:
        self.license, self.text = license, text
        self.literal = [w.lower() for w in WORD.findall(text)]
        self.words = [SAME.get(w, w) for w in self.literal]
        parts = set(license.lower().split("-"))
        self.names = {w for w in self.words if re.search(r"\d", w) or set(w.split("-")) <= parts}
        self.content = set(self.words) - FREE
        self.gaps = len(self.words) // WORDS_PER_GAP
        self.most_added = max(ADDED, len(self.words)) if len(self.content) >= SHORT else len(self.words) - len(self.content)
        spoken = sorted((w for w in self.names if not re.search(r"\d", w)), key=len)
        by_length = sorted(self.content - {"licensed"} or set(self.words), key=lambda w: (-len(w), w))
        #: Each notice holds one of these: a name, or one word more than may be missing.
        self.anchors = set(spoken[-1:] or by_length[: self.gaps + 1])
        self.lacks = [LACKS_NAME if w in self.names else LACKS_FREE if w in FREE else LACKS_WORD for w in self.words]

    def could_fit(self, words: set[str]) -> bool:
        return self.names <= words and len(self.content - words) <= self.gaps

    def notices(self, words: list[str], literal: list[str]) -> Iterator[Notice]:
        """All places where ``words`` hold the template."""
        done, reach = 0, len(self.words) + self.most_added
        for anchor in [k for k, w in enumerate(words) if w in self.anchors]:
            if anchor < done:
                continue
            low = max(done, anchor - reach)
            block = words[low : anchor + reach]
            if not self.could_fit(set(block)):
                continue
            pairs = _aligned(self.words, self.lacks, block, anchor - low)
            met, places = {i for i, _ in pairs}, [low + j for _, j in pairs]
            lost = [k for k in range(len(self.words)) if k not in met]
            if not pairs or any(self.words[k] in self.names for k in lost):
                continue
            if sum(self.words[k] not in FREE for k in lost) > self.gaps:
                continue
            if places[-1] + 1 - places[0] - len(places) > self.most_added:
                continue
            other = {low + j: i for i, j in pairs if self.literal[i] != literal[low + j]}
            same = set(places) - set(other)
            added = [literal[k] for k in range(places[0], places[-1] + 1) if k not in same]
            missing = [self.literal[k] for k in sorted([*lost, *other.values()])]
            yield Notice(self.license, self.text, places, {p for p in places if words[p] in self.names}, added, missing)
            done = places[-1] + 1


def _aligned(template: list[str], lacks: list[int], block: list[str], anchor: int) -> list[tuple[int, int]]:
    """Pairs (template word, block word) of the cheapest alignment that spans the block's word ``anchor``.

    One row of the table is filled per template word; runs of added words are a running minimum.
    """
    numbers: dict[str, int] = {}
    t, b = (np.array([numbers.setdefault(w, len(numbers)) for w in words]) for words in (template, block))
    never, steps = LACKS_NAME * (len(t) + 1), np.arange(len(b) + 1)
    cost = np.empty((len(t) + 1, len(b) + 1), dtype=np.int64)
    cost[0] = np.where(steps <= anchor, 0, never)
    for i, word in enumerate(t):
        row = cost[i] + lacks[i]
        row[1:] = np.minimum(row[1:], np.where(b == word, cost[i, :-1], never))
        cost[i + 1] = np.minimum.accumulate(row - steps) + steps
    i, j, pairs = len(t), anchor + 1 + int(cost[-1, anchor + 1 :].argmin()), []
    while i:
        if j and t[i - 1] == b[j - 1] and cost[i, j] == cost[i - 1, j - 1]:
            i, j = i - 1, j - 1
            pairs.append((i, j))
        elif cost[i, j] == cost[i - 1, j] + lacks[i - 1]:
            i -= 1
        else:
            j -= 1
    return pairs[::-1]


def tagged_licenses(expression: str) -> list[str]:
    """The licenses that an SPDX expression names; what follows the expression, and exceptions, are left out."""
    names, before = [], "AND"
    for word in re.findall(r"[^\s()]+", expression):
        operator = word.upper() in ("AND", "OR", "WITH")
        if operator == bool(before) or not (operator or re.match(r"\w", word)):
            break
        if not operator and before != "WITH":
            names.append(re.match(r"[\w.:+-]*[\w+]", word)[0])
        before = word.upper() if operator else ""
    return names


def saving(template: str, notice: str) -> float:
    """The bytes that knowing the template saves on a notice, as a share of the template's own size."""
    known = zstandard.ZstdCompressionDict(template.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    plain = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
    knowing = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, dict_data=known)
    raw = notice.encode("utf-8", "surrogatepass")
    return (len(plain.compress(raw)) - len(knowing.compress(raw))) / len(plain.compress(template.encode()))


class Templates:
    """All templates, looked for together."""

    def __init__(self, templates: dict[str, str | tuple[str, ...]]) -> None:
        self.all = [Template(name, text) for name, texts in templates.items()
                    for text in ((texts,) if isinstance(texts, str) else texts)]

    def recognise(self, text: str) -> list[tuple[int, str, float, list[str], list[str], str]]:
        """(line, license, saving, added words, missing words, notice) of each notice in a text, in order."""
        found = []
        for tag in TAG.finditer(text):
            for name in tagged_licenses(tag[1]):
                quote = tag[0].strip()
                found.append((tag.start(), name, saving(f"SPDX-License-Identifier: {name}", quote), [], [], quote))
        there = set(WORD.findall(text.lower()))
        there |= {SAME[w] for w in there & SAME.keys()}
        fitting = [t for t in self.all if t.could_fit(there)]
        if fitting:
            spans = [(m.start(), m.end()) for m in WORD.finditer(text)]
            literal = [text[a:b].lower() for a, b in spans]
            words = [SAME.get(w, w) for w in literal]
            notices = []
            for notice in (n for t in fitting for n in t.notices(words, literal)):
                start, end = spans[notice.places[0]][0], spans[notice.places[-1]][1]
                while start and not text[start - 1].isspace():
                    start -= 1
                while end < len(text) and not text[end].isspace():
                    end += 1
                notices.append((notice, saving(notice.template, text[start:end]), start, text[start:end]))
            notices.sort(key=lambda n: (-len(n[0].places), len(n[0].added) + len(n[0].missing), -n[1], n[0].license))
            told: set[int] = set()
            for notice, saved, start, quote in notices:
                known = told.intersection(notice.places)
                if notice.named <= told and 2 * len(known) >= len(notice.places):
                    continue
                told.update(notice.places)
                found.append((start, notice.license, saved, notice.added, notice.missing, quote))
        return [(text.count("\n", 0, start), *rest) for start, *rest in sorted(found, key=lambda f: f[:2])]


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                  templates: dict[str, str | tuple[str, ...]] | None = None) -> DataFrame:
    """(id, line, license, saving, added_words, missing_words, notice) for every license notice in ``docs``.

    ``line`` is where the notice begins, counted from 0.  Letter case, punctuation and line breaks
    don't count.  ``templates`` gives one or more wordings by license; SPDX tags are found besides.
    A notice may add as many words as its template has, or ten, but none if it has fewer than four words.  It may lack articles and one in
    twenty other words, but no number and no part of the license's identifier.  Null and empty texts
    have no row; repeated rows each have their own.
    """
    templates = templates or TEMPLATES
    id_type = docs.schema[id_col].dataType.simpleString()
    columns = ["id", "line", "license", "saving", "added_words", "missing_words", "notice"]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Templates(templates)
        for batch in batches:
            rows = [(doc, *notice) for doc, body in batch.itertuples(index=False, name=None) if body
                    for notice in known.recognise(body)]
            yield pd.DataFrame(rows, columns=columns)

    schema = ("id string, line int, license string, saving double, added_words array<string>, "
              "missing_words array<string>, notice string")
    found = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text).alias("text")).mapInPandas(scan, schema)
    return found.select(F.col("id").cast(id_type).alias(id_col), *columns[1:])
