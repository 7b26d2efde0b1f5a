"""License detection by ordered signature rules over normalised text.

A rule is a regular expression over the text's words (A-Z lower-cased, parted by one space),
with a keyword and a priority. Rules run only on texts that have their keyword. Where
detections overlap, one that lies inside another of the same or higher priority is dropped,
so "apache license version 2 0" isn't also reported as an unversioned license.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotflow.llm.texts import PLAIN, utf8

#: Phrases that are always reported, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: One family a line: label; keyword; names (regular expressions); versions. The keyword is a
#: word of every text that any of the names matches. A family with versions gives a rule for
#: each name and version, and all give one for each bare name.
FAMILIES = """
apache; apache; apache( software)? license; 1 0, 1 1, 2 0
gpl; gnu; gnu general public license, gnu gpl; 1, 2, 3, 2 0, 3 0
gpl; gpl; gpl; 1, 2, 3, 2 0, 3 0
lgpl; lesser; (gnu )?lesser general public license; 2 1, 3, 3 0
lgpl; library; (gnu )?library general public license; 2, 2 0
lgpl; lgpl; lgpl; 2, 2 0, 2 1, 3, 3 0
agpl; affero; (gnu )?affero general public license; 1, 3, 3 0
agpl; agpl; agpl; 1, 3, 3 0
gfdl; documentation; (gnu )?free documentation license; 1 1, 1 2, 1 3
mpl; mozilla; mozilla public license; 1 0, 1 1, 2 0
mpl; mpl; mpl; 1 0, 1 1, 2 0
epl; eclipse; eclipse public license; 1 0, 2 0
cddl; cddl; cddl; 1 0, 1 1
cddl; distribution; common development and distribution license; 1 0, 1 1
eupl; eupl; eupl; 1 0, 1 1, 1 2
eupl; european; european union public licen[cs]e; 1 0, 1 1, 1 2
cpl; common; common public license; 0 5, 1 0
ipl; ibm; ibm public license; 1 0
osl; open; open software license; 1 0, 1 1, 2 0, 2 1, 3 0
afl; academic; academic free license; 1 1, 1 2, 2 0, 2 1, 3 0
artistic; artistic; (perl )?artistic license; 1 0, 2 0
lppl; latex; latex project public license; 1 0, 1 1, 1 2, 1 3
python; python; python software foundation license; 2, 2 0
python; psf; psf license; 2, 2 0
zpl; zope; zope public license; 1 1, 2 0, 2 1
php; php; php license; 3 0, 3 01
boost; boost; boost software license; 1 0
ms-pl; microsoft; microsoft public license
ms-rl; microsoft; microsoft reciprocal license
ofl; font; (sil )?open font license; 1 0, 1 1
odbl; database; open (data commons )?(open )?database license; 1 0
odc-by; commons; open data commons attribution license; 1 0
pddl; domain; public domain dedication and license; 1 0
mit; mit; mit license, mit licence, licensed under mit
isc; isc; isc license
zlib; zlib; zlib( libpng)? license
bsd; bsd; bsd( style)? licen[cs]e
bsd-2-clause; bsd; (2|two) clause( simplified)? bsd, bsd (2|two) clause, simplified bsd
bsd-3-clause; bsd; (3|three) clause( new)? bsd, bsd (3|three) clause, new bsd, revised bsd
bsd-4-clause; bsd; (4|four) clause bsd, bsd (4|four) clause, original bsd
wtfpl; wtfpl; wtfpl; 1, 2
unlicense; unlicense; unlicense, the unlicense
ncsa; illinois; university of illinois( ncsa)? open source license
cc0; cc0; cc0; 1 0
cc0; cc0; cc0 1 0 universal
cc0; zero; cc zero, creative commons zero
cc-by-nc-nd; cc; cc by nc nd; 1 0, 2 0, 2 5, 3 0, 4 0
cc-by-nc-sa; cc; cc by nc sa; 1 0, 2 0, 2 5, 3 0, 4 0
cc-by-nc; cc; cc by nc; 1 0, 2 0, 2 5, 3 0, 4 0
cc-by-nd; cc; cc by nd; 1 0, 2 0, 2 5, 3 0, 4 0
cc-by-sa; cc; cc by sa; 1 0, 2 0, 2 5, 3 0, 4 0
cc-by; cc; cc by; 1 0, 2 0, 2 5, 3 0, 4 0
cc-by-nc-nd; commons; creative commons attribution non ?commercial no ?deriv(ative)?s( works)?; 2 0, 3 0, 4 0
cc-by-nc-sa; commons; creative commons attribution non ?commercial share ?alike; 2 0, 3 0, 4 0
cc-by-nc; commons; creative commons attribution non ?commercial; 2 0, 3 0, 4 0
cc-by-nd; commons; creative commons attribution no ?deriv(ative)?s( works)?; 2 0, 3 0, 4 0
cc-by-sa; commons; creative commons attribution share ?alike; 2 0, 3 0, 4 0
cc-by; commons; creative commons attribution; 2 0, 3 0, 4 0
public-domain; domain; (in|into|to) the public domain, public domain (work|dedication|mark)
mit; restriction; deal in the software without restriction
bsd; redistributions; redistributions of source code must retain
apache; unless; unless required by applicable law or agreed to in writing
isc; purpose; permission to use copy modify and or distribute this software for any purpose
proprietary; confidential; confidential and proprietary, proprietary and confidential
proprietary; copied; (may|must) not be copied( or (copied|reproduced|distributed))?
proprietary; reproduced; (may|must) not be reproduced( or (copied|reproduced|distributed))?
proprietary; permission; without( the)?( prior)?( written)? permission of the (author|publisher|copyright (owner|holder))
"""


class Rule(NamedTuple):
    label: str
    keyword: bytes
    pattern: re.Pattern
    priority: int


class Found(NamedTuple):
    start: int
    end: int
    label: str
    priority: int


@cache
def rules() -> dict[bytes, list[Rule]]:
    """All rules by keyword: versioned names come before bare ones."""
    made: dict[bytes, list[Rule]] = {}
    for line in FAMILIES.strip().splitlines():
        label, keyword, names, *versions = (part.strip() for part in line.split(";"))
        numbers = versions[0].split(", ") if versions else []
        for name in names.split(", "):
            for number in [*numbers, ""]:
                tail = f"( license| licence)?( version| v)? {number}(?! [0-9])" if number else ""
                full = f"{label}-{number.replace(' ', '.')}" if number else label
                pattern = re.compile(f"(?<= ){name}{tail}(?= )".encode())
                made.setdefault(keyword.encode(), []).append(Rule(full, keyword.encode(), pattern, bool(number) + 1))
    return made


def detect(normal: bytes, words: list[bytes]) -> list[Found]:
    """Detections in a normalised text (words with a blank on either side of each)."""
    by_keyword = rules()
    found = []
    for keyword in by_keyword.keys() & set(words) if not by_keyword.keys().isdisjoint(words) else ():
        for rule in by_keyword[keyword]:
            found += [Found(*m.span(), rule.label, rule.priority) for m in rule.pattern.finditer(normal)]
    kept: list[Found] = []
    furthest = {1: -1, 2: -1}  # where detections kept so far end, by least priority
    for one in sorted(set(found), key=lambda f: (f.start, -f.end, -f.priority, f.label)):
        if one.end > furthest[one.priority]:
            kept.append(one)
            for priority in range(1, one.priority + 1):
                furthest[priority] = max(furthest[priority], one.end)
    return kept


def phrase_places(normal: bytes) -> dict[str, list[int]]:
    """Word positions where each of ``PHRASES`` starts."""
    places = {}
    for phrase, label in PHRASES.items():
        sought = f" {phrase} ".encode()
        word, counted, at = 0, 0, normal.find(sought)
        while at >= 0:
            word, counted = word + normal.count(b" ", counted, at), at
            places.setdefault(label, []).append(word)
            at = normal.find(sought, at + 1)
    return places


def scan(text: bytes) -> tuple:
    """Word count, phrase places, their first and last word, labels and score of a text."""
    words = text.translate(PLAIN).split()
    normal = b" %b " % b" ".join(words)
    places = phrase_places(normal)
    found = detect(normal, words)
    every = sorted(x for at in places.values() for x in at)
    base = sorted(places)
    labels = sorted({*base, *(f.label for f in found)})
    best = max((0.75 + 0.25 * (f.priority - 1) for f in found), default=0.5 if base else 0.0)
    ends = (every[0], every[-1]) if every else (None, None)
    return len(words), len(every), *ends, ",".join(base), ",".join(labels), best


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """License phrases and rule detections per document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell where the phrases of
    ``PHRASES`` stand; ``labels`` adds the rules' labels. ``score`` is 1 for a versioned
    license, 0.75 for another rule, 0.5 for a phrase alone and 0 for none.

    Null and empty texts have no words and no labels. Repeated rows stay; other columns are
    ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(zip(*map(scan, utf8(batch.column(1))), strict=True)) or [()] * 7
            yield pa.record_batch([batch.column(0), *map(pa.array, columns, kinds)], ["id", *names])

    schema = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, {schema}").withColumnRenamed("id", id_column)
