"""License and rights statements in documents.

Every licence has a line in ``NAMES``; each line becomes one signature for every kind of
statement in ``STATEMENTS``.  A signature's expression runs only on texts that hold its
keyword.  Where detections overlap, one that lies inside another of at least its priority
is dropped, so "licensed under the Apache License 2.0" is one detection, not three.

Three base phrases are found beside the signatures, by whole words and wherever they stand.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm.tables import read, with_python

#: Base phrases by label; their words may be parted by anything that is no word.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: Label | keyword | expression for the licence's name, all in lower case.  Every name that the
#: expression finds holds the keyword.  A space stands for any white space, as notices are wrapped.
#: VERSION stands for a version number, which is added to the label.  Links and the sentences
#: with which well-known licences begin count as names.
NAMES = r"""
apache-2.0 | apache | apache(?: software)? licen[sc]e,?(?: \(?(?:version|v\.?)? ?2(?:\.0)?\)?)|apache[- ]2(?:\.0)?
apache-1.1 | apache | apache(?: software)? licen[sc]e,?(?: version)? 1\.1
apache | apache | apache(?: software)? licen[sc]e
mit | mit | mit licen[sc]e|mit/x11
mit-0 | mit | mit-0|mit no attribution
x11 | x11 | x11 licen[sc]e
isc | isc | isc licen[sc]e
0bsd | 0bsd | 0bsd
0bsd | zero | (?:bsd )?zero[- ]clause(?: bsd)?(?: licen[sc]e)?
bsd-2-clause | bsd | bsd[- ]2[- ]clause(?: licen[sc]e)?|(?:2|two)[- ]clause bsd|simplified bsd licen[sc]e
bsd-3-clause | bsd | bsd[- ]3[- ]clause(?: licen[sc]e)?|(?:3|three)[- ]clause bsd|(?:new|modified|revised) bsd licen[sc]e
bsd-4-clause | bsd | bsd[- ]4[- ]clause(?: licen[sc]e)?|original bsd licen[sc]e
bsd | bsd | bsd(?:-style)? licen[sc]e
gpl-1.0 | general public | (?:gnu )?general public licen[sc]e,?(?: (?:version|v\.?))? ?1(?:\.0)?
gpl-2.0 | general public | (?:gnu )?general public licen[sc]e,?(?: (?:version|v\.?))? ?2(?:\.0)?(?: only)?
gpl-2.0-or-later | later | (?:gnu )?general public licen[sc]e,?(?: (?:version|v\.?))? ?2(?:\.0)?,? or (?:\(at your option\) )?(?:any )?later
gpl-3.0 | general public | (?:gnu )?general public licen[sc]e,?(?: (?:version|v\.?))? ?3(?:\.0)?(?: only)?
gpl-3.0-or-later | later | (?:gnu )?general public licen[sc]e,?(?: (?:version|v\.?))? ?3(?:\.0)?,? or (?:\(at your option\) )?(?:any )?later
gplv2 | gpl | gpl ?v\.?2
gplv3 | gpl | gpl ?v\.?3
lgpl-2.1 | lesser general | (?:gnu )?lesser general public licen[sc]e,?(?: (?:version|v\.?))? ?2\.1
lgpl-3.0 | lesser general | (?:gnu )?lesser general public licen[sc]e,?(?: (?:version|v\.?))? ?3(?:\.0)?
lgpl | lesser general | (?:gnu )?lesser general public licen[sc]e
lgpl-2.0 | library general | (?:gnu )?library general public licen[sc]e
agpl-3.0 | affero | (?:gnu )?affero general public licen[sc]e,?(?: (?:version|v\.?))? ?3(?:\.0)?
agpl | affero | (?:gnu )?affero general public licen[sc]e
gfdl-1.3 | free documentation | (?:gnu )?free documentation licen[sc]e,?(?: (?:version|v\.?))? ?1\.3
gfdl | free documentation | (?:gnu )?free documentation licen[sc]e
mpl-1.1 | mozilla | mozilla public licen[sc]e,?(?: (?:version|v\.?))? ?1\.1
mpl-2.0 | mozilla | mozilla public licen[sc]e,?(?: (?:version|v\.?))? ?2(?:\.0)?
mpl | mozilla | mozilla public licen[sc]e
epl-1.0 | eclipse | eclipse public licen[sc]e,?(?: (?:-|version|v\.?))? ?1(?:\.0)?
epl-2.0 | eclipse | eclipse public licen[sc]e,?(?: (?:-|version|v\.?))? ?2(?:\.0)?
cddl-1.0 | common development | common development and distribution licen[sc]e
cpl-1.0 | common public | common public licen[sc]e
eupl-1.2 | european union | european union public licen[sc]e
artistic-1.0 | artistic | artistic licen[sc]e,?(?: (?:version|v\.?))? ?1(?:\.0)?
artistic-2.0 | artistic | artistic licen[sc]e,?(?: (?:version|v\.?))? ?2(?:\.0)?
artistic | artistic | artistic licen[sc]e
bsl-1.0 | boost | boost software licen[sc]e
busl-1.1 | business source | business source licen[sc]e
elastic-2.0 | elastic | elastic licen[sc]e
sspl-1.0 | server side | server side public licen[sc]e
zlib | zlib | zlib(?:/libpng)? licen[sc]e
libpng | libpng | libpng licen[sc]e
openssl | openssl | openssl licen[sc]e
php-3.01 | php | php licen[sc]e
python-2.0 | python | python(?: software foundation)? licen[sc]e
ruby | ruby | ruby(?:'s)? licen[sc]e
postgresql | postgresql | postgresql licen[sc]e
unlicense | unlicen | the unlicen[sc]e
wtfpl | wtfpl | wtfpl
ofl-1.1 | open font | (?:sil )?open font licen[sc]e
ms-pl | microsoft | microsoft public licen[sc]e
ms-rl | microsoft | microsoft reciprocal licen[sc]e
odbl-1.0 | database | open (?:data commons open )?database licen[sc]e
odc-by-1.0 | attribution | open data commons attribution licen[sc]e
pddl-1.0 | public domain ded | public domain dedication and licen[sc]e
ogl-3.0 | open government | open government licen[sc]e
cc0-1.0 | cc | cc0(?:[- ]1\.0)?|cc zero
cc-by-nc-nd | cc | cc[- ]by-nc-nd(?:[- ]VERSION)?
cc-by-nc-sa | cc | cc[- ]by-nc-sa(?:[- ]VERSION)?
cc-by-nc | cc | cc[- ]by-nc(?:[- ]VERSION)?
cc-by-nd | cc | cc[- ]by-nd(?:[- ]VERSION)?
cc-by-sa | cc | cc[- ]by-sa(?:[- ]VERSION)?
cc-by | cc | cc[- ]by[- ]VERSION
cc-by-nc-nd | creativecommons.org | creativecommons\.org/licenses/by-nc-nd(?:/VERSION)?
cc-by-nc-sa | creativecommons.org | creativecommons\.org/licenses/by-nc-sa(?:/VERSION)?
cc-by-nc | creativecommons.org | creativecommons\.org/licenses/by-nc(?:/VERSION)?
cc-by-nd | creativecommons.org | creativecommons\.org/licenses/by-nd(?:/VERSION)?
cc-by-sa | creativecommons.org | creativecommons\.org/licenses/by-sa(?:/VERSION)?
cc-by | creativecommons.org | creativecommons\.org/licenses/by(?:/VERSION)?
cc0 | creativecommons.org | creativecommons\.org/publicdomain/zero(?:/VERSION)?
apache-2.0 | apache.org | apache\.org/licenses/license-2\.0
gpl | gnu.org | gnu\.org/licenses/gpl(?:-VERSION)?
lgpl | gnu.org | gnu\.org/licenses/lgpl(?:-VERSION)?
agpl | gnu.org | gnu\.org/licenses/agpl(?:-VERSION)?
mpl | mozilla.org | mozilla\.org/mpl(?:/VERSION)?
mit | opensource.org | opensource\.org/licen[sc]es?/mit
cc-by-nc-sa | creative | creative commons attribution[- ]non-?commercial[- ]share-?alike
cc-by-nc-nd | creative | creative commons attribution[- ]non-?commercial[- ]no-?deriv(?:ative)?s
cc-by-nc | creative | creative commons attribution[- ]non-?commercial
cc-by-sa | creative | creative commons attribution[- ]share-?alike
cc-by-nd | creative | creative commons attribution[- ]no-?deriv(?:ative)?s
cc-by | creative | creative commons attribution(?: licen[sc]e)?
creative-commons | creative | creative commons licen[sc]e
public-domain | public domain | (?:in|into|to) the public domain
proprietary | proprietary | proprietary and confidential|proprietary licen[sc]e
mit | free of charge | permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
bsl-1.0 | free of charge | permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software
isc | without fee | permission to use, copy, modify,?(?: and/or| and)? distribute this software for any purpose with or without fee is hereby granted
bsd | source and binary | redistribution and use in source and binary forms, with or without modification, are permitted
unlicense | unencumbered | this is free and unencumbered software released into the public domain
"""

#: These stand before a licence's short label, which need not hold the keyword of its name.
SPDX, UNDER = "spdx-license-identifier:", "licensed under"
#: What may follow a label, as in "GPL-3.0-or-later".
LATER = r"(?:-only|-or-later|\+)?(?![\w-]|\.\w)"
#: Priority, confidence and expression of each kind of statement about a licence.
STATEMENTS = (
    # A mark may be followed by several licences, as in "Apache-2.0 OR MIT"; each is detected by itself.
    (3, 1.0, SPDX + r"\s*+(?:[\w.+()-]++\s++(?:or|and|with)\s++)*\(*(?P<part>{label}" + LATER + r"|{name})"),
    (2, 0.95, r"licensed\s+under\s+(?:the\s+|an?\s+)?{label}" + LATER),
    (2, 0.95, r"(?:licen[sc]ed|released|distributed|published|provided|(?:made )?available|placed)"
              r"\s+(?:\w+\s+){{0,2}}?(?:under\s+)?(?:(?:the\s+)?terms\s+of\s+)?(?:the\s+|an?\s+)?(?:{name})"),
    (1, 0.8, r"{name}"),
)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


class Signature(NamedTuple):
    label: str
    priority: int
    confidence: float
    expression: re.Pattern


class Found(NamedTuple):
    start: int
    end: int
    label: str
    priority: int
    confidence: float


def version(match: re.Match) -> str:
    """The version that a name gives, as the end of a label."""
    number = match.groupdict().get("version")
    return f"-{number}" if number else ""


class Scanner:
    """All signatures, by the keyword that lets them run."""

    def __init__(self, names: str = NAMES):
        self.signatures: dict[str, list[Signature]] = {}
        for line in filter(None, map(str.strip, names.splitlines())):
            label, keyword, name = line.split(" | ", 2)
            # Possessive, so that long runs of white space stay linear.
            name = (name.replace("[- ]", r"(?:-|\s++)").replace(" ?", r"\s*+")
                    .replace(" ", r"\s++").replace("VERSION", r"(?P<version>[1-4]\.[0-5])"))
            for priority, confidence, form in STATEMENTS:
                whole = form.format(label=re.escape(label), name=name)
                key = SPDX if form.startswith(SPDX) else UNDER if form.startswith(r"licensed\s") else keyword
                self.signatures.setdefault(key, []).append(Signature(
                    label, priority, confidence, re.compile(rf"(?<![\w-])(?:{whole})(?![\w-])")))
        self.keywords = ahocorasick.Automaton()
        for keyword in self.signatures:
            self.keywords.add_word(keyword, keyword)
        self.keywords.make_automaton()
        self.phrases = re.compile(
            rf"(?<!{WORD.pattern[:-1]})(?:" + "|".join(
                "(" + phrase.replace(" ", GAP + "+") + ")" for phrase in PHRASES.values())
            + rf")(?!{WORD.pattern[:-1]})")

    def detections(self, text: str) -> list[Found]:
        """What the signatures find in a lower-cased text, in order, without nested ones."""
        keywords = {keyword for _, keyword in self.keywords.iter(" ".join(text.split()))}
        found = [Found(*m.span("part" if "part" in m.re.groupindex else 0), s.label + version(m), s.priority, s.confidence)
                 for keyword in keywords for s in self.signatures[keyword]
                 for m in s.expression.finditer(text)]
        kept, reach = [], [0] * (len(STATEMENTS) + 1)  # the furthest end so far, by priority
        for x in sorted(found, key=lambda x: (x.start, -x.end, -x.priority, x.label)):
            if max(reach[x.priority:]) < x.end:
                kept.append(x)
            reach[x.priority] = max(reach[x.priority], x.end)
        return kept

    def scan(self, text: str | None) -> tuple:
        """The result columns of :func:`scan_licenses` for one text."""
        text = (text or "").encode().lower().decode()  # A to Z only
        places = [(m.start(), list(PHRASES)[m.lastindex - 1]) for m in self.phrases.finditer(text)]
        found = self.detections(text)
        first, last = (len(WORD.findall(text, 0, places[i][0])) if places else None for i in (0, -1))
        base = {label for _, label in places}
        return (len(WORD.findall(text)), len(places), first, last, ",".join(sorted(base)),
                ",".join(sorted(base | {x.label for x in found})),
                max([0.7 * bool(base), *(x.confidence for x in found)]),
                ",".join(f"{x.label}:{x.start}:{x.end}" for x in found))


@lru_cache(maxsize=1)
def scanner() -> Scanner:
    """The scanner of this worker process, which serves many tasks."""
    return Scanner()


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text column by what it says about its licence.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` of the base
    phrases; ``labels`` of all detections; the best ``score``; and ``detections`` as
    label:start:end in characters.  A null or empty text has no words and no labels.
    Columns of ``docs`` with these names give way.
    """
    added = ("n_words long, n_base long, first_word long, last_word long, base_labels string, "
             "labels string, score double, detections string")
    names = {x.split()[0] for x in added.split(", ")} | {text.lower()}

    def start():
        scan = scanner().scan
        return lambda texts: [list(column) for column in zip(*map(scan, texts))]

    others = [c for c in docs.columns if c.lower() not in names]
    return with_python(docs.select(*others, F.col(text).alias("text")), "text", added, start)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License and rights statements of every document."""
    return scan_licenses(read(spark, data_dir, "documents").select("doc_id", "text"))
