"""License detection with ordered signature rules over whole texts.

Texts are reduced to their words. A rule is a regular expression over the
words joined by single spaces; it runs only where its keyword occurs. Rules
are ordered by priority: a detection that lies inside one already accepted is
suppressed, so 'gnu lesser general public license' is not reported as two.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes that belong to words: digits, letters (lower-cased) and everything beyond ASCII.
_WORD_BYTES = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else 0x20 for c in range(256)
)

# Notices, names and short forms by the license they stand for, separated by semicolons. (a|b) is one of
# several wordings, [a|b] may be missing, <2.0> is a version as in '2.0', 'v2' or 'version 2.0'.
NOTICES = {
    "apache-2.0": "apache [software] license <2.0>; apache (2 0|v2|v2 0) [license]; apache org licenses license 2 0",
    "apache-1.1": "apache [software] license <1.1>; apache 1 1",
    "apache": "apache [software] license; apache (licensed|style license)",
    "mit": "mit license; mit (licensed|style license|x11 license); (expat|x11) license; opensource org licenses mit; spdx license identifier mit; permission is hereby granted free of charge to any person obtaining a copy; the above copyright notice and this permission notice shall be included in all copies",
    "mit-0": "mit no attribution [license]; mit 0 license; spdx license identifier mit 0",
    "isc": "isc (license|licensed); spdx license identifier isc; permission to use copy modify and [or] distribute this software",
    "bsd-0-clause": "(bsd zero clause|zero clause bsd|0 clause bsd) [license]; 0bsd",
    "bsd-2-clause": "(bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd) license; (bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd)",
    "bsd-3-clause": "(bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd) [license]; neither the name of the copyright holder nor the names of its contributors",
    "bsd-4-clause": "(bsd 4 clause|4 clause bsd|four clause bsd|original bsd) [license]; all advertising materials mentioning features or use of this software must display",
    "bsd": "bsd (license|style license|licensed); redistribution and use in source and binary forms; redistributions of source code must retain the above copyright notice",
    "agpl-3.0": "[gnu] affero general public license <3.0>; [gnu] (agplv3|agpl3|agpl v3|agpl 3 0|agpl version 3)",
    "agpl": "[gnu] affero general public license; gnu agpl; agpl license",
    "lgpl-3.0": "[gnu] lesser general public license <3.0>; [gnu] (lgplv3|lgpl3|lgpl v3|lgpl 3 0|lgpl version 3)",
    "lgpl-2.1": "[gnu] lesser general public license <2.1>; [gnu] (lgplv2 1|lgpl v2 1|lgpl 2 1|lgpl version 2 1)",
    "lgpl-2.0": "[gnu] library general public license <2.0>; [gnu] (lgplv2|lgpl v2|lgpl 2 0)",
    "lgpl": "[gnu] (lesser|library) general public license; gnu lgpl; lgpl license",
    "gpl-3.0": "[gnu] general public license <3.0>; [gnu] (gplv3|gpl3|gpl v3|gpl 3 0|gpl version 3); version 3 of the [gnu] (general public license|gpl)",
    "gpl-2.0": "[gnu] general public license <2.0>; [gnu] (gplv2|gpl2|gpl v2|gpl 2 0|gpl version 2); version 2 of the [gnu] (general public license|gpl)",
    "gpl-1.0": "[gnu] general public license <1.0>; [gnu] (gplv1|gpl v1|gpl 1 0)",
    "gpl": "gnu (general public license|gpl|public license); (gpl license|gpl licensed)",
    "gfdl": "[gnu] free documentation license; gfdl",
    "mpl-2.0": "mozilla public license <2.0>; (mplv2|mpl v2|mpl 2 0); mozilla org mpl 2 0",
    "mpl-1.1": "mozilla public license <1.1>; mpl 1 1",
    "mpl": "mozilla public license",
    "epl-2.0": "eclipse public license <2.0>; (epl v2 0|epl v20|spdx license identifier epl 2 0)",
    "epl-1.0": "eclipse public license <1.0>; (epl v1 0|epl v10|spdx license identifier epl 1 0)",
    "epl": "eclipse public license",
    "edl": "eclipse distribution license",
    "cddl": "common development and distribution license; cddl",
    "cpl": "common public license; spdx license identifier cpl 1 0",
    "cpal": "common public attribution license; cpal 1 0",
    "ipl": "ibm public license",
    "eupl": "european union public license; eupl",
    "cecill-b": "cecill b [license]",
    "cecill-c": "cecill c [license]",
    "cecill": "cecill (license|free software license agreement|2 1|2 0)",
    "artistic-2.0": "artistic license <2.0>; artistic 2 0",
    "artistic": "artistic license; same terms as perl itself",
    "zlib": "zlib [libpng] license; spdx license identifier zlib; this software is provided as is without any express or implied warranty in no event will the authors be held liable",
    "libpng": "libpng license; png reference library license",
    "boost": "boost software license; spdx license identifier bsl 1 0; boost org license 1 0 txt",
    "busl": "business source license; busl 1 1",
    "sspl": "server side public license; sspl",
    "elastic": "elastic license <2.0>; elastic license",
    "commons-clause": "commons clause license condition",
    "polyform": "polyform (noncommercial|small business|shield|strict|perimeter) license",
    "unlicense": "[the] unlicense; unlicense org; this is free and unencumbered software",
    "wtfpl": "do what the fuck you want to public license; wtfpl",
    "beerware": "beer ware license; beerware license",
    "python": "python software foundation license; (psf license|psfl)",
    "openssl": "openssl license",
    "ssleay": "ssleay license",
    "ofl": "[sil] open font license; (ofl 1 1|scripts sil org ofl)",
    "ubuntu-font": "ubuntu font license",
    "odbl": "open (data commons open database|data commons database|database) license; odbl",
    "odc-by": "open data commons attribution license; odc by",
    "pddl": "public domain dedication and license; pddl",
    "cdla-permissive": "community data license agreement permissive; cdla permissive",
    "cdla-sharing": "community data license agreement sharing; cdla sharing",
    "ogl-uk": "open government license; ogl uk",
    "etalab": "(licence ouverte|etalab open license|open license etalab)",
    "dl-de-by": "datenlizenz deutschland namensnennung; dl de by 2 0",
    "dl-de-zero": "datenlizenz deutschland zero; dl de zero 2 0",
    "ms-pl": "microsoft public license; ms pl",
    "ms-rl": "microsoft reciprocal license; ms rl",
    "upl": "universal permissive license; upl 1 0",
    "afl": "academic free license; spdx license identifier afl 3 0",
    "osl": "open software license; spdx license identifier osl 3 0",
    "ecl": "educational community license; spdx license identifier ecl 2 0",
    "ncsa": "university of illinois [ncsa] open source license; ncsa open source license",
    "postgresql": "postgresql license",
    "php": "php license",
    "ruby": "ruby license; same terms as ruby itself",
    "vim": "vim license",
    "tcl": "tcl tk license",
    "curl": "curl license",
    "w3c": "w3c software [notice and] license; w3c document license",
    "intel": "intel open source license",
    "apple": "apple public source license; apsl 2 0",
    "sun-public": "sun public license",
    "sissl": "sun industry standards source license",
    "nasa": "nasa open source agreement",
    "nokia": "nokia open source license",
    "qpl": "q public license",
    "rpl": "reciprocal public license",
    "lppl": "latex project public license; lppl",
    "zope": "zope public license; zpl 2 1",
    "mulan": "mulan (psl|permissive software license); mulanpsl 2 0",
    "blue-oak": "blue oak model license; blueoak 1 0 0",
    "hippocratic": "hippocratic license",
    "openrail": "(bigscience|creativeml) open rail m license; (openrail|creativeml openrail m)",
    "llama": "llama (2|3|3 1) community license",
    "cern-ohl": "cern open hardware license; cern ohl",
    "solderpad": "solderpad hardware license",
    "free-art": "free art license; licence art libre",
    "cc-by-nc-nd": "creative commons attribution (noncommercial|non commercial) (noderivatives|no derivatives|noderivs|no derivs|no derivative works); cc by nc nd; creativecommons org licenses by nc nd",
    "cc-by-nc-sa": "creative commons attribution (noncommercial|non commercial) (sharealike|share alike); cc by nc sa; creativecommons org licenses by nc sa",
    "cc-by-nc": "creative commons attribution (noncommercial|non commercial); cc by nc; creativecommons org licenses by nc",
    "cc-by-nd": "creative commons attribution (noderivatives|no derivatives|noderivs|no derivs|no derivative works); cc by nd; creativecommons org licenses by nd",
    "cc-by-sa": "creative commons attribution (sharealike|share alike); cc by sa; creativecommons org licenses by sa",
    "cc-by": "creative commons attribution; cc by (4 0|3 0|2 5|2 0); creativecommons org licenses by",
    "cc0": "creative commons zero; (cc0|cc zero); creativecommons org publicdomain zero",
    "public-domain": "(in|into|to) the public domain; creativecommons org publicdomain mark; public domain mark; gemeinfrei; dans le domaine public",
    "reserved": "all rights [are] reserved; alle rechte vorbehalten; tous droits réservés; todos los derechos reservados; tutti i diritti riservati; todos os direitos reservados; alle rechten voorbehouden; wszelkie prawa zastrzeżone; все права защищены",
    "proprietary": "proprietary and confidential; no part of this (publication|book|work|document) may be reproduced; may not be reproduced without [prior] written permission; unauthorized (copying|reproduction|distribution) of this (file|work|material) is strictly prohibited",
}


@dataclass(frozen=True)
class Signature:
    """`pattern` over words, run only where one of `keywords` occurs; earlier signatures win."""

    label: str
    pattern: str
    keywords: tuple[str, ...]


def _choices(notice: str) -> list[list[str]]:
    """The possible wordings of each part of a notice; an empty one if the part may be missing."""
    parts = []
    for optional, required, version, word in re.findall(r"\[(.*?)\]|\((.*?)\)|<(.*?)>|(\S+)", notice):
        if version:
            numbers = {version.replace(".", " "), version.removesuffix(".0").replace(".", " ")}
            parts.append([lead + number for lead in ("version ", "v ", "v", "") for number in numbers])
        else:
            parts.append((optional or required or word).split("|") + [""] * bool(optional))
    return [sorted({w.replace("license", spelled) for w in part for spelled in ("license", "licence")}, key=lambda w: (-len(w), w)) for part in parts]


def wordings(notice: str) -> list[str]:
    """Every phrase that a notice of `NOTICES` stands for."""
    return [" ".join(filter(None, chosen)) for chosen in product(*_choices(notice))]


def _signature(label: str, notice: str) -> Signature:
    """The rule for a notice. Its keywords are the longest words of all wordings, so no match is without one."""
    pattern, begun = "", False
    for part in _choices(notice):
        words = "(?:" + "|".join(filter(None, part)) + ")"
        if "" in part:
            pattern += f"(?: {words})?" if begun else f"(?:{words} )?"
        else:
            pattern, begun = pattern + " " * begun + words, True
    return Signature(label, pattern, tuple(sorted({f" {max(w.split(), key=len)} " for w in wordings(notice)})))


def default_signatures() -> list[Signature]:
    """One rule for each notice, those with more words first."""
    notices = [(label, notice) for label, several in NOTICES.items() for notice in several.split("; ")]
    notices.sort(key=lambda n: -max(len(w.split()) for w in wordings(n[1])))
    return [_signature(label, notice) for label, notice in notices]


def scan_licenses(docs: DataFrame, phrases: dict[str, str], signatures: list[Signature] | None = None, text: str = "text") -> DataFrame:
    """Add the number of words and all license detections of every whole text.

    `phrases` maps plain phrases to labels; every place where a phrase's words
    stand in a row is reported, and no rule suppresses it. Adds n_words and
    `detections`, an array of (label, first_word, n_words, phrase) in text
    order, where `phrase` tells plain phrases from signatures. Words are runs
    of ASCII digits, letters (A-Z lower-cased) and characters beyond ASCII. A
    null or empty text has no words and no detections.
    """
    rules = default_signatures() if signatures is None else signatures
    plain = [(f" {words} ".encode(), label) for words, label in phrases.items()]

    @F.pandas_udf("struct<n_words: bigint, detections: array<struct<label: string, first_word: bigint, n_words: bigint, phrase: boolean>>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        gated: dict[bytes, list[tuple[int, str, re.Pattern]]] = {}
        for order, rule in enumerate(rules):
            compiled = re.compile(b" (?:" + rule.pattern.encode() + b")(?= )")
            for keyword in rule.keywords:
                gated.setdefault(keyword.encode(), []).append((order, rule.label, compiled))
        for texts in batches:
            counts, found = [], []
            for value in texts:
                words = (value or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
                counts.append(len(words))
                line = b" " + b" ".join(words) + b" "
                found.append(_detect(line, plain, gated) if words else [])
            yield pd.DataFrame({"n_words": counts, "detections": found})

    scanned = docs.drop("n_words", "detections").withColumn("scan", scan(F.col(text)))
    return scanned.select("*", "scan.*").drop("scan")


def _detect(line: bytes, phrases: list, gated: dict) -> list[dict]:
    spans: list[tuple[int, int, str, bool]] = []
    for words, label in phrases:
        at = line.find(words)
        while at >= 0:
            spans.append((at, at + len(words) - 1, label, True))
            at = line.find(words, at + 1)
    hits = {
        (order, match.start(), match.end(), label)
        for keyword, rules in gated.items() if keyword in line
        for order, label, pattern in rules for match in pattern.finditer(line)
    }
    # Accepted spans that no other one contains: both their starts and their ends ascend.
    starts: list[int] = []
    ends: list[int] = []
    for _, start, end, label in sorted(hits):
        before = bisect_right(starts, start)
        if not before or ends[before - 1] < end:
            spans.append((start, end, label, False))
            first, last = bisect_left(starts, start), bisect_right(ends, end)
            starts[first:last], ends[first:last] = [start], [end]
    out, words, done = [], 0, 0
    for start, end, label, phrase in sorted(spans):
        words, done = words + line.count(b" ", done, start), start
        out.append({"label": label, "first_word": words, "n_words": line.count(b" ", start, end), "phrase": phrase})
    return out
