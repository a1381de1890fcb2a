"""License scans: ordered signature rules over the words of whole texts.

A rule is a regular expression on the text's words, joined by single spaces, with a priority.
There are rules for telling sentences of license texts, for short identifiers and for names in one
word, and every license in ``LICENSES`` gives one per wording in ``WORDINGS``. A rule only runs on texts that have
all of its keywords. A detection is dropped when a detection of a better priority, or a longer
one of the same priority, covers it. Fixed phrases (``PHRASES``) are reported wherever they
stand and are never dropped.

Null and empty texts have no words and no detections.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orchard.llm.words import FOLD

#: Phrases that are always reported, and their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label: keywords that a text must have, and the license's name as a pattern of lower-case words.
LICENSES = {
    "mit": ("mit", r"mit licen[sc]e|mit x11 licen[sc]e"),
    "x11": ("x11", r"x11 licen[sc]e|x consortium licen[sc]e"),
    "apache-1.1": ("apache", r"apache (?:software )?licen[sc]e (?:version |v)?1 1"),
    "apache-2": ("apache", r"apache (?:software )?licen[sc]e (?:version |v)?2(?: 0)?|apache 2 0"),
    "gpl-1": ("general public", r"(?:gnu )?general public licen[sc]e (?:version |v)?1(?: 0)?"),
    "gpl-2": ("general public", r"(?:gnu )?general public licen[sc]e (?:version |v)?2(?: 0)?"),
    "gpl-3": ("general public", r"(?:gnu )?general public licen[sc]e (?:version |v)?3(?: 0)?"),
    "gpl": ("general public", r"gnu general public licen[sc]e"),
    "gpl-2-short": ("gpl", r"gnu gpl (?:version |v ?)2(?: 0)?|gpl(?: v| version )?2(?: 0)?"),
    "gpl-3-short": ("gpl", r"gnu gpl (?:version |v ?)3(?: 0)?|gpl(?: v| version )?3(?: 0)?"),
    "lgpl-2.1": ("lesser public", r"(?:gnu )?lesser general public licen[sc]e (?:version |v)?2 1"),
    "lgpl-3": ("lesser public", r"(?:gnu )?lesser general public licen[sc]e (?:version |v)?3(?: 0)?"),
    "lgpl": ("lesser public", r"(?:gnu )?lesser general public licen[sc]e"),
    "lgpl-2": ("library public", r"(?:gnu )?library general public licen[sc]e(?: (?:version |v)?2(?: 0)?)?"),
    "agpl-3": ("affero public", r"(?:gnu )?affero general public licen[sc]e(?: (?:version |v)?3(?: 0)?)?"),
    "gfdl": ("documentation gnu", r"gnu free documentation licen[sc]e(?: (?:version |v)?1 [0-3])?"),
    "bsd-2-clause": ("bsd", r"(?:simplified|freebsd|2 clause|two clause) bsd licen[sc]e|bsd (?:2|two) clause(?: licen[sc]e)?"),
    "bsd-3-clause": ("bsd", r"(?:new|modified|revised|3 clause|three clause) bsd licen[sc]e|bsd (?:3|three) clause(?: licen[sc]e)?"),
    "bsd-4-clause": ("bsd", r"(?:original|old|4 clause|four clause) bsd licen[sc]e|bsd (?:4|four) clause(?: licen[sc]e)?"),
    "bsd": ("bsd", r"bsd(?: style)? licen[sc]e"),
    "0bsd": ("zero bsd", r"(?:bsd zero clause|zero clause bsd)(?: licen[sc]e)?"),
    "isc": ("isc", r"isc licen[sc]e"),
    "zlib": ("zlib", r"zlib(?: libpng)? licen[sc]e"),
    "libpng": ("libpng", r"libpng licen[sc]e"),
    "mpl-1.1": ("mozilla", r"mozilla public licen[sc]e (?:version |v)?1 1"),
    "mpl-2": ("mozilla", r"mozilla public licen[sc]e(?: (?:version |v)?2(?: 0)?)?"),
    "epl-1": ("eclipse", r"eclipse public licen[sc]e (?:version |v)?1(?: 0)?"),
    "epl-2": ("eclipse", r"eclipse public licen[sc]e(?: (?:version |v)?2(?: 0)?)?"),
    "edl": ("eclipse distribution", r"eclipse distribution licen[sc]e(?: (?:version |v)?1(?: 0)?)?"),
    "cddl": ("development distribution", r"common development and distribution licen[sc]e(?: (?:version |v)?1(?: [01])?)?"),
    "cpl": ("common public", r"common public licen[sc]e(?: (?:version |v)?1(?: 0)?)?"),
    "artistic-2": ("artistic", r"artistic licen[sc]e 2(?: 0)?"),
    "artistic": ("artistic", r"artistic licen[sc]e"),
    "python-2": ("python", r"(?:python software foundation|psf) licen[sc]e(?: (?:version |v)?2(?: 0)?)?|python licen[sc]e (?:version |v)?2(?: 0)?"),
    "boost": ("boost", r"boost software licen[sc]e(?: (?:version |v)?1(?: 0)?)?"),
    "unlicense": ("unlicense", r"unlicense"),
    "wtfpl": ("wtfpl", r"wtfpl"),
    "openssl": ("openssl", r"openssl licen[sc]e"),
    "postgresql": ("postgresql", r"postgresql licen[sc]e"),
    "php": ("php", r"php licen[sc]e(?: (?:version |v)?3(?: 0?1)?)?"),
    "ruby": ("ruby", r"ruby licen[sc]e"),
    "ofl": ("font", r"(?:sil )?open font licen[sc]e(?: (?:version |v)?1 [01])?"),
    "odbl": ("database", r"open database licen[sc]e(?: (?:version |v)?1(?: 0)?)?"),
    "eupl": ("european", r"european union public licen[sc]e(?: (?:version |v)?1 [0-2])?"),
    "cc0": ("cc0", r"(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    "cc-by": ("cc by", r"cc by(?! (?:nc|nd|sa))(?: [1-4] [05])?"),
    "cc-by-sa": ("cc by sa", r"cc by sa(?: [1-4] [05])?"),
    "cc-by-nd": ("cc by nd", r"cc by nd(?: [1-4] [05])?"),
    "cc-by-nc": ("cc by nc", r"cc by nc(?! (?:nd|sa))(?: [1-4] [05])?"),
    "cc-by-nc-sa": ("cc by nc sa", r"cc by nc sa(?: [1-4] [05])?"),
    "cc-by-nc-nd": ("cc by nc nd", r"cc by nc nd(?: [1-4] [05])?"),
    "creative-commons": ("creative commons", r"creative commons(?: [a-z]+){0,4} licen[sc]e"),
    "public-domain": ("public domain", r"public domain"),
    "all-rights-reserved": ("rights reserved", r"all rights reserved"),
}

#: Wording of a notice: its priority (0 is best), its confidence, and the pattern around the name.
WORDINGS = {
    "grant": (0, 1.0, r"(?:(?:dual |re)?licen[sc]ed|released|distributed|published|provided|available|offered) under (?:the )?(?:terms (?:and conditions )?of )?(?:the )?(?:{name})"),
    "terms": (1, 0.95, r"(?:subject to|governed by|covered by|according to) (?:the )?(?:terms (?:and conditions )?of )?(?:the )?(?:{name})"),
    "identifier": (1, 0.95, r"spdx licen[sc]e identifier (?:{name})"),
    "dedication": (1, 0.9, r"(?:dedicated|placed|committed) (?:to|in|into) (?:the )?(?:{name})"),
    "copy": (2, 0.8, r"(?:a copy|the text|the full text|the terms) of (?:the )?(?:{name})"),
    "pointer": (2, 0.7, r"(?:see|read|refer to|consult) (?:the )?(?:{name})"),
    "name": (3, 0.5, r"(?:{name})"),
}


#: Label and short identifier, as words, of an "SPDX-License-Identifier" line.
IDENTIFIERS = {
    "mit": r"mit(?: 0)?",
    "x11": r"x11",
    "apache-1.1": r"apache 1 1",
    "apache-2": r"apache 2 0",
    "gpl-1": r"gpl 1 0(?: only| or later)?",
    "gpl-2": r"gpl 2 0(?: only| or later)?",
    "gpl-3": r"gpl 3 0(?: only| or later)?",
    "lgpl-2": r"lgpl 2 0(?: only| or later)?",
    "lgpl-2.1": r"lgpl 2 1(?: only| or later)?",
    "lgpl-3": r"lgpl 3 0(?: only| or later)?",
    "agpl-3": r"agpl 3 0(?: only| or later)?",
    "gfdl": r"gfdl 1 [1-3](?: only| or later)?",
    "isc": r"isc",
    "zlib": r"zlib",
    "libpng": r"libpng(?: 2 0)?",
    "mpl-1.1": r"mpl 1 1",
    "mpl-2": r"mpl 2 0",
    "epl-1": r"epl 1 0",
    "epl-2": r"epl 2 0",
    "cddl": r"cddl 1 [01]",
    "cpl": r"cpl 1 0",
    "artistic-2": r"artistic 2 0",
    "artistic": r"artistic 1 0(?: perl)?",
    "python-2": r"(?:python|psf) 2 0",
    "boost": r"bsl 1 0",
    "openssl": r"openssl",
    "postgresql": r"postgresql",
    "php": r"php 3 0?1?",
    "ruby": r"ruby",
    "ofl": r"ofl 1 [01]",
    "odbl": r"odbl 1 0",
    "eupl": r"eupl 1 [0-2]",
}

#: Names written as one word: label, keyword and pattern.
JOINED_NAMES = [
    ("gpl-2", "gplv2", r"gplv2(?: 0)?"),
    ("gpl-3", "gplv3", r"gplv3(?: 0)?"),
    ("lgpl-2", "lgplv2", r"lgplv2(?! 1)(?: 0)?"),
    ("lgpl-2.1", "lgplv2", r"lgplv2 1"),
    ("lgpl-3", "lgplv3", r"lgplv3(?: 0)?"),
    ("agpl-3", "agplv3", r"agplv3(?: 0)?"),
    ("mpl-2", "mplv2", r"mplv2(?: 0)?"),
    ("apache-2", "apachev2", r"apachev2(?: 0)?"),
]

#: Sentences that only the text or the usual notice of a license has: label, keywords and pattern.
SENTENCES = [
    ("mit", "hereby granted obtaining", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation"),
    ("boost", "hereby granted obtaining accompanying", r"permission is hereby granted free of charge to any person or organi[sz]ation obtaining a copy of the software and accompanying documentation"),
    ("isc", "hereby granted fee", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("postgresql", "hereby granted fee agreement", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("bsd", "redistribution binary forms", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse promote derived", r"neither the names? of (?:[^ ]+ ){1,20}may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising materials mentioning", r"all advertising materials mentioning features or use of this software must display the following acknowledg(?:e)?ment"),
    ("openssl", "openssl toolkit", r"this product includes software developed by the openssl project for use in the openssl toolkit"),
    ("zlib", "misrepresented origin", r"the origin of this software must not be misrepresented"),
    ("apache-2", "applicable agreed basis", r"unless required by applicable law or agreed to in writing software distributed under the licen[sc]e is distributed on an as is basis"),
    ("gpl-2", "redistribute gnu general", r"you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e as published by the free software foundation either version 2 of the licen[sc]e"),
    ("gpl-3", "redistribute gnu general", r"you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e as published by the free software foundation either version 3 of the licen[sc]e"),
    ("lgpl-2.1", "redistribute gnu lesser", r"you can redistribute it and or modify it under the terms of the gnu lesser general public licen[sc]e as published by the free software foundation either version 2 1 of the licen[sc]e"),
    ("lgpl-3", "redistribute gnu lesser", r"you can redistribute it and or modify it under the terms of the gnu lesser general public licen[sc]e as published by the free software foundation either version 3 of the licen[sc]e"),
    ("agpl-3", "redistribute gnu affero", r"you can redistribute it and or modify it under the terms of the gnu affero general public licen[sc]e as published by the free software foundation either version 3 of the licen[sc]e"),
    ("mpl-2", "source mozilla", r"this source code form is subject to the terms of the mozilla public licen[sc]e v 2 0"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("cc0", "associated deed dedicated", r"the person who associated a work with this deed has dedicated the work to the public domain"),
    ("artistic", "artistic package copyright holder", r"the intent of this document is to state the conditions under which a package may be copied such that the copyright holder maintains some semblance of artistic control"),
]


class Rule(NamedTuple):
    """``fixed`` rules are never dropped in favour of others."""

    label: str
    name: str
    keywords: frozenset[bytes]
    pattern: re.Pattern[bytes]
    priority: int
    confidence: float
    fixed: bool


class Detection(NamedTuple):
    first_word: int
    end_word: int
    rule: Rule


def _rule(label: str, name: str, keywords: str, pattern: str, priority: int, confidence: float, fixed: bool) -> Rule:
    words = frozenset(keywords.encode().split())
    return Rule(label, name, words, re.compile(rf"(?<= )(?:{pattern})(?= )".encode()), priority, confidence, fixed)


def default_rules() -> list[Rule]:
    """Fixed phrases, sentences of license texts, identifiers, names in one word, then every license in every wording."""
    fixed = [_rule(label, f"phrase:{text}", text, re.escape(text), 0, 1.0, True) for text, label in PHRASES.items()]
    sentences = [_rule(label, f"sentence:{label}", keywords, pattern, 0, 1.0, False) for label, keywords, pattern in SENTENCES]
    short = [_rule(label, f"short-identifier:{label}", "spdx identifier", rf"spdx licen[sc]e identifier (?:{pattern})", 1, 0.95, False) for label, pattern in IDENTIFIERS.items()]
    joined = [_rule(label, f"joined:{label}", keyword, pattern, 3, 0.5, False) for label, keyword, pattern in JOINED_NAMES]
    return fixed + sentences + short + joined + [
        _rule(label, f"{wording}:{label}", keywords, around.format(name=name), priority, confidence, False)
        for wording, (priority, confidence, around) in WORDINGS.items()
        for label, (keywords, name) in LICENSES.items()
    ]


def uncovered(found: list[Detection]) -> list[Detection]:
    """Detections that no better or longer one covers, in text order. Of equal ones the first stays."""
    kept: list[Detection] = []
    by_priority = defaultdict(list)
    for d in found:
        by_priority[d.rule.priority].append(d)
    for priority in sorted(by_priority):
        better = sorted((d.first_word, d.end_word) for d in kept)
        starts, reach = [s for s, _ in better], list(accumulate((e for _, e in better), max))
        own = -1
        for d in sorted(by_priority[priority], key=lambda d: (d.first_word, -d.end_word, not d.rule.fixed)):
            at = bisect_right(starts, d.first_word)
            if d.rule.fixed or d.end_word > max(own, reach[at - 1] if at else -1):
                kept.append(d)
            own = max(own, d.end_word)
    return sorted(kept, key=lambda d: (d.first_word, d.end_word, d.rule.name))


_BETWEEN = bytes(int(b) or 32 for b in FOLD)


def scan_text(text: bytes, rules: dict[bytes, list[Rule]], gate: frozenset[bytes]) -> tuple[int, list[Detection]]:
    """The number of words and what stays of the detections; ``rules`` by one of their keywords."""
    words = text.translate(_BETWEEN).split()
    present = gate.intersection(words)
    found: list[Detection] = []
    line = b""
    for keyword in present:
        for rule in rules.get(keyword, ()):
            if rule.keywords <= present:
                line = line or b" " + b" ".join(words) + b" "
                at = word = 0
                for m in rule.pattern.finditer(line):
                    word += line.count(b" ", at, m.start()) if at else line.count(b" ", 0, m.start()) - 1
                    at = m.start()
                    found.append(Detection(word, word + m[0].count(b" ") + 1, rule))
    return len(words), uncovered(found)


def scan_licenses(df: DataFrame, key: str = "doc_id", text: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """One row per text: its key, ``n_words`` and the ``detections`` in text order.

    A detection has its label, rule, confidence, whether the rule is a fixed phrase, and the
    range of words ``first_word`` to ``end_word`` (excluded), counted from 0.
    """
    rules = default_rules() if rules is None else rules
    counts: dict[bytes, int] = defaultdict(int)
    for rule in rules:
        for word in rule.keywords:
            counts[word] += 1
    by_keyword = defaultdict(list)
    for rule in rules:  # under the keyword that the fewest rules share
        by_keyword[min(rule.keywords, key=lambda w: (counts[w], w))].append(rule)
    by_keyword, gate = dict(by_keyword), frozenset(counts)
    item = pa.struct([("label", pa.string()), ("rule", pa.string()), ("confidence", pa.float64()), ("fixed", pa.bool_()), ("first_word", pa.int64()), ("end_word", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [scan_text(t.as_py() or b"", by_keyword, gate) for t in batch.column(1).cast(pa.large_binary())]
            detections = [[(d.rule.label, d.rule.name, d.rule.confidence, d.rule.fixed, d.first_word, d.end_word) for d in found] for _, found in results]
            names = [f.name for f in item]
            rows = [[dict(zip(names, d, strict=True)) for d in found] for found in detections]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([n for n, _ in results], pa.int64()), pa.array(rows, pa.list_(item))], [key, "n_words", "detections"])

    kind = "array<struct<label:string,rule:string,confidence:double,fixed:boolean,first_word:long,end_word:long>>"
    return df.select(key, text).mapInArrow(scan, f"`{key}` {df.schema[key].dataType.simpleString()}, n_words long, detections {kind}")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses of every document: fixed phrases and their places, and all labels with a score."""
    found = scan_licenses(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.selectExpr(
        "doc_id",
        "n_words",
        "cast(size(filter(detections, d -> d.fixed)) as long) as n_base",
        "array_min(transform(filter(detections, d -> d.fixed), d -> d.first_word)) as first_word",
        "array_max(transform(filter(detections, d -> d.fixed), d -> d.first_word)) as last_word",
        "array_join(array_sort(array_distinct(transform(filter(detections, d -> d.fixed), d -> d.label))), ',') as base_labels",
        "array_join(array_sort(array_distinct(transform(detections, d -> d.label))), ',') as labels",
        "coalesce(array_max(transform(detections, d -> d.confidence)), 0D) as score",
        "detections",
    )
