"""Licence recognition by sentences.

Known sentences of licence notices are looked up in each text, and the sequence
of identifiers found is held against ordered rules. A rule names a licence and
the sentences that must appear in that order, with any other text between them.

Texts and known sentences are reduced to their words in the same way, so line
breaks, comment marks and punctuation don't matter. Short statements must fill
whole lines or sentences, since prose may quote them; the long clauses of legal
texts count wherever they stand.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.text import whole

# Short statements: an opening, the name of a licence and perhaps a pointer to its file, as patterns over plain words.
OPENING = (
    r"(?:this (?:project|work|software|program|library|package|module|file|code) is )?"
    r"(?:licensed|released|distributed|available) under (?:the terms of )?(?:the |an? )?"
)
POINTER = r"(?: see (?:the )?(?:(?:licen[sc]e|copying|md|txt|file) ?){1,8}(?:for (?:more |full )?(?:details|information))?)?"
NAMES = {
    "mit-notice": ("MIT License", "MIT"),
    "apache-notice": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0"),
    "bsd2-notice": ("BSD 2-Clause License", "2-Clause BSD License"),
    "bsd3-notice": ("BSD 3-Clause License", "3-Clause BSD License"),
    "isc-notice": ("ISC License",),
    "mpl2-notice": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    "boost-notice": ("Boost Software License, Version 1.0", "Boost Software License 1.0"),
    "zlib-notice": ("zlib License",),
    "cc-by-4": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "cc-by-sa-4": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "cc-by-nc-4": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
}
GNU_NAMES = (
    ("gpl2-notice", "General", "GPL", "2", "2.0"),
    ("gpl3-notice", "General", "GPL", "3", "3.0"),
    ("lgpl2.1-notice", "Lesser General", "LGPL", "2.1", "2.1"),
    ("lgpl3-notice", "Lesser General", "LGPL", "3", "3.0"),
    ("agpl3-notice", "Affero General", "AGPL", "3", "3.0"),
)
for found, name, short, version, full in GNU_NAMES:
    spelled = [f"{x}{v}" for x in (f"GNU {name} Public License, version ", f"GNU {name} Public License v") for v in (version, full)]
    brief = [f"{gnu}{short}{v}{x}" for gnu in ("", "GNU ") for v in ("v", " v", " ", " version ") for x in (version, full)]
    NAMES[found] = (*spelled, *brief, *(f"{x} License" for x in brief))

# Clauses of the official notices, without the names that each project fills in.
CLAUSES = {
    'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
    "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
    "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions": "mit-grant",
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software": "mit-condition",
    'Licensed under the Apache License, Version 2.0 (the "License")': "apache-notice",
    "you may not use this file except in compliance with the License": "apache-condition",
    "You may obtain a copy of the License at": "apache-copy",
    "but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE": "gpl-warranty",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd-grant",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer": "bsd-source",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution": "bsd-binary",
    "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-names",
    "may not be used to endorse or promote products derived from this software without specific prior written permission": "bsd-names",
    "distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl2-notice",
    "This is free and unencumbered software released into the public domain": "unlicense-notice",
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
    "and accompanying documentation covered by this license": "boost-grant",
    "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
    "and to alter it and redistribute it freely, subject to the following restrictions": "zlib-grant",
}
GNU_LICENCES = (
    ("gpl2-grant", "General", "2"),
    ("gpl3-grant", "General", "3"),
    ("lgpl2-grant", "Library General", "2"),
    ("lgpl2.1-grant", "Lesser General", "2.1"),
    ("lgpl3-grant", "Lesser General", "3"),
    ("agpl3-grant", "Affero General", "3"),
)
PUBLISHED = "as published by the Free Software Foundation"
CLAUSES |= {
    f"under the terms of the GNU {name} Public License {rest}": found
    for found, name, version in GNU_LICENCES
    for rest in (
        f"{PUBLISHED}, either version {version} of the License",
        f"{PUBLISHED}, version {version} of the License",
        f"version {version} {PUBLISHED}",
    )
}

# Licence and the sentences that show it, in order. Of the BSD rules the longer one comes first and excludes the shorter.
RULES = (
    ("MIT", ("mit-grant", "mit-condition")),
    ("MIT", ("mit-notice",)),
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-condition", "apache-copy")),
    ("GPL-3.0", ("gpl3-notice",)),
    ("GPL-3.0", ("gpl3-grant",)),
    ("GPL-2.0", ("gpl2-notice",)),
    ("GPL-2.0", ("gpl2-grant",)),
    ("LGPL-2.0", ("lgpl2-grant",)),
    ("LGPL-2.1", ("lgpl2.1-notice",)),
    ("LGPL-2.1", ("lgpl2.1-grant",)),
    ("LGPL-3.0", ("lgpl3-notice",)),
    ("LGPL-3.0", ("lgpl3-grant",)),
    ("AGPL-3.0", ("agpl3-notice",)),
    ("AGPL-3.0", ("agpl3-grant",)),
    ("BSD-3-Clause", ("bsd3-notice",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd2-notice",)),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("ISC", ("isc-notice",)),
    ("ISC", ("isc-grant",)),
    ("MPL-2.0", ("mpl2-notice",)),
    ("Unlicense", ("unlicense-notice",)),
    ("BSL-1.0", ("boost-notice",)),
    ("BSL-1.0", ("boost-grant",)),
    ("Zlib", ("zlib-notice",)),
    ("Zlib", ("zlib-grant",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4",)),
    ("CC-BY-4.0", ("cc-by-4",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4",)),
)
# Tags of source files name a licence by the same identifiers as the rules, or several in an expression.
TAG = r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+() \t-]+)"
TAG_VARIANT = r"(?:-only|-or-later|\+)$"
TAGS = {name: f"{name.lower()}-tag" for name, _ in RULES}
RULES += tuple((name, (tag,)) for name, tag in TAGS.items())
EXCLUDES = {"BSD-3-Clause": "BSD-2-Clause"}

# A full stop or colon ends a sentence; a dot inside a version number doesn't.
SENTENCE_END = r"[.;:!?](?=[\s\"')]|$)"
# Comment marks of source files stand between words, so they vanish with other punctuation.
NOT_IN_WORDS = r"[^a-z0-9\n]+"
# Every known sentence holds one of these words, so other texts aren't searched at all.
CUE = r"(?i)licen[sc]e|redistribut|permission|copyright|warranty|CC BY|endorse|without fee|public domain|(?:released|distributed|available)\s+under"


def _words(sentence: str) -> str:
    return re.sub(NOT_IN_WORDS, " ", sentence.lower()).strip()


STATEMENTS = {_words(name): found for found, names in NAMES.items() for name in names}
SENTENCES = {_words(clause): found for clause, found in CLAUSES.items()}


def _any_of(sentences: dict[str, str]) -> str:
    """A pattern for the sentences, the longest first."""
    return "|".join(sorted(sentences, key=len, reverse=True))


# Line breaks may stand between any words.
STATEMENT = rf"{OPENING}(?:{_any_of(STATEMENTS)}){POINTER}"
KNOWN = rf"(?m)^(?:{STATEMENT})$|\b(?:{_any_of(SENTENCES)})\b".replace(" ", r"[ \n]")


def _lookup(known: dict[str, str], key: Column) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for pair in known.items() for x in pair]), key)


def tag_ids(text: Column) -> Column:
    """Identifiers of the licences that the licence tags of a text name."""
    named = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(TAG), F.lit(1)), lambda tag: F.split(tag, r"[() \t]+")))
    return F.array_compact(F.transform(named, lambda name: _lookup(TAGS, F.regexp_replace(name, TAG_VARIANT, ""))))


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in text order, then those of its licence tags."""
    # One line for each line or sentence, with single spaces between its words.
    lines = F.regexp_replace(F.regexp_replace(F.lower(text), SENTENCE_END, "\n"), NOT_IN_WORDS, " ")
    lines = F.trim(F.regexp_replace(lines, r" ?\n[ \n]*", "\n"))
    name = lambda s: F.regexp_extract(s, rf"^{OPENING}({_any_of(STATEMENTS)}){POINTER}$", 1)
    known = lambda s: F.coalesce(_lookup(SENTENCES, s), _lookup(STATEMENTS, name(s)))
    found = F.transform(F.regexp_extract_all(lines, F.lit(KNOWN), F.lit(0)), lambda s: known(F.translate(s, "\n", " ")))
    return F.when(text.rlike(CUE), F.concat(found, tag_ids(text))).otherwise(F.array().cast("array<string>"))


def matched_licences(ids: Column) -> Column:
    """Licences whose rule the sequence of identifiers meets, in the order of the rules."""
    joined = F.concat(F.lit(" "), F.array_join(ids, " "), F.lit(" "))
    hits = [F.when(joined.rlike(r" (?:.* )?".join(["", *(f"{x}(?= )" for x in rule)])), F.lit(name)) for name, rule in RULES]
    named = F.array_distinct(F.array_compact(F.array(*hits)))
    for longer, shorter in EXCLUDES.items():
        named = F.when(F.array_contains(named, longer), F.array_remove(named, shorter)).otherwise(named)
    return named


def find_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``sentence_ids`` and ``licences`` (both string arrays) to every document.

    Columns of those names are replaced. A NULL or empty text has no sentences
    and no licences. Every row is judged alone, so repeated rows get equal
    results and an empty table gives an empty result.
    """
    return (
        docs.withColumn("sentence_ids", sentence_ids(whole(F.col(text))))
        .withColumn("licences", F.when(F.size("sentence_ids") > 0, matched_licences(F.col("sentence_ids"))).otherwise(F.array().cast("array<string>")))
    )
