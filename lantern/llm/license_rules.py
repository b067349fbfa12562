"""Signature rules that recognise licences in normalised text.

Rules see a text as lower-case words with one space between them; every other
ASCII character separates words, so "Apache License, Version 2.0" reads
``apache license version 2 0``. A rule has a keyword that must occur before its
pattern is tried, and a kind that says how sure a match is. Order matters: of
two equal matches the earlier rule wins.
"""

from __future__ import annotations

import re
from typing import NamedTuple

# Kinds by falling priority, with the confidence of a match.
TAG, NOTICE, ADDRESS, VERSIONED, NAMED, PHRASE = range(6, 0, -1)
CONFIDENCE = {TAG: 1.0, NOTICE: 0.95, ADDRESS: 0.9, VERSIONED: 0.85, NAMED: 0.7, PHRASE: 0.6}


class Rule(NamedTuple):
    label: str
    kind: int
    keyword: str
    pattern: re.Pattern[bytes]


def rule(label: str, kind: int, keyword: str, pattern: str) -> Rule:
    return Rule(label, kind, keyword, re.compile(f"(?<![^ ])(?:{pattern})(?![^ ])".encode()))


# Phrases that always count, whatever surrounds them.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Licences with versions: label, keyword, names, versions.
VERSIONED_NAMES = (
    ("agpl", "affero", r"(?:gnu )?affero general public licen[sc]e", "1.0 3.0"),
    ("agpl", "agpl", r"(?:gnu )?agpl", "1.0 3.0"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[sc]e", "2.1 3.0"),
    ("lgpl", "library", r"(?:gnu )?library general public licen[sc]e", "2.0"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl", "2.0 2.1 3.0"),
    ("gpl", "general public", r"(?:gnu )?general public licen[sc]e", "1.0 2.0 3.0"),
    ("gpl", "gpl", r"(?:gnu )?gpl", "1.0 2.0 3.0"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[sc]e", "1.1 1.2 1.3"),
    ("gfdl", "gfdl", r"gfdl", "1.1 1.2 1.3"),
    ("apache", "apache", r"apache(?: software| public)? licen[sc]e", "1.0 1.1 2.0"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e", "1.0 1.1 2.0"),
    ("mpl", "mpl", r"mpl", "1.0 1.1 2.0"),
    ("epl", "eclipse", r"eclipse public licen[sc]e", "1.0 2.0"),
    ("cddl", "common development", r"common development and distribution licen[sc]e", "1.0 1.1"),
    ("cpl", "common public", r"common public licen[sc]e", "1.0"),
    ("ipl", "ibm public", r"ibm public licen[sc]e", "1.0"),
    ("eupl", "european union", r"european union public licen[sc]e", "1.0 1.1 1.2"),
    ("eupl", "eupl", r"eupl", "1.0 1.1 1.2"),
    ("osl", "open software", r"open software licen[sc]e", "1.0 2.0 2.1 3.0"),
    ("afl", "academic free", r"academic free licen[sc]e", "1.1 1.2 2.0 2.1 3.0"),
    ("artistic", "artistic", r"(?:perl )?artistic licen[sc]e", "1.0 2.0"),
    ("ofl", "open font", r"(?:sil )?open font licen[sc]e", "1.0 1.1"),
    ("bsl", "boost", r"boost software licen[sc]e", "1.0"),
    ("ecl", "educational community", r"educational community licen[sc]e", "1.0 2.0"),
    ("upl", "universal permissive", r"universal permissive licen[sc]e", "1.0"),
    ("cecill", "cecill", r"cecill(?: free software)?(?: licen[sc]e)?", "1.0 1.1 2.0 2.1"),
    ("odbl", "open database", r"(?:odc )?open database licen[sc]e", "1.0"),
    ("odc-by", "open data commons", r"open data commons attribution licen[sc]e", "1.0"),
    ("lppl", "latex project", r"latex project public licen[sc]e", "1.0 1.1 1.2 1.3"),
    ("qpl", "q public", r"q public licen[sc]e", "1.0"),
    ("rpl", "reciprocal public", r"reciprocal public licen[sc]e", "1.1 1.5"),
    ("apsl", "apple public", r"apple public source licen[sc]e", "1.0 1.1 1.2 2.0"),
    ("npl", "netscape", r"netscape public licen[sc]e", "1.0 1.1"),
    ("php", "php", r"php licen[sc]e", "3.0 3.01"),
    ("zpl", "zope", r"zope public licen[sc]e", "1.1 2.0 2.1"),
    ("busl", "business source", r"business source licen[sc]e", "1.0 1.1"),
    ("sspl", "server side public", r"server side public licen[sc]e", "1.0"),
    ("elastic", "elastic", r"elastic licen[sc]e", "1.0 2.0"),
    ("mulan", "mulan", r"mulan permissive software licen[sc]e", "1.0 2.0"),
)

# Terms of Creative Commons licences: label, written terms, terms in addresses and short names.
COMMONS_TERMS = (
    ("cc-by", "attribution", "by"),
    ("cc-by-sa", "attribution share ?alike", "by sa"),
    ("cc-by-nd", "attribution no ?deriv(?:s|atives|ative works)", "by nd"),
    ("cc-by-nc", "attribution non ?commercial", "by nc"),
    ("cc-by-nc-sa", "attribution non ?commercial share ?alike", "by nc sa"),
    ("cc-by-nc-nd", "attribution non ?commercial no ?deriv(?:s|atives|ative works)", "by nc nd"),
)
COMMONS_VERSIONS = "1.0 2.0 2.5 3.0 4.0"

# Licences without versions: label, keyword, names.
PLAIN_NAMES = (
    ("mit", "mit", r"mit(?: x11)? licen[sc]e|the mit licen[sc]e|licen[sc]ed under mit"),
    ("apache-2.0", "apache", r"apache v?2 0"),
    ("mit-0", "mit", r"mit no attribution(?: licen[sc]e)?|mit 0"),
    ("x11", "x11", r"x11 licen[sc]e"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("bsd-2-clause", "bsd", r"(?:2|two) clause bsd(?: licen[sc]e)?|bsd (?:2|two) clause(?: licen[sc]e)?|simplified bsd licen[sc]e|freebsd licen[sc]e"),
    ("bsd-3-clause", "bsd", r"(?:3|three) clause bsd(?: licen[sc]e)?|bsd (?:3|three) clause(?: licen[sc]e)?|(?:new|modified|revised) bsd licen[sc]e"),
    ("bsd-4-clause", "bsd", r"(?:4|four) clause bsd(?: licen[sc]e)?|bsd (?:4|four) clause(?: licen[sc]e)?|original bsd licen[sc]e"),
    ("0bsd", "bsd", r"0bsd|(?:0|zero) clause bsd(?: licen[sc]e)?|bsd (?:0|zero) clause(?: licen[sc]e)?"),
    ("bsd", "bsd", r"bsd(?: style)? licen[sc]e"),
    ("unlicense", "unlicense", r"the unlicense|unlicense org"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("libpng", "libpng", r"libpng licen[sc]e"),
    ("curl", "curl", r"curl licen[sc]e"),
    ("openssl", "openssl", r"openssl licen[sc]e"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("python-2.0", "python", r"python software foundation licen[sc]e|psf licen[sc]e"),
    ("ruby", "ruby", r"ruby licen[sc]e"),
    ("vim", "vim", r"vim licen[sc]e"),
    ("tcl", "tcl", r"tcl(?: tk)? licen[sc]e"),
    ("json", "json", r"json licen[sc]e"),
    ("icu", "icu", r"icu licen[sc]e"),
    ("unicode-dfs-2016", "unicode", r"unicode licen[sc]e agreement data files and software"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e|ms pl"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[sc]e|ms rl"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)? licen[sc]e"),
    ("beerware", "beer", r"beer ?ware licen[sc]e"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0(?: universal)?)?(?: licen[sc]e)?"),
    ("cc", "creative commons", r"creative commons licen[sc]e"),
    ("pddl-1.0", "public domain dedication", r"(?:odc )?public domain dedication and licen[sc]e"),
)

# Sentences that licences and their notices consist of: label, keyword, text.
SENTENCES = (
    ("mit", "permission is hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("isc", "permission to use", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("zlib", "this software is provided", r"this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "do what the", r"do what the fuck you want to(?: public licen[sc]e)?"),
    ("bsl-1.0", "permission is hereby", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("gpl", "free software", r"free software you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e"),
    ("lgpl", "free software", r"free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public licen[sc]e"),
    ("agpl", "free software", r"free software you can redistribute it and or modify it under the terms of the gnu affero general public licen[sc]e"),
    ("apache-2.0", "apache", r"licen[sc]ed under the apache licen[sc]e version 2 0 the licen[sc]e you may not use this file except in compliance"),
    ("mpl-2.0", "mozilla", r"subject to the terms of the mozilla public licen[sc]e v 2 0"),
    ("gfdl", "free documentation", r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation licen[sc]e"),
    ("public-domain", "public domain", r"(?:released|placed|dedicated) (?:in|into|to) the public domain"),
)

# Pages that licences are read at: label, keyword, address.
ADDRESSES = (
    ("apache-2.0", "apache org", r"apache org licenses license 2 0(?: txt| html)?"),
    ("apache-1.1", "apache org", r"apache org licenses license 1 1(?: txt| html)?"),
    ("mit", "opensource org", r"opensource org licenses? mit(?: license)?(?: php| html)?"),
    ("isc", "opensource org", r"opensource org licenses? isc(?: license)?(?: php| html)?"),
    ("bsd-2-clause", "opensource org", r"opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource org", r"opensource org licenses? bsd 3 clause"),
    ("mpl-2.0", "mozilla org", r"mozilla org mpl 2 0"),
    ("mpl-1.1", "mozilla org", r"mozilla org mpl mpl 1 1(?: html)?"),
    ("epl-1.0", "eclipse org", r"eclipse org legal epl v10(?: html)?"),
    ("epl-2.0", "eclipse org", r"eclipse org legal epl 2 0"),
    ("bsl-1.0", "boost org", r"boost org license 1 0(?: txt)?"),
    ("ofl-1.1", "sil org", r"scripts sil org ofl"),
    ("gpl", "gnu org", r"gnu org (?:licenses|copyleft) gpl(?: html| txt)?"),
    ("lgpl", "gnu org", r"gnu org (?:licenses|copyleft) lgpl(?: html| txt)?"),
    ("agpl", "gnu org", r"gnu org licenses agpl(?: html| txt)?"),
    ("cc0-1.0", "creativecommons org", r"creativecommons org publicdomain zero 1 0"),
)


def _number(version: str) -> str:
    """How a version may be written: 2.0 also as 2, v2 or version 2."""
    whole, _, part = version.partition(".")
    return f"(?: version| ver| v)? v?{whole}" + (f"(?: {part})?" if part == "0" else f" {part}")


def _versioned(label: str, keyword: str, names: str, versions: str) -> list[Rule]:
    found = []
    for version in versions.split():
        number = _number(version)
        joined = rf"(?:{names})v{version.split('.')[0]}" if version.endswith(".0") else rf"(?:{names})v{version.replace('.', ' ')}"
        # Machine-readable tags, as in "SPDX-License-Identifier: GPL-2.0-only".
        tag = "spdx license identifier " + f"{label}-{version}".replace("-", " ").replace(".", " ")
        found.append(rule(f"{label}-{version}", VERSIONED, keyword, f"(?:{names}){number}|{joined}"))
        found.append(rule(f"{label}-{version}", TAG, "spdx", f"{tag}(?: only)?"))
        if label.endswith("gpl"):
            later = r"(?: of the licen[sc]e)? or (?:at your option )?(?:any )?later(?: version)?"
            found.append(rule(f"{label}-{version}-or-later", VERSIONED, keyword, f"(?:(?:{names}){number}|{joined}){later}"))
            found.append(rule(f"{label}-{version}-or-later", TAG, "spdx", f"{tag} or later"))
    return found


def _commons() -> list[Rule]:
    found = []
    for label, written, short in COMMONS_TERMS:
        for version in COMMONS_VERSIONS.split():
            number, dotted = _number(version), version.replace(".", " ")
            found += [
                rule(f"{label}-{version}", TAG, "spdx", f"spdx license identifier cc {short} {dotted}"),
                rule(f"{label}-{version}", ADDRESS, "creativecommons org", f"creativecommons org licenses {short} {dotted}"),
                rule(f"{label}-{version}", VERSIONED, "creative commons", f"creative commons {written}(?: international| unported| generic)?{number}"),
                rule(f"{label}-{version}", VERSIONED, "cc by", f"cc {short}{number}"),
            ]
        found.append(rule(label, NAMED, "creative commons", f"creative commons {written}(?: licen[sc]e)?"))
        found.append(rule(label, NAMED, "cc by", f"cc {short}"))
    return found


def build_rules() -> list[Rule]:
    """All rules in order. Phrases come last and carry the kind PHRASE."""
    rules = [r for row in VERSIONED_NAMES for r in _versioned(*row)]
    rules += _commons()
    rules += [rule(label, NOTICE, keyword, text) for label, keyword, text in SENTENCES]
    rules += [rule(label, ADDRESS, keyword, text) for label, keyword, text in ADDRESSES]
    rules += [rule(label, NAMED, keyword, text) for label, keyword, text in PLAIN_NAMES]
    rules += [
        rule(label, TAG, "spdx", "spdx license identifier " + re.sub("[-.]", " ", label)) for label, *_ in PLAIN_NAMES if label not in ("bsd", "cc")
    ]
    # A name alone says the family, but these three letters may mean something else.
    rules += [rule(label, NAMED, keyword, names) for label, keyword, names, _ in VERSIONED_NAMES if keyword != "mpl"]
    return rules + [rule(label, PHRASE, phrase, phrase) for phrase, label in PHRASES.items()]
