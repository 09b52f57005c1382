"""Signature rules for license statements.

Patterns are matched against words in lower case with one blank between them, so
"CC-BY-NC 4.0" reads "cc by nc 4 0".  Rules are ordered: the priority of a rule is
its place in ``RULES``, and an earlier rule wins over a later one on the same
words.  ``keyword`` begins a word (or words) of every
match.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str


# Statements that every scan reports, whatever else overlaps them.
BASE_RULES = [
    Rule("mit", "under the mit license", "under the mit license"),
    Rule("apache-2", "apache license version 2", "apache license version 2"),
    Rule("cc-by-nc", "cc by nc", "cc by nc"),
]

_V = "(?:v|version |v )?"
_LICENSED = "(?:(?:is |are )?(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of (?:the )?)?)?"


def _gnu() -> list[Rule]:
    """GNU licenses by name or short form, with their versions, "or later" before "only"."""
    rules = []
    for label, name, short, versions in (
            ("agpl", "gnu affero general public", "agpl", ("3", "1")),
            ("lgpl", "gnu (?:lesser|library) general public", "lgpl", ("3", "2 1", "2")),
            ("gpl", "gnu general public", "gpl", ("3", "2", "1")),
            ("gfdl", "gnu free documentation", "gfdl", ("1 3", "1 2", "1 1"))):
        for version in versions:
            number = version if " " in version else f"{version}(?: 0)?"
            dotted = version.replace(" ", ".") if " " in version else f"{version}.0"
            later = "(?:or (?:\\(?at your option\\)? ?)?(?:any )?later|plus)"
            for keyword, start in (("gnu", f"{name} licen[cs]e"), (short, f"(?:gnu )?{short}")):
                rules.append(Rule(f"{label}-{dotted}-or-later", keyword,
                                  f"{_LICENSED}{start} {_V}{number}(?: of the licen[cs]e)? {later}(?: version)?"))
                rules.append(Rule(f"{label}-{dotted}", keyword, f"{_LICENSED}{start} {_V}{number}(?: only)?"))
            rules.append(Rule(f"{label}-{dotted}", f"{short}v{version[0]}", f"{short}v{number}"))
        rules.append(Rule(label, "gnu", f"{_LICENSED}{name} licen[cs]e"))
        rules.append(Rule(label, short, f"{_LICENSED}(?:gnu )?{short}"))
    return rules


def _creative_commons() -> list[Rule]:
    """Creative Commons licenses by initials or by name, with and without version."""
    rules = []
    for label, words in (("by-nc-nd", "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
                         ("by-nc-sa", "attribution non ?commercial share ?alike"),
                         ("by-nc", "attribution non ?commercial"),
                         ("by-nd", "attribution no ?deriv(?:ative)?s?(?: works)?"),
                         ("by-sa", "attribution share ?alike"),
                         ("by", "attribution")):
        initials = label.replace("-", " ")
        for version in ("4 0", "3 0", "2 5", "2 0", "1 0"):
            name = f"cc-{label}-{version.replace(' ', '.')}"
            rules.append(Rule(name, f"cc {initials}", f"cc {initials} {_V}{version}"))
            rules.append(Rule(name, "creative commons", f"{_LICENSED}creative commons {words} {_V}{version}"))
        rules.append(Rule(f"cc-{label}", f"cc {initials}", f"cc {initials}"))
        rules.append(Rule(f"cc-{label}", "creative commons", f"{_LICENSED}creative commons {words}"))
        rules.append(Rule(f"cc-{label}", "creativecommons org", f"creativecommons org licenses {initials}"))
    return rules


_SINGLE = [
    Rule("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    Rule("cc0-1.0", "creative commons", "creative commons (?:cc0|zero)(?: 1 0)?(?: universal)?"),
    Rule("apache-2", "apache", f"{_LICENSED}apache (?:software )?licen[cs]e (?:v|version |v )2(?: 0)?"),
    Rule("apache-2", "apache 2", f"{_LICENSED}apache 2(?: 0)?(?: licen[cs]e)?"),
    Rule("apache-2", "www apache org", "www apache org licenses license 2 0"),
    Rule("apache-1.1", "apache", "apache (?:software )?licen[cs]e (?:v|version |v )?1 1"),
    Rule("apache-1.0", "apache", "apache (?:software )?licen[cs]e (?:v|version |v )?1 0"),
    Rule("apache", "apache", f"{_LICENSED}apache (?:software )?licen[cs]e"),
    Rule("mit", "permission is hereby granted free of charge",
         "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Rule("mit", "mit licen", f"{_LICENSED}mit licen[cs]e"),
    Rule("mit", "mit x11", f"{_LICENSED}mit x11 licen[cs]e"),
    Rule("mit", "license mit", "license mit"),
    Rule("mit-0", "mit no attribution", "mit no attribution(?: licen[cs]e)?"),
    Rule("isc", "isc licen", f"{_LICENSED}isc licen[cs]e"),
    Rule("isc", "permission to use copy modify", "permission to use copy modify and or distribute this software for any purpose"),
    Rule("bsd-4-clause", "advertising materials", "all advertising materials mentioning features or use of this software"),
    Rule("bsd-3-clause", "nor the names of", "nor the names of (?:its|any) contributors"),
    Rule("bsd-3-clause", "bsd", f"{_LICENSED}(?:bsd (?:3|three) clause|(?:3|three) clause bsd|new bsd|modified bsd)(?: licen[cs]e)?"),
    Rule("bsd-2-clause", "bsd", f"{_LICENSED}(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd|freebsd)(?: licen[cs]e)?"),
    Rule("bsd-4-clause", "bsd", f"{_LICENSED}(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)(?: licen[cs]e)?"),
    Rule("0bsd", "0bsd", "0bsd"),
    Rule("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    Rule("bsd", "bsd", f"{_LICENSED}bsd (?:style )?licen[cs]e"),
    Rule("mpl-2.0", "mozilla", f"{_LICENSED}mozilla public licen[cs]e {_V}2(?: 0)?"),
    Rule("mpl-1.1", "mozilla", f"{_LICENSED}mozilla public licen[cs]e {_V}1 1"),
    Rule("mpl", "mozilla", f"{_LICENSED}mozilla public licen[cs]e"),
    Rule("mpl-2.0", "mpl", "mpl 2(?: 0)?"),
    Rule("epl-2.0", "eclipse", f"{_LICENSED}eclipse public licen[cs]e {_V}2(?: 0)?"),
    Rule("epl-1.0", "eclipse", f"{_LICENSED}eclipse public licen[cs]e {_V}1(?: 0)?"),
    Rule("epl", "eclipse", f"{_LICENSED}eclipse public licen[cs]e"),
    Rule("edl-1.0", "eclipse", "eclipse distribution licen[cs]e(?: v 1 0)?"),
    Rule("cddl-1.1", "cddl", "cddl 1 1"),
    Rule("cddl-1.0", "cddl", "cddl(?: 1 0)?"),
    Rule("cddl", "common development and distribution", "common development and distribution licen[cs]e"),
    Rule("cpl-1.0", "common public", "common public licen[cs]e(?: version 1 0)?"),
    Rule("eupl-1.2", "european union public", f"european union public licen[cs]e {_V}1 2"),
    Rule("eupl", "european union public", "european union public licen[cs]e"),
    Rule("eupl-1.2", "eupl", "eupl 1 2"),
    Rule("artistic-2.0", "artistic", f"artistic licen[cs]e {_V}2(?: 0)?"),
    Rule("artistic-1.0", "artistic", "artistic licen[cs]e"),
    Rule("zlib", "zlib", "zlib(?: libpng)? licen[cs]e"),
    Rule("zlib", "provided as is without any express or implied warranty", "this software is provided as is without any express or implied warranty"),
    Rule("libpng", "libpng", "libpng licen[cs]e"),
    Rule("boost-1.0", "boost", "boost software licen[cs]e(?: version 1 0)?"),
    Rule("unlicense", "unlicense", "(?:the )?unlicense"),
    Rule("unlicense", "free and unencumbered software", "free and unencumbered software released into the public domain"),
    Rule("wtfpl", "wtfpl", "wtfpl"),
    Rule("wtfpl", "what the fuck you want", "do what the fuck you want to public licen[cs]e"),
    Rule("python-2.0", "python software foundation", "python software foundation licen[cs]e(?: version 2)?"),
    Rule("postgresql", "postgresql", "postgresql licen[cs]e"),
    Rule("php-3.01", "php", "php licen[cs]e(?: version 3 01)?"),
    Rule("ruby", "ruby", "(?:the )?ruby licen[cs]e"),
    Rule("openssl", "openssl", "openssl licen[cs]e"),
    Rule("ofl-1.1", "open font", "(?:sil )?open font licen[cs]e(?: version 1 1)?"),
    Rule("odbl-1.0", "open database", "open database licen[cs]e(?: 1 0)?"),
    Rule("odbl-1.0", "odbl", "odbl(?: 1 0)?"),
    Rule("odc-by-1.0", "open data commons", "open data commons attribution licen[cs]e"),
    Rule("pddl-1.0", "public domain dedication and", "public domain dedication and licen[cs]e"),
    Rule("ogl-uk-3.0", "open government", "open government licen[cs]e(?: v3 0)?"),
    Rule("ms-pl", "microsoft public", "microsoft public licen[cs]e"),
    Rule("ms-rl", "microsoft reciprocal", "microsoft reciprocal licen[cs]e"),
    Rule("ncsa", "ncsa", "(?:university of illinois )?ncsa open source licen[cs]e"),
    Rule("w3c", "w3c", "w3c (?:software|document) (?:notice and )?licen[cs]e"),
    Rule("afl-3.0", "academic free", f"academic free licen[cs]e(?: {_V}3 0)?"),
    Rule("osl-3.0", "open software", f"open software licen[cs]e(?: {_V}3 0)?"),
    Rule("vim", "vim", "vim licen[cs]e"),
    Rule("beerware", "beer", "beer ?ware licen[cs]e"),
    Rule("sspl-1.0", "server side public", "server side public licen[cs]e"),
    Rule("busl-1.1", "business source", "business source licen[cs]e(?: 1 1)?"),
    Rule("elastic-2.0", "elastic", "elastic licen[cs]e(?: 2 0)?"),
    Rule("commons-clause", "commons clause", "commons clause(?: licen[cs]e condition)?"),
    Rule("openrail", "openrail", "(?:bigscience |creativeml )?openrail(?: m)?"),
    Rule("public-domain", "public domain", "(?:in|into|to) the public domain"),
    Rule("proprietary", "all rights reserved", "all rights reserved"),
    Rule("proprietary", "proprietary", "proprietary and confidential"),
    Rule("proprietary", "licensed materials", "licensed materials property of"),
]

RULES = [*_gnu(), *_creative_commons(), *_SINGLE]
