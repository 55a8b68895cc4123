"""Signatures of software and content licences, as patterns over lower-case words.

A pattern is a regular expression whose single spaces stand between words.
"""

from __future__ import annotations

from typing import NamedTuple


class Signature(NamedTuple):
    """One rule: earlier ones win over later ones that match the same words."""

    label: str
    keyword: str  # a pattern can only match where this text occurs
    pattern: str
    score: float


# label: (keyword, identifier in words, name in words)
LICENSES = {
    "agpl": ("affero", "agpl(?: [13](?: 0)?)?(?: only| or later)?", "(?:gnu )?affero general public license(?: version 3)?"),
    "lgpl": ("lesser", "lgpl(?: [23](?: [01])?)?(?: only| or later)?", "(?:gnu )?lesser general public license(?: version [23](?: [01])?)?"),
    "gpl-3.0": ("general", "gpl 3(?: 0)?(?: only| or later)?", "(?:gnu )?general public license (?:version |v)3"),
    "gpl-2.0": ("general", "gpl 2(?: 0)?(?: only| or later)?", "(?:gnu )?general public license (?:version |v)2"),
    "gfdl": ("free", "gfdl(?: 1 [123])?", "(?:gnu )?free documentation license"),
    "apache-2.0": ("apache", "apache 2(?: 0)?", "apache (?:software )?license (?:version )?2(?: 0)?"),
    "apache-1.1": ("apache", "apache 1 1", "apache (?:software )?license (?:version )?1 1"),
    "mit-0": ("attribution", "mit 0", "mit no attribution license"),
    "mit": ("mit", "mit", "mit license"),
    "bsd-2-clause": ("bsd", "bsd 2 clause", "(?:simplified|freebsd|2 clause) bsd license"),
    "bsd-3-clause": ("bsd", "bsd 3 clause", "(?:new|revised|modified|3 clause) bsd license"),
    "bsd-4-clause": ("bsd", "bsd 4 clause", "(?:original|4 clause) bsd license"),
    "isc": ("isc", "isc", "isc license"),
    "mpl": ("mozilla", "mpl [12] [01]", "mozilla public license(?: version [12](?: [01])?)?"),
    "epl": ("eclipse", "epl [12] 0", "eclipse public license(?: version [12](?: 0)?)?"),
    "eupl": ("european", "eupl 1 [012]", "european union public license"),
    "cddl": ("common", "cddl 1 [01]", "common development and distribution license"),
    "cpl": ("common", "cpl 1 0", "common public license"),
    "boost": ("boost", "bsl 1 0", "boost software license(?: version 1(?: 0)?)?"),
    "busl": ("business", "busl 1 1", "business source license(?: 1 1)?"),
    "sspl": ("side", "sspl 1 0", "server side public license"),
    "elastic": ("elastic", "elastic 2 0", "elastic license(?: 2 0)?"),
    "artistic": ("artistic", "artistic [12] 0(?: perl)?", "artistic license(?: 2 0)?"),
    "zlib": ("zlib", "zlib", "zlib license"),
    "libpng": ("libpng", "libpng 2 0", "libpng license"),
    "python": ("python", "psf 2 0|python 2 0", "python software foundation license"),
    "php": ("php", "php 3 01?", "php license"),
    "ruby": ("ruby", "ruby", "ruby license"),
    "ofl": ("font", "ofl 1 [01]", "(?:sil )?open font license"),
    "ms-pl": ("microsoft", "ms pl", "microsoft public license"),
    "ms-rl": ("microsoft", "ms rl", "microsoft reciprocal license"),
    "odbl": ("database", "odbl 1 0", "open (?:data commons open )?database license"),
    "open-government": ("government", "ogl uk [123] 0", "open government license"),
    "unlicense": ("unlicense", "unlicense", "unlicense"),
    "wtfpl": ("want", "wtfpl", "do what the fuck you want to public license"),
    "cc0": ("cc0", "cc0(?: 1 0)?", "(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    "cc-by-nc-nd": ("nc nd", "cc by nc nd(?: [1-4] [05])?", "cc by nc nd(?: [1-4](?: [05])?)?"),
    "cc-by-nc-sa": ("nc sa", "cc by nc sa(?: [1-4] [05])?", "cc by nc sa(?: [1-4](?: [05])?)?"),
    "cc-by-nc": ("by nc", "cc by nc(?: [1-4] [05])?", "cc by nc(?: [1-4](?: [05])?)?"),
    "cc-by-nd": ("by nd", "cc by nd(?: [1-4] [05])?", "cc by nd(?: [1-4](?: [05])?)?"),
    "cc-by-sa": ("by sa", "cc by sa(?: [1-4] [05])?", "cc by sa(?: [1-4](?: [05])?)?"),
    "cc-by": ("cc by", "cc by(?: [1-4] [05])?", "cc by(?: [1-4](?: [05])?)?"),
    "apache": ("apache", "apache", "apache (?:software )?license"),
    "gpl": ("general", "gpl", "(?:gnu )?general public license"),
    "bsd": ("bsd", "bsd", "bsd license"),
    "creative-commons": ("commons", "cc", "creative commons(?: [a-z]+){0,3} license"),
}

# How a text states its licence, from the most to the least certain.
STATEMENTS = (
    ("spdx license identifier (?:{id})", 1.0),
    ("(?:licensed|released|distributed|published|available|provided|shared) under (?:the )?(?:terms of (?:the )?)?(?:{name})", 0.95),
    ("(?:subject to|covered by|governed by|according to|under) (?:the )?(?:terms of (?:the )?)?(?:{name})", 0.9),
    ("license (?:{id})", 0.8),
    ("(?:{name})", 0.7),
)

# label: (keyword, words from the licence's own text)
TEXTS = {
    "mit": ("hereby", "permission is hereby granted free of charge to any person obtaining a copy"),
    "isc": ("permission", "permission to use copy modify and (?:or )?distribute this software for any purpose"),
    "bsd": ("redistribution", "redistribution and use in source and binary forms with or without modification"),
    "gpl": ("redistribute", "this program is free software you can redistribute it and or modify it"),
    "lgpl": ("redistribute", "this library is free software you can redistribute it and or modify it"),
    "mpl": ("mozilla", "this source code form is subject to the terms of the mozilla public license"),
    "apache-2.0": ("compliance", "you may not use this file except in compliance with the license"),
    "unlicense": ("unencumbered", "this is free and unencumbered software released into the public domain"),
    "zlib": ("altered", "altered source versions must be plainly marked as such"),
    "proprietary": ("reserved", "all rights reserved no part of this (?:work|software|publication) may be"),
}

SIGNATURES = tuple(
    [Signature(label, keyword, words, 1.0) for label, (keyword, words) in TEXTS.items()]
    + [
        Signature(label, "license identifier" if "spdx" in form else "license" if "{id}" in form else keyword, form.format(id=ident, name=name), score)
        for form, score in STATEMENTS
        for label, (keyword, ident, name) in LICENSES.items()
    ]
)

# A text without any of these holds no signature; a space stands for all that can part two words.
HINTS = ("licen", "permission", "redistribut", "unencumbered", "altered source", "rights reserved", "cc0", "cc by", "creative commons")
