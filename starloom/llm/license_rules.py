"""Patterns for the sentences of common license notices, and rules that map sentence sequences to licenses.

Sentence patterns match normalized text: lowercase, single-spaced, without punctuation except dots in version
numbers, with ``licence`` spelled ``license``, and with the ``NORMALIZATION_RULES`` applied.
"""

from __future__ import annotations

# Prefilter: a sentence must contain one of these stems to be considered part of a notice.
LEGAL_STEMS = (
    "licen",
    "copyright",
    "rights reserved",
    "permission",
    "warrant",
    "liable",
    "redistribut",
    "endorse",
    "advertising",
    "public domain",
    "creative",
    "under",
    "gpl",
)

# (pattern, replacement) pairs that rewrite equivalent phrases to the canonical form used in the patterns below.
NORMALIZATION_RULES = (
    (r"licenc", "licens"),
    (r"\b(gnu )?affero general public license", "agpl"),
    (r"\b(gnu )?(lesser|library) general public license", "lgpl"),
    (r"\b(gnu )?general public license", "gpl"),
    (r"\bmozilla public license", "mpl"),
    (r"\beclipse public license", "epl"),
    (r"\bcreative commons", "cc"),
    (r"\bcc attribution", "cc by"),
    (r"\bnon ?commercial", "nc"),
    (r"\bshare ?alike", "sa"),
    (r"\bno ?deriv(ative)?s", "nd"),
    (r"(?<=gpl)v?(?=\d)", " "),
    (r"\b(version |v ?)(?=\d)", ""),
    (r"(?<=\d)\.0\b", ""),
)

_VERB = "(?:licensed|released|distributed|available|published|provided|offered)"
_UNDER = "under (?:the terms (?:and conditions )?of )?(?:the |an? )?(?:gnu )?"
_GRANT = f"(?:{_VERB} (?:to you )?{_UNDER}|modify it {_UNDER}|^license )"
_PUBLISHER = (
    "(?:license )?(?:as published by the free software foundation )?(?:either )?"
)
_OR_LATER = " (?:of the license )?or (?:at your option )?(?:any )?later"
_GNU_VERSIONS = {"GPL": ("2.0", "3.0"), "LGPL": ("2.0", "2.1", "3.0"), "AGPL": ("3.0",)}
_CC_TERMS = ("BY-NC-ND", "BY-NC-SA", "BY-NC", "BY-ND", "BY-SA", "BY")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _number(version: str) -> str:
    return version.removesuffix(".0").replace(".", r"\.") + r"(?![.\d])"


# Name patterns for licenses that can be granted in a single sentence, keyed by SPDX identifier.
LICENSE_NAME_PATTERNS = {
    "Apache-2.0": "apache (?:software )?(?:license )?" + _number("2.0"),
    "MIT": r"(?:mit|expat)\b",
    "ISC": r"isc\b",
    "BSD-3-Clause": "(?:bsd 3 clause|3 clause bsd|new bsd)",
    "BSD-2-Clause": "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSL-1.0": "boost software license",
    "MPL-2.0": "mpl " + _number("2.0"),
    "EPL-1.0": "epl " + _number("1.0"),
    "EPL-2.0": "epl " + _number("2.0"),
    "Unlicense": r"unlicense\b",
    "CC0-1.0": r"(?:cc )?cc(?:0| zero)\b",
    **{
        f"{family}-{version}-{suffix}": f"{family.lower()} {_PUBLISHER}{_number(version)}{suffix_pattern}"
        for family, versions in _GNU_VERSIONS.items()
        for version in versions
        for suffix, suffix_pattern in (("or-later", _OR_LATER), ("only", ""))
    },
    **{
        f"CC-{terms}-{version}": f"cc {terms.lower().replace('-', ' ')} (?:license )?{_number(version)}"
        for terms in _CC_TERMS
        for version in _CC_VERSIONS
    },
}

# Patterns for known sentences, keyed by sentence ID. Order matters: the first match determines the ID.
SENTENCE_PATTERNS = {
    "denial": rf"\b(?:not|never|no longer) (?:be |been )?{_VERB} under",
    "mit.grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit.notice": "the above copyright notice and this permission notice .{0,40}shall be included in all copies",
    "isc.grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "bsd.grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd.source": "redistributions of source code must retain the above copyright notice",
    "bsd.binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd.advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd.endorsement": "be used to endorse or promote products derived from this software",
    "zlib.grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "mpl.subject": "this source code form is subject to the terms of the mpl "
    + _number("2.0"),
    "unlicense.release": "this is free and unencumbered software released into the public domain",
    **{
        f"grant.{license_id}": _GRANT + pattern
        for license_id, pattern in LICENSE_NAME_PATTERNS.items()
    },
    "dedication": "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "exception.linking": "as a special exception the copyright holders of this library give you permission to link",
    "copy": "you (?:should have received|may obtain) a copy of the",
    "warranty": r"(?:provided|distributed) .{0,60}\bas is\b|without any warranty",
    "liability": "in no event (?:shall|will) .{0,80} liable",
    "reserved": "all rights reserved",
    "copyright": r"\bcopyright (?:c )?\d{4}",
    "unknown": r"\blicense[ds]?\b",
}

# Each rule pairs a license with a pattern over semicolon-terminated sentence IDs. Rules apply in order and
# consume the sentences they match, so a longer notice takes precedence over a shorter one that it contains.
LICENSE_RULES = (
    (
        "BSD-4-Clause",
        "bsd.grant;bsd.source;bsd.binary;bsd.advertising;bsd.endorsement;",
    ),
    ("BSD-3-Clause", "bsd.grant;bsd.source;bsd.binary;bsd.endorsement;"),
    ("BSD-2-Clause", "bsd.grant;bsd.source;bsd.binary;"),
    ("MIT", "mit.grant;mit.notice;"),
    ("MIT-0", "mit.grant;warranty;"),
    ("ISC", "isc.grant;warranty;"),
    ("Zlib", "warranty;(liability;)?zlib.grant;"),
    ("MPL-2.0", "mpl.subject;"),
    ("Unlicense", "unlicense.release;"),
    (
        "GPL-2.0-or-later WITH Classpath-exception-2.0",
        "grant.GPL-2.0-or-later;(warranty;|copy;|unknown;){0,6}exception.linking;",
    ),
    *((license_id, f"grant.{license_id};") for license_id in LICENSE_NAME_PATTERNS),
    ("LicenseRef-Public-Domain", "dedication;"),
    # Most open-source notices start with "all rights reserved", so match only if no earlier rule left a "=" marker.
    ("LicenseRef-All-Rights-Reserved", "^[^=]*reserved;(?=[^=]*+$)"),
)

# Patterns over license identifiers for each category, from most to least restrictive.
CATEGORY_PATTERNS = {
    "proprietary": "All-Rights-Reserved",
    "restricted": "-NC-|-ND-",
    "copyleft": "GPL|MPL|EPL|-SA-",
    "permissive": "^(Apache|MIT|ISC|BSD|BSL|Zlib|CC-BY-)",
    "public_domain": "^(Unlicense|CC0|LicenseRef-Public-Domain)",
}
