"""Sentence patterns for licence notices, and rules that map sentence sequences to licences.

Patterns match normalised sentences: lowercased, with "licence" replaced by "license", and
everything except letters, digits and dots in version numbers collapsed to single spaces.
"""

from typing import NamedTuple


class LicenceRule(NamedTuple):
    """Consecutive sentence ids that identify `licence`. A trailing `?` marks an id as optional."""

    licence: str
    sentences: str


_UNDER = (
    "(?:licensed|released|distributed|available|published|provided|modify it) under"
)
_GRANT = (
    f"(?:{_UNDER}"
    "|governed by|subject to|spdx license identifier|^license)"
    " (?:the terms (?:and conditions )?of )?(?:the |an? )?"
)
_VERSION = "(?:version |v ?)?"


def _build_gnu_pattern(acronym: str, variant: str, version: str) -> str:
    name = f"(?:gnu )?(?:{acronym}|{variant}general public license)"
    infix = f"(?: {acronym})?(?: as published by the free software foundation)?(?: either)? ?"
    return f"{name}{infix}{_VERSION}{version}"


def _build_creative_commons_pattern(short_form: str, long_form: str) -> str:
    return f"(?:cc by{short_form}|creative commons attribution{long_form})"


# Licence name patterns for single-sentence grants, keyed by SPDX id. The first match wins.
_LICENCE_NAME_PATTERNS = {
    "Apache-2.0": f"apache (?:software )?(?:license )?{_VERSION}2",
    "MIT": "(?:mit|expat)",
    "ISC": "isc",
    "BSD-3-Clause": "(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    "BSD-2-Clause": "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD": "bsd",
    "AGPL-3.0": _build_gnu_pattern("agpl", "affero ", "3"),
    "LGPL-3.0": _build_gnu_pattern("lgpl", "lesser ", "3"),
    "LGPL-2.1": _build_gnu_pattern("lgpl", "lesser ", r"2\.1"),
    "GPL-3.0": _build_gnu_pattern("gpl", "", "3"),
    "GPL-2.0": _build_gnu_pattern("gpl", "", "2"),
    "GPL": "(?:gnu )?(?:gpl|general public license)",
    "MPL-2.0": f"(?:mpl|mozilla public license) {_VERSION}2",
    "EPL-2.0": f"(?:epl|eclipse public license) {_VERSION}2",
    "BSL-1.0": r"(?:bsl 1\.0|boost software license)",
    "Unlicense": "unlicense",
    "CC0-1.0": "(?:cc0|creative commons (?:cc0|zero))",
    **{
        f"CC-BY{short_form.upper().replace(' ', '-')}{suffix}": _build_creative_commons_pattern(
            short_form, long_form
        )
        + version
        for short_form, long_form in (
            (" nc sa", " non ?commercial share ?alike"),
            (" nc nd", " non ?commercial no ?deriv(?:ative)?s"),
            (" nc", " non ?commercial"),
            (" nd", " no ?deriv(?:ative)?s"),
            (" sa", " share ?alike"),
            ("", ""),
        )
        for suffix, version in (("-4.0", r" 4\.0"), ("-3.0", r" 3\.0"), ("", ""))
    },
}

# The distinguishing phrase of each known sentence, keyed by sentence id. The first match wins.
SENTENCE_PATTERNS = {
    "Denial": f"(?:not|never|no longer|isn t) (?:be )?{_UNDER}",
    **{
        f"Grant:{licence}": _GRANT + pattern
        for licence, pattern in _LICENCE_NAME_PATTERNS.items()
    },
    "MitPermission": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitCondition": "copyright notice and this permission notice shall be included in all copies",
    "IscPermission": "permission to use copy modify and (?:or )?distribute .{0,40}with or without",
    "BsdPermission": "redistribution and use in source and binary forms with or without",
    "BsdSource": "redistributions of source code must retain the (?:above )?copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software",
    "BsdEndorsement": "be used to endorse or promote products derived from this software",
    "ZlibPermission": "permission is granted to anyone to use this software for any purpose",
    "ZlibOrigin": "the origin of this software must not be misrepresented",
    "ApacheFoundation": "licensed to the apache software foundation",
    "ApacheGrant": f"licenses this file to you under the apache license {_VERSION}2",
    "ApacheCompliance": "you may not use this file except in compliance with the license",
    "ApacheDisclaimer": "distributed under the license is distributed on an as is basis",
    "GnuDisclaimer": "distributed in the hope that it will be useful but without any warranty",
    "GnuCopy": "you should have received a copy of the gnu (?:[a-z]+ )?general public license",
    "Unencumbered": "free and unencumbered software released into the public domain",
    "PublicDomain": "(?:is|released|placed|dedicated) (?:in|into|to) the public domain",
    "AsIs": "software is provided .{0,60}as is",
    "OtherGrant": "(?:licensed under|spdx license identifier|released under .{0,60}license)",
    "AllRightsReserved": "all rights reserved",
    "Copyright": "copyright (?:c )?[0-9]{4}",
}

# Fast prefilter: every pattern above requires one of these, so other sentences can be skipped.
KEYWORDS = (
    "licen",
    "right",
    "permi",
    "software",
    "distribut",
    "under",
    "public",
    "govern",
    "subject",
)

# Earlier rules consume their sentences first, so a longer notice takes priority over one it contains.
RULES = (
    LicenceRule(
        "BSD-4-Clause",
        "AllRightsReserved? BsdPermission BsdSource BsdBinary BsdAdvertising",
    ),
    LicenceRule(
        "BSD-3-Clause",
        "AllRightsReserved? BsdPermission BsdSource BsdBinary BsdEndorsement",
    ),
    LicenceRule("BSD-2-Clause", "AllRightsReserved? BsdPermission BsdSource BsdBinary"),
    LicenceRule("MIT", "AllRightsReserved? MitPermission MitCondition"),
    LicenceRule("MIT-0", "AllRightsReserved? MitPermission AsIs"),
    LicenceRule("ISC", "AllRightsReserved? IscPermission"),
    LicenceRule("Zlib", "ZlibPermission ZlibOrigin"),
    LicenceRule("Apache-2.0", "ApacheGrant"),
    LicenceRule("Unlicense", "Unencumbered"),
    *(
        LicenceRule(licence, f"AllRightsReserved? Grant:{licence}")
        for licence in _LICENCE_NAME_PATTERNS
    ),
    LicenceRule("Public-Domain", "PublicDomain"),
    *(
        LicenceRule("Unknown", f"AllRightsReserved? {sentence_id}")
        for sentence_id in (
            "OtherGrant",
            "MitPermission",
            "BsdPermission",
            "ZlibPermission",
        )
    ),
    LicenceRule("All-Rights-Reserved", "AllRightsReserved"),
)

# Licence categories from most to least restrictive, each with a pattern matching its licence ids.
TERMS = {
    "proprietary": "All-Rights-Reserved",
    "restricted": "CC-BY-N[CD].*",
    "unknown": "Unknown",
    "copyleft": "[AL]?GPL.*|[EM]PL.*|CC-BY-SA.*",
    "permissive": ".*",
}
