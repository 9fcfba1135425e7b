"""Detection rules for software and content licences, in priority order.

Patterns are matched against normalised text (lowercase words joined by single spaces) and must start and end
on word boundaries. Punctuation is removed before matching, so "GPL-2.0" becomes "gpl 2 0".
"""

from itertools import product
from typing import NamedTuple


class Rule(NamedTuple):
    """A licence label, the pattern that detects it, and the confidence of a match."""

    label: str
    pattern: str
    confidence: float


# Base names of the three most common licences.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Patterns by label, taken from the licence texts and their standard notices.
_LICENSE_TEXT_PATTERNS = {
    "mit": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "this permission notice shall be included in all copies or substantial portions",
    ],
    "isc": [
        "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee"
    ],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted",
        "redistributions of source code must retain the (?:above )?copyright notice",
        "redistributions in binary form must reproduce the (?:above )?copyright notice",
    ],
    "bsd-3-clause": [
        r"neither the names? of (?:\S+ ){1,16}may be used to endorse or promote products"
    ],
    "bsd-4-clause": [
        "all advertising materials mentioning features or use of this software must display"
    ],
    "apache-2.0": [
        "licensed to the apache software foundation (?:asf )?under one or more contributor license agreements",
        "unless required by applicable law or agreed to in writing software distributed under the license",
    ],
    "gpl": [
        "the gnu general public license is a free copyleft license",
        "you should have received a copy of the gnu general public license",
    ],
    "lgpl": [
        "you should have received a copy of the gnu (?:lesser|library) general public license"
    ],
    "agpl": [
        "you should have received a copy of the gnu affero general public license"
    ],
    "gfdl": ["with no invariant sections (?:with )?no front cover texts"],
    "mpl-2.0": ["if a copy of the mpl was not distributed with this file"],
    "epl": [
        "the accompanying program is provided under the terms of this eclipse public license"
    ],
    "bsl-1.0": [
        "permission is hereby granted free of charge to any person or organization obtaining a copy"
    ],
    "ofl": [
        "permission is hereby granted free of charge to any person obtaining a copy of the font software"
    ],
    "zlib": [
        "the origin of this software must not be misrepresented",
        "altered source versions must be plainly marked as such",
    ],
    "unlicense": [
        "this is free and unencumbered software released into the public domain"
    ],
    "cc0": ["(?:has|have) waived all copyright and related or neighbou?ring rights"],
    "postgresql": [
        "for any purpose without fee and without a written agreement is hereby granted"
    ],
    "ncsa": ["to deal with the software without restriction"],
    "json": ["the software shall be used for good not evil"],
    "beerware": ["you can buy me a beer in return"],
    "openssl": ["this product includes software developed by the openssl project"],
    "artistic": ["under the same terms as perl itself"],
    "fsfap": [
        "copying and distribution of this file with or without modification are permitted in any medium"
    ],
    "proprietary": [
        "unauthori[sz]ed (?:copying|reproduction|distribution) of this (?:file|document|material|work)",
        "no part of this (?:publication|book|document|work) may be (?:reproduced|copied)",
    ],
}

# URLs where the licences are published.
_URL_PATTERNS = {
    "mit": ["opensource org licenses? mit", "mit license org"],
    "apache-2.0": ["apache org licenses license 2 0"],
    "gpl": ["gnu org (?:licenses|copyleft) gpl"],
    "lgpl": ["gnu org (?:licenses|copyleft) (?:lgpl|lesser)"],
    "agpl": ["gnu org licenses agpl"],
    "gfdl": ["gnu org (?:licenses|copyleft) fdl"],
    "mpl-2.0": ["mozilla org (?:en us )?mpl 2 0"],
    "bsl-1.0": ["boost org license 1 0"],
    "cc0": ["creativecommons org publicdomain zero(?: 1 0)?"],
    "public-domain": ["creativecommons org publicdomain mark"],
    "ofl": ["scripts sil org ofl"],
    "odbl": ["opendatacommons org licenses odbl"],
}

# Licence names and abbreviations.
_NAME_PATTERNS = {
    "mit": [
        "mit licence",
        "mit licen[sc]ed",
        "licen[sc]ed under (?:the )?mit",
        "expat licen[sc]e",
    ],
    "mit-0": ["mit no attribution"],
    "x11": ["x11 licen[sc]e"],
    "apache": [
        "apache (?:software |public )?licen[sc]e",
        "(?:licence|licencia) apache",
        "apache lizenz",
    ],
    "gpl": [
        "(?:gnu )?general public licen[sc]e",
        "(?:gnu )?gpl",
        "licence publique générale gnu",
    ],
    "lgpl": ["(?:gnu )?(?:lesser|library) general public licen[sc]e", "(?:gnu )?lgpl"],
    "agpl": ["(?:gnu )?affero (?:general public licen[sc]e|gpl)", "(?:gnu )?agpl"],
    "gfdl": ["(?:gnu )?free documentation licen[sc]e", "gfdl"],
    "mpl": ["mozilla public licen[sc]e"],
    "epl": ["eclipse public licen[sc]e"],
    "cpl": ["common public licen[sc]e"],
    "cddl": ["common development and distribution licen[sc]e", "cddl"],
    "eupl": ["european union public licen[sc]e", "eupl"],
    "cecill": ["cecill"],
    "osl": ["open software licen[sc]e"],
    "afl": ["academic free licen[sc]e"],
    "ecl": ["educational community licen[sc]e"],
    "artistic": ["artistic licen[sc]e"],
    "lppl": ["latex project public licen[sc]e", "lppl"],
    "ofl": ["(?:sil )?open font licen[sc]e"],
    "zpl": ["zope public licen[sc]e"],
    "php": ["php licen[sc]e"],
    "psf": ["python software foundation licen[sc]e", "psf licen[sc]e"],
    "0bsd": ["0bsd", "zero clause bsd(?: licen[sc]e)?", "bsd zero clause"],
    "bsd-2-clause": [
        "bsd 2 clause",
        "(?:2|two) clause bsd(?: licen[sc]e)?",
        "(?:simplified bsd|freebsd) licen[sc]e",
    ],
    "bsd-3-clause": [
        "bsd 3 clause",
        "(?:3|three) clause bsd(?: licen[sc]e)?",
        "(?:new|revised) bsd licen[sc]e",
    ],
    "bsd-4-clause": [
        "bsd 4 clause",
        "(?:4|four) clause bsd(?: licen[sc]e)?",
        "original bsd licen[sc]e",
    ],
    "bsd": ["bsd (?:style )?licen[sc]ed?"],
    "isc": ["isc licen[sc]e"],
    "zlib": ["zlib (?:libpng )?licen[sc]e"],
    "bsl-1.0": ["boost software licen[sc]e"],
    "ms-pl": ["microsoft public licen[sc]e"],
    "ms-rl": ["microsoft reciprocal licen[sc]e"],
    "upl": ["universal permissive licen[sc]e"],
    "ncsa": ["ncsa open source licen[sc]e"],
    "postgresql": ["postgresql licen[sc]e"],
    "openssl": ["openssl licen[sc]e"],
    "unlicense": ["the unlicense", "unlicense org"],
    "wtfpl": ["wtfpl", r"do what the \S+ you want to public licen[sc]e"],
    "sspl": ["server side public licen[sc]e"],
    "busl": ["business source licen[sc]e"],
    "elastic": ["elastic licen[sc]e"],
    "polyform-noncommercial": ["polyform noncommercial"],
    "odbl": ["open database licen[sc]e", "odbl"],
    "odc-by": ["open data commons attribution", "odc by"],
    "pddl": ["public domain dedication and licen[sc]e"],
    "cdla": ["community data licen[sc]e agreement"],
    "ogl": ["open government licen[sc]e"],
    "free-art": ["free art licen[sc]e", "licence art libre"],
    "cc0": ["cc0", "cc zero", "creative commons (?:zero|cc0)"],
}

# Published versions of licences that have more than one.
_VERSIONS = {
    "apache": ["1.0", "1.1", "2.0"],
    "gpl": ["1.0", "2.0", "3.0"],
    "lgpl": ["2.0", "2.1", "3.0"],
    "agpl": ["1.0", "3.0"],
    "gfdl": ["1.1", "1.2", "1.3"],
    "mpl": ["1.0", "1.1", "2.0"],
    "epl": ["1.0", "2.0"],
    "cddl": ["1.0", "1.1"],
    "eupl": ["1.1", "1.2"],
    "artistic": ["1.0", "2.0"],
    "osl": ["2.1", "3.0"],
    "afl": ["2.1", "3.0"],
    "ofl": ["1.0", "1.1"],
}
_OR_LATER_FAMILIES = ("gpl", "lgpl", "agpl", "gfdl")
_VERSION_PREFIX_PATTERN = "(?: as published by the free software foundation)?(?: either)?(?: version | ver | ?v ?| )?"
_OR_LATER_PATTERN = (
    " or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
)

# Creative Commons licence conditions, their valid combinations, and published versions.
_CC_CONDITIONS = {
    "by": "attribution",
    "nc": "non ?commercial",
    "nd": "no ?deriv(?:ative)?s",
    "sa": "share ?alike",
}
_CC_KINDS = ["by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"]
_CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]

# Phrases that indicate licensing terms without naming a specific licence.
_HINT_PATTERNS = {
    "all-rights-reserved": [
        "all rights reserved",
        "alle rechte vorbehalten",
        "tous droits réservés",
        "todos los derechos reservados",
        "tutti i diritti riservati",
        "todos os direitos reservados",
    ],
    "proprietary": [
        "proprietary and confidential",
        "confidential and proprietary",
        "end user licen[sc]e agreement",
    ],
    "non-commercial": [
        "for non ?commercial (?:use|purposes) only",
        "not for commercial use",
    ],
    "public-domain": [
        "(?:released into|placed in|dedicated to|is in) the public domain"
    ],
    "creative-commons": ["creative commons"],
}


def _build_rules_from_patterns(
    patterns_by_label: dict[str, list[str]], confidence: float
) -> list[Rule]:
    return [
        Rule(label, pattern, confidence)
        for label, patterns in patterns_by_label.items()
        for pattern in patterns
    ]


def _label_to_words(label: str) -> str:
    return label.replace("-", " ").replace(".", " ")


def _build_versioned_rules() -> list[Rule]:
    rules = []
    for family, versions in _VERSIONS.items():
        for version in versions:
            version_pattern = _label_to_words(version).replace(" 0", "(?: 0)?")
            patterns = [
                f"{name}{_VERSION_PREFIX_PATTERN}{version_pattern}"
                for name in _NAME_PATTERNS[family]
            ]
            for pattern in (*patterns, f"{family} v?{_label_to_words(version)}"):
                if family in _OR_LATER_FAMILIES:
                    rules.append(
                        Rule(
                            f"{family}-{version}-or-later",
                            pattern + _OR_LATER_PATTERN,
                            0.9,
                        )
                    )
                rules.append(Rule(f"{family}-{version}", pattern, 0.9))
    return rules


def _build_creative_commons_rules() -> list[Rule]:
    rules = []
    for version, kind in product([*_CC_VERSIONS, None], _CC_KINDS):
        suffix, confidence = (f"-{version}", 0.9) if version else ("", 0.8)
        full_name = " ".join(_CC_CONDITIONS[condition] for condition in kind.split("-"))
        short_name = _label_to_words(kind)
        for name in (
            f"cc {short_name}",
            f"creative commons {full_name}",
            f"creativecommons org licenses {short_name}",
        ):
            rules.append(
                Rule(f"cc-{kind}{suffix}", name + _label_to_words(suffix), confidence)
            )
    return rules


def _build_ordered_rules() -> tuple[Rule, ...]:
    name_rules = [*_build_versioned_rules(), *_build_creative_commons_rules()]
    name_rules += [
        Rule(label, phrase, 0.8) for phrase, label in BASE_PHRASES.items()
    ] + _build_rules_from_patterns(_NAME_PATTERNS, 0.8)
    labels = dict.fromkeys(rule.label for rule in name_rules)
    spdx_rules = [
        Rule(label, f"spdx license identifier {_label_to_words(label)}", 0.99)
        for label in labels
    ]
    return (
        *spdx_rules,
        *_build_rules_from_patterns(_LICENSE_TEXT_PATTERNS, 0.95),
        *_build_rules_from_patterns(_URL_PATTERNS, 0.9),
        *name_rules,
        *_build_rules_from_patterns(_HINT_PATTERNS, 0.5),
    )


RULES = _build_ordered_rules()
