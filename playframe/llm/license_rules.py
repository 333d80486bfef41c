"""Sentence patterns and the ordered rules that identify each licence.

Patterns come from the licence texts and their standard notices. They match normalised text: lowercased, with each
run of non-alphanumeric characters collapsed to a single space, and with "licence" spelt "license".
"""

from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)

_GRANT = "(?:licensed|released|distributed|available|provided|published|offered) under"
_IDENTIFIER = "spdx license identifier"

SENTENCE_PATTERNS = {
    # Short notices.
    "denial": f"(?:not|never|no longer) (?:be |been )?{_GRANT}",
    "grant": f"{_GRANT}|{_IDENTIFIER}|subject to the terms of|governed by (?:a|an|the)",
    "free_software": "is free software you can redistribute it and or modify it",
    "all_rights_reserved": "all rights reserved",
    "public_domain": "(?:released into|dedicated to|placed in) the public domain",
    # Licence names.
    "mit": f"mit (?:style )?license|(?<={_IDENTIFIER} |under )mit",
    "isc": f"isc license|(?<={_IDENTIFIER} )isc",
    "apache": r"apache (?:software )?license|apache(?= v?\d)",
    "bsd_3": "bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd",
    "bsd_2": "bsd 2 clause|2 clause bsd|simplified bsd",
    "mpl": "mozilla public license|mpl",
    "epl": "eclipse public license|epl",
    "agpl": "affero general public license|agpl",
    "lgpl": "(?:lesser|library) general public license|lgpl",
    "gpl": "gnu general public license|gpl",
    "cc_zero": "cc0|creative commons zero",
    "cc_by": "cc by|creative commons attribution",
    "non_commercial": "(?<=cc by )nc|(?<=attribution )non ?commercial",
    "share_alike": "(?<=cc by |by nc )sa|(?<=attribution |commercial )share ?alike",
    "no_derivatives": "(?<=cc by |by nc )nd|(?<=attribution |commercial )no ?deriv(?:ative)?s",
    # Versions.
    "v2_1": "(?<=version |license |pl |v )v?2 1",
    "v2": "(?<=version |license |apache |pl |v )v?2(?! [1-9])",
    "v3": "(?<=version |license |pl |v )v?3|3 0",
    "v4": "4 0",
    "or_later": "any later version|or later",
    # Full licence texts.
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": "the above copyright notice and this permission notice shall be included",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any purpose",
    "as_is": "software is provided (?:by .{1,80} )?as is",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "apache_terms": "terms and conditions for use reproduction and distribution",
    "verbatim_copies": "everyone is permitted to copy and distribute verbatim copies of this license document",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "zlib_altered": "altered source versions must be plainly marked as such",
    "unencumbered": "this is free and unencumbered software",
}

# Prefilter: every rule requires one of these keywords, so texts without any skip sentence splitting.
CUE_PATTERN = r"(?=[deglmprt])(?:licen[cs]|[de]\W+under\b|terms|governed|rights|domain|permi[st]|redistribut|misrepresented)"


@dataclass(frozen=True)
class LicenseRule:
    """An ordered sequence of sentence labels that identifies a licence. ``a|b`` matches either label."""

    license: str
    category: str
    sentences: str


def _build_gnu_rules(
    name: str, category: str, versions: dict[str, str]
) -> list[LicenseRule]:
    family = name.lower()
    rules = [
        rule
        for version, number in versions.items()
        for rule in (
            LicenseRule(
                f"{name}-{number}-or-later",
                category,
                f"grant|free_software {family} {version} or_later",
            ),
            LicenseRule(
                f"{name}-{number}-only",
                category,
                f"grant|free_software {family} {version}",
            ),
            LicenseRule(
                f"{name}-{number}-only", category, f"{family} {version} verbatim_copies"
            ),
        )
    ]
    return [*rules, LicenseRule(name, category, f"grant|free_software {family}")]


def _build_creative_commons_rules(
    name: str, category: str, terms: str
) -> list[LicenseRule]:
    versions = {"-4.0": "v4", "-3.0": "v3", "": ""}
    return [
        LicenseRule(name + suffix, category, f"grant cc_by {terms} {version}")
        for suffix, version in versions.items()
    ]


# The first matching rule consumes its sentences, so a rule must precede any shorter rules it contains.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_endorsement"
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary"),
    LicenseRule("BSD-3-Clause", "permissive", "grant bsd_3"),
    LicenseRule("BSD-2-Clause", "permissive", "grant bsd_2"),
    LicenseRule("MIT OR Apache-2.0", "permissive", "grant mit apache v2"),
    LicenseRule("MIT", "permissive", "mit_grant mit_condition"),
    LicenseRule("MIT", "permissive", "grant mit"),
    LicenseRule("ISC", "permissive", "isc_grant as_is"),
    LicenseRule("ISC", "permissive", "grant isc"),
    LicenseRule("Zlib", "permissive", "zlib_origin zlib_altered"),
    LicenseRule("Apache-2.0", "permissive", "grant apache v2"),
    LicenseRule("Apache-2.0", "permissive", "apache v2 apache_terms"),
    LicenseRule("Apache", "permissive", "grant apache"),
    LicenseRule("MPL-2.0", "weak_copyleft", "grant mpl v2"),
    LicenseRule("EPL-2.0", "weak_copyleft", "grant epl v2"),
    *_build_gnu_rules("AGPL", "copyleft", {"v3": "3.0"}),
    *_build_gnu_rules(
        "LGPL", "weak_copyleft", {"v3": "3.0", "v2_1": "2.1", "v2": "2.0"}
    ),
    *_build_gnu_rules("GPL", "copyleft", {"v3": "3.0", "v2": "2.0"}),
    *_build_creative_commons_rules(
        "CC-BY-NC-SA", "restricted", "non_commercial share_alike"
    ),
    *_build_creative_commons_rules(
        "CC-BY-NC-ND", "restricted", "non_commercial no_derivatives"
    ),
    *_build_creative_commons_rules("CC-BY-NC", "restricted", "non_commercial"),
    *_build_creative_commons_rules("CC-BY-ND", "restricted", "no_derivatives"),
    *_build_creative_commons_rules("CC-BY-SA", "copyleft", "share_alike"),
    *_build_creative_commons_rules("CC-BY", "permissive", ""),
    LicenseRule("CC0-1.0", "public_domain", "grant cc_zero"),
    LicenseRule("Unlicense", "public_domain", "unencumbered public_domain"),
    LicenseRule("Public-Domain", "public_domain", "public_domain"),
    LicenseRule("All-Rights-Reserved", "proprietary", "all_rights_reserved"),
)
