"""Default notice templates for licence scanning. Labels are lowercase SPDX identifiers."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """The standard text of a licence notice. Key phrases, in square brackets, must match word for word.

    Other words may be missing or replaced. Text without brackets is a single key phrase. If ``yields`` is true,
    a match is suppressed by a more specific match whose key phrase span strictly contains its own.
    """

    label: str
    wording: str
    yields: bool = True


# Short phrases that indicate a licence family or a reservation of rights wherever they occur.
BASE_PHRASES = (
    Template("cc-by", "cc by", yields=False),
    Template("gpl", "general public license", yields=False),
    Template("reserved", "all rights reserved", yields=False),
)

# The SPDX identifiers of widely used licences. A suffix such as -only or -or-later does not change the label.
_SPDX_IDS = """
    0BSD AFL-3.0 AGPL-3.0 Apache-1.1 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSD-4-Clause BSL-1.0 BUSL-1.1
    CC0-1.0 CDDL-1.0 EPL-1.0 EPL-2.0 EUPL-1.2 GFDL-1.3 GPL-2.0 GPL-3.0 ISC LGPL-2.0 LGPL-2.1 LGPL-3.0 MIT MIT-0
    MPL-1.1 MPL-2.0 MS-PL ODbL-1.0 OFL-1.1 PostgreSQL PSF-2.0 SSPL-1.0 Unlicense WTFPL Zlib
""".split()

# GNU licences as (family, name, versions), with versions written as they appear in notices.
_GNU = (
    ("gpl", "GNU General Public License", ("2", "3")),
    ("lgpl", "Lesser General Public License", ("2.1", "3")),
    ("lgpl", "Library General Public License", ("2",)),
    ("agpl", "Affero General Public License", ("3",)),
    ("gfdl", "GNU Free Documentation License", ("1.2", "1.3")),
)

# Spelling variants of the Creative Commons terms that can be combined with Attribution.
_NC = ("NonCommercial", "Non-Commercial")
_ND = ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works")
_SA = ("ShareAlike", "Share Alike")
_CREATIVE_COMMONS = {
    "cc-by-nc": _NC,
    "cc-by-nd": _ND,
    "cc-by-sa": _SA,
    "cc-by-nc-nd": [f"{nc}-{nd}" for nc in _NC for nd in _ND],
    "cc-by-nc-sa": [f"{nc}-{sa}" for nc in _NC for sa in _SA],
}

# The standard notices, names and opening words of the other licences.
_NOTICE_TEXTS = {
    "apache-2.0": (
        "Licensed under the [Apache License], Version [2.0]",
        "Apache License 2.0",
        "Apache 2.0 License",
        "apache.org/licenses/LICENSE-2.0",
    ),
    "artistic-2.0": ("[Artistic License] Version [2.0]",),
    "bsd": (
        "[Redistribution and use] in [source and binary forms], with or without modification",
        "BSD License",
    ),
    "bsd-2-clause": ("BSD 2-Clause", "2-Clause BSD License"),
    "bsd-3-clause": (
        "BSD 3-Clause",
        "3-Clause BSD License",
        "contributors [may be used to endorse or promote products] derived from this software",
    ),
    "bsl-1.0": ("Distributed under the [Boost Software License], Version [1.0]",),
    "cc-by": (
        "under a [Creative Commons Attribution]",
        "creativecommons.org/licenses/by",
    ),
    "cc0-1.0": ("[CC0 1.0] Universal", "creativecommons.org/publicdomain/zero/1.0"),
    "cddl-1.0": ("Common Development and Distribution License",),
    "epl-1.0": ("[Eclipse Public License] v [1.0]", "Eclipse Public License v1.0"),
    "epl-2.0": ("[Eclipse Public License] v [2.0]", "Eclipse Public License v2.0"),
    "isc": (
        "[Permission to use], copy, modify, and/or distribute this software [for any purpose]",
        "ISC License",
    ),
    "mit": (
        "MIT License",
        "[Permission is hereby granted], [free of charge], to any person obtaining a copy",
    ),
    "mpl-1.1": ("[Mozilla Public License] Version [1.1]",),
    "mpl-2.0": ("of the [Mozilla Public License], v. [2.0]",),
    "odbl-1.0": ("Open Database License",),
    "ofl-1.1": ("SIL [Open Font License], Version [1.1]",),
    "unlicense": (
        "This is [free and unencumbered] software released into the public domain",
    ),
    "zlib": ("The [origin of this software must not be misrepresented]",),
}


def _gnu_notices(family: str, name: str, versions: tuple[str, ...]) -> list[Template]:
    patterns = (
        "[{name}], version [{version}]",
        "{name} v{version}",
        "[{name}] as published by the Free Software Foundation, either [version {version}]",
        "{family}v{version}",
    )
    return [Template(family, name)] + [
        Template(
            f"{family}-{float(version)}",
            pattern.format(family=family, name=name, version=version),
        )
        for version in versions
        for pattern in patterns
    ]


def _creative_commons_notices(label: str, spellings: list[str]) -> list[Template]:
    url = f"creativecommons.org/licenses/{label.removeprefix('cc-')}"
    notices = (f"under a [Creative Commons Attribution-{terms}]" for terms in spellings)
    return [Template(label, wording) for wording in (label, url, *notices)]


NOTICES = (
    *(
        Template(label, wording)
        for label, wordings in _NOTICE_TEXTS.items()
        for wording in wordings
    ),
    *(notice for licence in _GNU for notice in _gnu_notices(*licence)),
    *(
        notice
        for licence in _CREATIVE_COMMONS.items()
        for notice in _creative_commons_notices(*licence)
    ),
    *(Template(name.lower(), f"SPDX-License-Identifier: {name}") for name in _SPDX_IDS),
)
