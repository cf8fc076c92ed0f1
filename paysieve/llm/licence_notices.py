"""Notice templates used to detect common licences."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product


@dataclass(frozen=True)
class LicenceTemplate:
    """Reference text for the licence ``label``. A match must contain all ``key_phrases`` word for word."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Licence names that assign their label wherever they appear in a text.
LICENCE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# GNU licence labels, mapped to the words that precede "General Public License".
_GNU_NAMES = {"gpl": "GNU", "lgpl": "GNU Lesser", "agpl": "GNU Affero"}

# Creative Commons terms (abbreviation to full name), their combinations, and the versions in use.
_CC_TERMS = {
    "by": "Attribution",
    "nc": "NonCommercial",
    "nd": "NoDerivatives",
    "sa": "ShareAlike",
}
_CC_LICENCES = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
_CC_VERSIONS = ("3.0", "4.0")

# SPDX identifier prefixes to detect.
_SPDX_PREFIXES = (
    "MIT",
    "Apache",
    "GPL",
    "LGPL",
    "AGPL",
    "BSD",
    "ISC",
    "MPL",
    "EPL",
    "Unlicense",
)

# Standard notices, and the opening sentences of licences that are quoted in full.
_BASE_TEMPLATES = (
    LicenceTemplate("mit", "Released under the MIT License", ("MIT License",)),
    LicenceTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the Software), to deal in the Software without restriction",
        ("permission is hereby granted", "without restriction"),
    ),
    LicenceTemplate(
        "apache", "Licensed under the Apache License, Version 2.0", ("Apache License",)
    ),
    LicenceTemplate(
        "apache",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ("apache.org/licenses",),
    ),
    LicenceTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenceTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted",
        ("with or without fee", "hereby granted"),
    ),
    LicenceTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        ("Mozilla Public License",),
    ),
    LicenceTemplate(
        "epl",
        "made available under the terms of the Eclipse Public License",
        ("Eclipse Public License",),
    ),
    LicenceTemplate(
        "boost",
        "Distributed under the Boost Software License",
        ("Boost Software License",),
    ),
    LicenceTemplate(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications,"
        " and to alter it and redistribute it freely",
        ("granted to anyone", "redistribute it freely"),
    ),
    LicenceTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    LicenceTemplate("cc0", "CC0 1.0 Universal", ("CC0 1.0",)),
    LicenceTemplate(
        "all-rights-reserved", "All rights reserved", ("all rights reserved",)
    ),
)


def _build_exact_match_template(label: str, text: str) -> LicenceTemplate:
    return LicenceTemplate(label, text, (text,))


def _build_gnu_templates(label: str, prefix: str) -> list[LicenceTemplate]:
    licence = f"{prefix} General Public License"
    grant = (
        f"redistribute it and/or modify it under the terms of the {licence}"
        " as published by the Free Software Foundation"
    )
    return [
        LicenceTemplate(label, text, (licence,))
        for text in (grant, f"licensed under the {licence}")
    ]


def _build_cc_templates(terms: str, version: str) -> list[LicenceTemplate]:
    full_name = "-".join(_CC_TERMS[term] for term in terms.split("-"))
    return [
        _build_exact_match_template(f"cc-{terms}", f"{name} {version}")
        for name in (f"CC {terms}", f"Creative Commons {full_name}")
    ]


TEMPLATES = (
    *_BASE_TEMPLATES,
    *(
        template
        for label, prefix in _GNU_NAMES.items()
        for template in _build_gnu_templates(label, prefix)
    ),
    *(
        template
        for licence in product(_CC_LICENCES, _CC_VERSIONS)
        for template in _build_cc_templates(*licence)
    ),
    *(
        _build_exact_match_template(
            prefix.lower(), f"SPDX-License-Identifier: {prefix}"
        )
        for prefix in _SPDX_PREFIXES
    ),
)
