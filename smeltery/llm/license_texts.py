"""Licence notice templates and synthetic training data for the licence classifier."""

import random
from collections.abc import Iterator
from dataclasses import dataclass

UNKNOWN = "unknown"


@dataclass(frozen=True)
class LicenseFamily:
    """Licences that differ only in version: their names, SPDX identifiers and standard notices."""

    names: tuple[str, ...] = ()
    identifiers: tuple[str, ...] = ()
    notices: tuple[str, ...] = ()

    def templates(self) -> list[str]:
        """Return phrases that grant the licence, as opposed to merely mentioning it."""
        patterns = (
            "under {}",
            "under the {}",
            "under a {}",
            "terms of the {}",
            "License: {}",
        )
        return [
            *(pattern.format(name) for name in self.names for pattern in patterns),
            *(
                f"SPDX-License-Identifier: {identifier}"
                for identifier in self.identifiers
            ),
            *self.notices,
        ]


def _build_gnu_family(title: str, abbreviation: str) -> LicenseFamily:
    grant_notice = (
        "free software: you can redistribute it and/or modify it under the terms of the "
        f"GNU {title} as published by the Free Software Foundation"
    )
    copy_notice = f"You should have received a copy of the GNU {title} along with this"
    return LicenseFamily(
        (f"GNU {title}", f"GNU {abbreviation}", abbreviation),
        (abbreviation,),
        (grant_notice, copy_notice),
    )


def _build_creative_commons_family(*variants: tuple[str, str]) -> LicenseFamily:
    return LicenseFamily(
        tuple(
            name
            for code, title in variants
            for name in (f"CC {code}", f"Creative Commons {title}")
        ),
        tuple(f"CC-{code}" for code, _ in variants),
        tuple(f"creativecommons.org/licenses/{code}/" for code, _ in variants),
    )


# Names of common licences, with identifying sentences from their published notices.
FAMILIES = {
    "AGPL": _build_gnu_family("Affero General Public License", "AGPL"),
    "Apache": LicenseFamily(
        ("Apache License", "Apache Software License"),
        ("Apache",),
        (
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor "
            "license agreements.",
            "www.apache.org/licenses/LICENSE",
        ),
    ),
    "BSD": LicenseFamily(
        ("BSD License", "BSD 3-Clause License", "BSD-style license"),
        ("BSD-3-Clause",),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met:",
        ),
    ),
    "CC-BY": _build_creative_commons_family(("BY", "Attribution")),
    "CC-BY-NC": _build_creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ),
    "CC-BY-ND": _build_creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "CC-BY-SA": _build_creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "GFDL": LicenseFamily(("GNU Free Documentation License", "GFDL"), ("GFDL",)),
    "GPL": _build_gnu_family("General Public License", "GPL"),
    "ISC": LicenseFamily(
        ("ISC License",),
        ("ISC",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted",
        ),
    ),
    "LGPL": _build_gnu_family("Lesser General Public License", "LGPL"),
    "MIT": LicenseFamily(
        ("MIT License", "MIT"),
        ("MIT",),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies "
            "or substantial portions of the Software.",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "MPL"),
        ("MPL",),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License",
        ),
    ),
    "proprietary": LicenseFamily(
        notices=(
            "All rights reserved.",
            "No part of this publication may be reproduced, distributed or transmitted in any form",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        )
    ),
    "public-domain": LicenseFamily(
        ("CC0", "Creative Commons Zero", "Unlicense"),
        ("CC0", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "dedicated to the public domain",
        ),
    ),
}

# Text that commonly precedes or follows a licence name, regardless of family.
NOTICE_PREFIXES = (
    "Available",
    "Content is available",
    "Copyright the authors. Distributed",
    "Licensed",
    "Published",
    "Released",
    "The code is provided",
    "This work is licensed",
)
NOTICE_SUFFIXES = (
    "",
    ".",
    " license.",
    ", version 2.",
    " 4.0 International License.",
    " or later.",
)

# Synthetic sentences that use licence vocabulary but grant none of the licences above.
HARD_NEGATIVES = (
    "A license is required to fish in these waters.",
    "All seats are reserved, and all human rights apply.",
    "An Apache helicopter flew under the bridge.",
    "Copyright law differs by country.",
    "Er kam mit dem Zug.",
    "Licensed under the Harbour Research License, version 1.",
    "Permission was granted to enter the general public area.",
    "Please cc the office by noon.",
    "Released under the terms of a commercial license agreement.",
    "Researchers at MIT released a new version of the software.",
    "The gnu is a lesser known antelope.",
    "The House of Commons is not a creative place.",
    "The server runs Apache on BSD and is tested with Mozilla.",
    "This work is licensed under a custom public license.",
)


def get_feature_texts() -> list[str]:
    """Return the texts whose n-grams make up the feature vocabulary."""
    templates = [text for family in FAMILIES.values() for text in family.templates()]
    return [
        *templates,
        *(f"{prefix} under" for prefix in NOTICE_PREFIXES),
        *NOTICE_SUFFIXES,
    ]


def generate_labelled_paragraphs(
    examples_per_family: int, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield augmented templates labelled by family, then negative examples labelled ``unknown``."""
    rng = random.Random(seed)
    filler_words = " ".join(
        text for family in FAMILIES.values() for text in family.notices
    ).split()
    filler_words = [word for word in filler_words if word.islower() and word.isalpha()]

    def augment(text: str) -> str:
        words = text.split()
        if len(words) >= 12:
            words = [word for word in words if not word.islower() or rng.random() > 0.1]
        return " ".join([*words, *rng.sample(filler_words, rng.choice((0, 0, 2, 8)))])

    for name, family in FAMILIES.items():
        templates = [*family.templates(), *family.notices]
        for i in range(examples_per_family):
            text = templates[i % len(templates)]
            if text.startswith(("under", "terms")):
                text = text.replace("terms", "under the terms")
                text = (
                    f"{rng.choice(NOTICE_PREFIXES)} {text}{rng.choice(NOTICE_SUFFIXES)}"
                )
            yield augment(text), name
    for _ in range(4 * examples_per_family):
        yield augment(rng.choice(HARD_NEGATIVES)), UNKNOWN
        yield " ".join(rng.sample(filler_words, rng.choice((1, 2, 4, 16)))), UNKNOWN
