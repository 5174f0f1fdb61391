"""License notice templates and the labelled training paragraphs generated from them."""

import random
import re
from collections.abc import Iterator, Sequence

UNKNOWN = "unknown"

_SHORT_NOTICE_WORDS = 12

# Common names and SPDX identifiers for each license family.
LICENSE_NAMES = {
    "mit": ("MIT", "MIT License", "Expat License"),
    "apache": ("Apache-2.0", "Apache License", "Apache License, Version 2.0"),
    "bsd": ("BSD-2-Clause", "BSD-3-Clause", "BSD License", "BSD-style license"),
    "mpl": ("MPL-2.0", "Mozilla Public License", "Mozilla Public License, v. 2.0"),
    "gpl": ("GPL-3.0", "GPLv2", "GPLv3", "GNU GPL", "GNU General Public License"),
    "lgpl": ("LGPL-2.1", "LGPLv3", "GNU LGPL", "GNU Lesser General Public License"),
    "agpl": ("AGPL-3.0", "AGPLv3", "GNU AGPL", "GNU Affero General Public License"),
    "gfdl": ("GFDL-1.3", "GNU FDL", "GNU Free Documentation License"),
    "cc-by": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "cc-by-sa": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike License"),
    "cc-by-nd": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives License"),
    "cc-by-nc": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
        "Creative Commons Attribution-NonCommercial-NoDerivatives License",
    ),
    "public-domain": ("CC0 1.0", "Creative Commons Zero", "Unlicense"),
}

# Templates stating that a named license applies.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "This work is licensed under a {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "Text is available under the {}.",
    "Published under {}.",
    "Use of this source code is governed by the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Characteristic sentences from the published license texts and standard notices.
LICENSE_TEXTS = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files, to deal in the Software without restriction",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file"
        " except in compliance with the License.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License.",
    ),
    **{
        family: (
            "This program is free software: you can redistribute it and/or modify it under the"
            f" terms of the {LICENSE_NAMES[family][-1]} as published by the Free Software Foundation",
        )
        for family in ("gpl", "lgpl", "agpl")
    },
    "gfdl": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of"
        " the GNU Free Documentation License",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited.",
    ),
}

# Synthetic sentences that often appear next to a notice but don't name a license.
_CONTEXT_SENTENCES = (
    "Copyright (c) 2021 The Authors.",
    "See the LICENSE file for details.",
    "Either version 3, or any later version.",
    "Additional terms may apply.",
    "This project is open source software.",
    "Except where otherwise noted, this applies to all content on this site.",
)
# Synthetic sentences that only share vocabulary with notices, or name an unlisted license.
_HARD_NEGATIVES = (
    "Researchers at MIT released a study of software used under pressure.",
    "The Apache helicopter was built under license.",
    "The Apache server is available on BSD and GNU systems.",
    "Drivers must be licensed under state law.",
    "A fishing license is available to the general public free of charge.",
    "The prisoners were released under the terms of the agreement.",
    "All seats are reserved, and passengers have rights.",
    "Human rights apply to all.",
    "Creative work needs attribution and international cooperation.",
    "Send a copy by mail and cc the team.",
    "The company registered a public domain name for this work.",
    "Permission is granted to any person to use the library.",
    "Mozilla published the source code of a new version.",
    "Die Lizenz wird mit dem Antrag erteilt, und alle kennen ihre Rechte.",
    *(
        grant.format("Example Corporation Customer License")
        for grant in GRANT_TEMPLATES
    ),
)


def templates() -> list[tuple[str, str]]:
    """Return a (family, text) pair for every built-in notice."""
    family_names = [
        (family, name) for family, names in LICENSE_NAMES.items() for name in names
    ]
    grant_notices = [
        (family, grant.format(name))
        for family, name in family_names
        for grant in GRANT_TEMPLATES
    ]
    return grant_notices + [
        (family, text) for family, texts in LICENSE_TEXTS.items() for text in texts
    ]


def generate_labelled_paragraphs(
    notices: Sequence[tuple[str, str]], samples_per_family: int = 150, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield (family, text) pairs for augmented notices and for negatives in the unknown class.

    Notices are augmented by dropping words and adding context sentences. Long notices are often
    quoted in part, so they get more variations. "All rights reserved" often precedes a license
    grant, in which case the grant determines the label.
    """
    rng = random.Random(seed)

    def augment(text: str, context_sentences: Sequence[str]) -> str:
        words = text.split()
        if len(words) > _SHORT_NOTICE_WORDS:
            span_length = rng.randint(_SHORT_NOTICE_WORDS // 2, len(words))
            start = rng.randint(-span_length // 4, len(words) - span_length)
            span = range(start, start + span_length)
            words = [
                word for i, word in enumerate(words) if i in span or not word.islower()
            ]
        parts = [" ".join(words), *rng.sample(context_sentences, rng.randrange(3))]
        return " ".join(rng.sample(parts, len(parts)))

    for family in dict.fromkeys(family for family, _ in notices):
        texts = [text for label, text in notices if label == family]
        uniform_samples = texts * (samples_per_family // len(texts) + 1)
        weighted_samples = rng.choices(
            texts, [len(text) ** 2 for text in texts], k=samples_per_family // 2
        )
        for text in uniform_samples + weighted_samples:
            yield family, augment(text, (*_CONTEXT_SENTENCES, "All rights reserved."))

    vocabulary = sorted(
        {word for _, text in notices for word in re.findall(r"\b[^\W\d]+\b", text)}
    )
    for _ in range(2 * samples_per_family):
        yield UNKNOWN, augment(rng.choice(_HARD_NEGATIVES), _CONTEXT_SENTENCES)
        yield UNKNOWN, " ".join(
            rng.sample(vocabulary, rng.randint(1, min(12, len(vocabulary))))
        )
