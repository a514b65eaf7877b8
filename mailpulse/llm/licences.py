"""Licence notices in texts, found by likeness to known notices.

The lines, sentences and paragraphs of a text are normalised as the matching guidelines
for licence lists advise (case, punctuation, comment marks and copyright statements do not
count) and compared with each template by the Dice coefficient over sets of word pairs. A
template is a sentence or two that tell a licence from others, so a full licence text has
one as well; of licences with much the same wording, the nearest one counts. Two
sets of very different size cannot reach the threshold, so a candidate's size rules
most templates out before any pair is compared. Everything is one column expression:
no row leaves its partition.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailpulse.llm.columns import let

MIN_DICE = 0.8

_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including '
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
    "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
    "following conditions: The above copyright notice and this permission notice shall be included in all copies "
    "or substantial portions of the Software."
)
_APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License. You may obtain a copy of the License at"
)
_GPL = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
    "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
    "option) any later version."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met:"
)
_MPL = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
    "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
)

#: Notices by licence identifier, as authors write them into files and pages.
TEMPLATES = [
    ("MIT", _MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", _GPL.format("", 3)),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", _GPL.format("", 2)),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", _GPL.format("Lesser ", 3)),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-2.1", _GPL.format("Lesser ", "2.1").replace("program", "library")),
    ("AGPL-3.0", _GPL.format("Affero ", 3)),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD", _BSD),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("ISC", _ISC),
    ("MPL-2.0", _MPL),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("all-rights-reserved", "All rights reserved."),
]


#: A statement such as "Copyright (c) 2024 Some Name", up to the end of its sentence or line, or to a notice.
_OPENINGS = "|".join(sorted({r"\s+".join(map(re.escape, text.split()[:2])) for _, text in TEMPLATES}))
_COPYRIGHT = rf"(?i)(?:copyright|\(c\)|©)[ \t]*(?:\(c\)|©)?[ \t]*\d{{4}}[^\n]*?(?={_OPENINGS}|\.\s|\n|$)"
#: Paragraphs end at lines without letters and digits, sentences there too.
_PARAGRAPH = r"\n[^\p{L}\p{N}\n]*\n"
_SENTENCE = rf"(?<=[.!?])\s+|{_PARAGRAPH}"


def normalized_words(text: Column) -> Column:
    """Lower-case words of letters and digits, with the white space and punctuation between them gone."""
    return F.split(F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def word_pairs(words: Column) -> Column:
    """The set of neighbouring word pairs; empty for fewer than two words."""
    return F.when(
        F.size(words) > 1,
        F.array_distinct(
            F.transform(
                F.sequence(F.lit(0), F.size(words) - 2),
                lambda i: F.concat_ws(" ", F.get(words, i), F.get(words, i + 1)),
            )
        ),
    ).otherwise(F.array().cast("array<string>"))


def template_pairs(text: str) -> list[str]:
    """The word pairs of a template, as ``word_pairs`` makes them."""
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _templates(templates: list[tuple[str, str]]) -> Column:
    return F.array(
        *(
            F.struct(
                F.lit(name).alias("license"),
                F.array(*map(F.lit, pairs)).alias("pairs"),
                F.lit(len(pairs)).alias("n"),
            )
            for name, pairs in ((name, template_pairs(text)) for name, text in templates)
        )
    )


def _without_copyright(text_column: str) -> Column:
    return F.regexp_replace(F.coalesce(text_column, F.lit("")), _COPYRIGHT, "")


def license_matches(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    templates: list[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Licence notices in every document.

    Each line, sentence and paragraph of a text is compared with the templates; its best
    one counts if its coefficient reaches ``min_dice``. A NULL or
    empty text has no notice. Repeated rows and ids give repeated results.

    Returns one row per input row: ``<id_column>``, ``licenses`` (sorted, distinct
    identifiers, empty for none), ``best_license`` and ``best_dice`` (NULL for none; of
    equal coefficients, the identifier that sorts last).
    """
    sizes = [len(template_pairs(text)) for _, text in templates]
    smallest = min(sizes) * min_dice / (2 - min_dice)
    largest = max(sizes) * (2 - min_dice) / min_dice

    def compare(pairs: Column) -> Column:
        n = F.size(pairs)
        possible = F.filter(
            F.col("__templates"),
            lambda t: 2 * F.least(n, t["n"]) >= min_dice * (n + t["n"]),
        )
        return F.array_max(
            F.transform(
                possible,
                lambda t: F.struct(
                    (2.0 * F.size(F.array_intersect(pairs, t["pairs"])) / (n + t["n"])).alias("dice"),
                    t["license"].alias("license"),
                ),
            )
        )

    def fits(words: Column) -> Column:
        """A repeated pair counts once, so only too few words rule a long unit out here."""
        return F.size(words) - 1 >= smallest

    text = F.col("__text")
    # A sentence that is a line of its own is there already.
    parts = F.concat(F.split(text, _SENTENCE), F.filter(F.split(text, _PARAGRAPH), lambda p: p.contains("\n")))
    units = F.array_union(F.split(text, "\n"), parts)
    pairs = F.filter(
        F.transform(F.filter(F.transform(units, normalized_words), fits), word_pairs),
        lambda p: F.size(p) <= largest,
    )
    found = F.filter(F.transform(pairs, compare), lambda best: best["dice"] >= min_dice)
    return (
        docs.select(id_column, _without_copyright(text_column).alias("__text"), _templates(templates).alias("__templates"))
        .select(id_column, let(found, lambda f: F.struct(f.alias("all"), F.array_max(f).alias("best"))).alias("f"))
        .select(
            id_column,
            F.array_sort(F.array_distinct(F.col("f.all.license"))).alias("licenses"),
            F.col("f.best.license").alias("best_license"),
            F.col("f.best.dice").alias("best_dice"),
        )
    )
