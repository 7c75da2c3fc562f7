"""Licence statements in documents, by likeness to known ones.

Each sentence, also one that runs over several lines, is normalised to lower-case words and compared with licence templates by the Dice coefficient
of their word bigrams.  Everything is a column expression.  Two exact tests keep the comparison rare: a text
must hold a word that some template cannot miss, and a template is a candidate only when its number of
bigrams allows the threshold.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Short licences in full, and the headers and openings of long ones.
LICENCE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software.""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met:
        Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "Unlicense": """This is free and unencumbered software released into the public domain.
        Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code
        form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
    "Apache-2.0": """Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
        any later version.""",
    "GPL-2.0": """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option)
        any later version.""",
    "LGPL-3.0": """This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
    "LGPL-2.1": """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at
        your option) any later version.""",
    "AGPL-3.0": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
}

# Sentences by which texts state their licence, by SPDX identifier where there is one.
LICENCE_SENTENCES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\")"),
    ("Apache-2.0", "You may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License v3.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal."),
    ("All rights reserved", "All rights reserved."),
]

# A semicolon ends a short notice, but not the sentence of a licence.
LINE_END = r"\n|(?<=[.?:;])\s+"
SENTENCE_END = r"\n[^\p{L}\p{N}\n]*\n|(?<=[.?:])\s+"


def licence_templates() -> list[tuple[str, str]]:
    """The known sentences and those of the licence texts, with their licence."""
    texts = [(name, x) for name, text in LICENCE_TEXTS.items() for x in re.split(r"(?<=[.:])\n", text)]
    # "free software:" is followed by a space and stays inside its sentence here, but ends one in documents.
    return LICENCE_SENTENCES + [(name, x.split("free software: ")[-1]) for name, x in texts]


def normalised_words(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def bigrams(words: Column) -> Column:
    """Distinct pairs of neighbouring words."""
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.slice(pairs, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))))


def _template_bigrams(sentence: str) -> list[str]:
    words = "".join(c if c.isalnum() else " " for c in sentence.lower()).split()
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:], strict=False)))


def needed_words(pairs: list[str], threshold: float) -> set[str]:
    """Words of a template of which every text at the threshold holds at least one.

    Without them, too few of the template's bigrams can occur.
    """
    needed: set[str] = set()
    for word in sorted({w for p in pairs for w in p.split()}, key=lambda w: (-len(w), w)):
        left = sum(needed.isdisjoint(p.split()) for p in pairs)
        if 2 * left < threshold * (left + len(pairs)):
            break
        needed.add(word)
    return needed


def find_licences(docs: DataFrame, threshold: float = 0.8, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """(doc_id, licence, passage, dice) for each sentence of a text that is like a licence template.

    Sentences end after closing punctuation and at empty lines.  Each line of one is compared, too, and reported
    by itself when it is like a template.  Of several templates the likeliest counts,
    then the first by name.  A NULL or empty text has none; a sentence that occurs twice is reported twice.
    """
    known = [(name, _template_bigrams(text)) for name, text in templates or licence_templates()]
    triggers = sorted(set().union(*(needed_words(pairs, threshold) for _, pairs in known)))
    trigger = rf"(?i)(?<![\p{{L}}\p{{N}}])({'|'.join(triggers)})(?![\p{{L}}\p{{N}}])"
    over_lines = F.filter(F.split("text", SENTENCE_END), lambda x: x.contains("\n") | x.rlike(r";\s"))
    sentences = docs.where(F.col("text").rlike(trigger)).select(
        "doc_id", F.explode(F.concat(F.split("text", LINE_END), over_lines)).alias("passage")
    )
    sentences = sentences.where(F.col("passage").rlike(trigger)).withColumn("pairs", bigrams(normalised_words(F.col("passage"))))

    def score(name: str, pairs: list[str]) -> Column:
        size = F.size("pairs")
        fits = (2 * F.least(size, F.lit(len(pairs)))) >= threshold * (size + len(pairs))
        shared = F.size(F.array_intersect("pairs", F.array(*map(F.lit, pairs))))
        return F.when(fits, F.struct((-2 * shared / (size + len(pairs))).alias("dice"), F.lit(name).alias("licence")))

    best = F.array_min(F.array(*(score(*x) for x in known)))
    return (
        sentences.withColumn("best", best)
        .where(F.col("best.dice") <= -threshold)
        .select("doc_id", "best.licence", "passage", (-F.col("best.dice")).alias("dice"))
    )
