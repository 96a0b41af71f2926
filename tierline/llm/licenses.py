"""Licences of files: TF-IDF cosine to templates, then inheritance from directories.

Every stretch of a file is compared with notices and beginnings of well-known licences of the same
number of words, across line breaks and comment marks. A file without one takes
the licence of the licence file in its nearest ancestor directory.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.graph import saved
from tierline.llm.text import text_bytes

# Titles, notices, and parts that only one licence text has, by SPDX identifier.
TEMPLATES = [
    ("MIT", "MIT License"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("BSD-2-Clause", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
]
# The tag that names a licence in the first lines of a source file.
TEMPLATES += [(name, f"SPDX-License-Identifier: {name}") for name in dict(TEMPLATES)]
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([._-].*)?$"
TO_SPACE = bytes(c if chr(c).isalnum() and c < 128 or c >= 128 else 32 for c in range(256))


def terms(text: bytes) -> list[bytes]:
    """Lower-case words; ASCII characters other than letters and digits separate them."""
    return text.lower().translate(TO_SPACE).split()


def squared_norms(words: list[bytes], squares: np.ndarray, size: int) -> np.ndarray:
    """The squared TF-IDF length of each stretch of `size` words, from their squared weights."""
    counts: Counter = Counter()
    total, out = 0.0, []
    for at, word in enumerate(words):
        total += squares[at] * (2 * counts[word] + 1)
        counts[word] += 1
        if at >= size:
            old = words[at - size]
            counts[old] -= 1
            total -= squares[at - size] * (2 * counts[old] + 1)
        if at >= size - 1:
            out.append(total)
    return np.array(out)


class Matcher:
    """Finds the template that a stretch of a text is most similar to.

    Words are weighted by how few templates have them, others like the rarest, so
    that the licence of a file does not depend on the files beside it.
    """

    def __init__(self, templates: list[tuple[str, str]], least: float):
        counts = [Counter(terms(text.encode())) for _, text in templates]
        having = Counter(term for own in counts for term in own)
        self.places = {term: place for place, term in enumerate(having)}
        idf = [log((1 + len(templates)) / (1 + n)) + 1 for n in [*having.values(), 0]]
        self.least, self.weights = least, np.array(idf)
        self.templates, self.telling = [], set()
        for (name, _), own in zip(templates, counts, strict=True):
            vector = np.zeros(len(idf))
            for term, n in own.items():
                vector[self.places[term]] = n * idf[self.places[term]]
            vector /= np.sqrt(vector @ vector)
            self.templates.append((name, sum(own.values()), vector))
            # Without any of the heaviest terms of a template, the others can't reach the least similarity.
            rest = 1.0
            for term in sorted(own, key=lambda term: vector[self.places[term]], reverse=True):
                if rest < least * least:
                    break
                self.telling.add(term)
                rest -= vector[self.places[term]] ** 2

    def best(self, text: bytes) -> tuple[float, str | None]:
        """The best match of a stretch of the text as long as its template, or (0, None) if none is similar enough."""
        words = terms(text)
        if self.telling.isdisjoint(words):
            return 0.0, None
        places = np.array([self.places.get(word, -1) for word in words])
        weights = self.weights[places]
        squares = weights * weights
        total = np.append(0.0, np.cumsum(squares))
        found: tuple[float, str | None] = (0.0, None)
        for name, size, vector in self.templates:
            size = min(size, len(words))
            shared = np.append(0.0, np.cumsum(weights * vector[places]))
            dots = shared[size:] - shared[:-size]
            # Repeated words only make a stretch longer, so its similarity is at most this.
            if (dots / np.sqrt(total[size:] - total[:-size])).max() < max(self.least, found[0]) - 1e-9:
                continue
            similarity = float((dots / np.sqrt(squared_norms(words, squares, size))).max())
            if similarity >= self.least - 1e-9 and similarity > found[0] + 1e-9:
                found = min(similarity, 1.0), name
        return found


def own_licences(files: DataFrame, least: float) -> DataFrame:
    """path, doc_id, licence and similarity by each file's own text."""
    matcher = Matcher(TEMPLATES, least)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [matcher.best(text) for text in text_bytes(batch["text"])]
            columns = [batch["path"], batch["doc_id"], pa.array([x[1] for x in found], pa.string()), pa.array([x[0] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["path", "doc_id", "licence", "similarity"])

    narrow = files.select(F.col("path").cast("string"), F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return narrow.mapInArrow(run, "path string, doc_id long, licence string, similarity double")


def file_licences(files: DataFrame, least: float = 0.75) -> DataFrame:
    """The licence of each row of `files` (path, doc_id, text).

    Returns path, doc_id, licence (SPDX identifier or NULL), similarity of the file's own text to
    the licence's template (0 if below `least`) and origin: own, inherited or NULL.

    Paths are separated by slashes. Among several licence files in a directory, the most
    similar one counts, then the first by name of the licence. A NULL path inherits nothing; NULL and
    empty texts have no licence of their own. Repeated rows stay. Further columns are ignored.
    """
    own = saved(own_licences(files, least)).withColumn("folder", F.regexp_replace("path", r"/?[^/]*$", ""))
    named = own.where(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE) & F.col("licence").isNotNull())
    holders = named.groupBy(F.col("folder").alias("ancestor")).agg(
        F.min_by("licence", F.struct(-F.col("similarity"), F.col("licence"))).alias("inherited")
    )
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    folders = own.where("folder IS NOT NULL").select("folder").distinct()
    nearest = (
        folders.select("folder", F.explode(F.array_distinct(above)).alias("ancestor"))
        .join(holders, "ancestor")
        .groupBy("folder")
        .agg(F.max_by("inherited", F.length("ancestor")).alias("inherited"))
    )
    origin = F.when(F.col("licence").isNotNull(), "own").when(F.col("inherited").isNotNull(), "inherited")
    return own.join(nearest, "folder", "left").select(
        "path", "doc_id", F.coalesce("licence", "inherited").alias("licence"), "similarity", origin.alias("origin")
    )
