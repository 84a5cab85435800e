"""Licence notices in texts by the Dice coefficient over word bigrams.

Each line of a text is normalised to lower-case words and compared with licence
templates: twice the common bigrams divided by all bigrams of both. A coefficient
of t needs sizes within a factor of (2 - t) / t, so most lines meet no template.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_SIMILARITY = 0.7

#: Notices and opening paragraphs of common licences, by SPDX name.
TEMPLATES: list[tuple[str, str]] = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the Software), to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
]


def _bigrams(text: str) -> list[str]:
    words = re.sub(r"[^a-z0-9]+", " ", text.lower()).split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] | None = None,
                    least: float = LEAST_SIMILARITY) -> DataFrame:
    """(doc_id, line, license, similarity, notice) of every line like a template.

    line counts from 0. Of equally similar templates the last name in the
    alphabet counts. Null and empty texts and one-word lines have no notices.
    templates are pairs of a licence name and a text of two or more words."""
    known = [(name, _bigrams(text)) for name, text in (TEMPLATES if templates is None else templates)]
    reach = (2 - least) / least
    table = F.array(*(F.struct(F.lit(name).alias("name"), F.array(*map(F.lit, bigrams)).alias("bigrams"))
                      for name, bigrams in known))
    shortest, longest = min(len(b) for _, b in known), max(len(b) for _, b in known)
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "notice"))
    # Exploding a single value makes Spark compute it once, not again in every use.
    words = F.split(F.trim(F.regexp_replace(F.lower("notice"), "[^a-z0-9]+", " ")), " ")
    worded = lines.select("doc_id", "line", "notice", F.explode(F.array(words)).alias("words"))
    pairs = F.array_distinct(F.zip_with(
        F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words")),
        lambda first, second: F.concat_ws(" ", first, second)))
    worded = (worded.where(F.size("words") > 1).select("doc_id", "line", "notice", F.explode(F.array(pairs)).alias("bigrams"))
              .where(F.size("bigrams").between(shortest / reach, longest * reach)))
    size = F.size("bigrams")
    fitting = F.filter(table, lambda t: (size <= F.size(t["bigrams"]) * reach) & (F.size(t["bigrams"]) <= size * reach))
    best = F.array_max(F.transform(fitting, lambda t: F.struct(
        (2 * F.size(F.array_intersect(F.col("bigrams"), t["bigrams"])) / (size + F.size(t["bigrams"])))
        .alias("similarity"), t["name"].alias("license"))))
    return (worded.select("doc_id", "line", "notice", F.explode(F.array(best)).alias("best")).where(F.col("best.similarity") >= least)
            .select("doc_id", "line", "best.license", "best.similarity", "notice"))
