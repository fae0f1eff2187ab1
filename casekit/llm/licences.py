"""Finding licence notices by comparing passages with known licence texts."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casekit.sources.tables import read_table

# Paragraphs and short notices by which common licences are known.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("GPL-2.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
               "General Public License as published by the Free Software Foundation, either version 2 of the License, "
               "or (at your option) any later version."),
    ("LGPL-2.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "Library General Public License as published by the Free Software Foundation, either version 2 of the License, "
                "or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, "
                "or (at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "Affero General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
]


def template_bigrams(text: str) -> list[str]:
    """Distinct pairs of neighbouring words, lower-cased, without punctuation."""
    words = re.findall("[a-z0-9]+", text.lower())
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:])))


def telling_words(bigrams: list[str], threshold: float) -> list[str]:
    """Words of which any passage that reaches ``threshold`` has one.

    Such a passage shares at least threshold / (2 - threshold) of the
    template's bigrams; without these words, that many don't remain.
    """
    spare, chosen, left = len(bigrams) * threshold / (2 - threshold), [], list(bigrams)
    for word in sorted({w for b in bigrams for w in b.split()}, key=lambda w: (-len(w), w)):
        if len(left) < spare:
            break
        chosen.append(word)
        left = [b for b in left if word not in b.split()]
    return chosen


def anchors(texts: list[str], threshold: float) -> Column:
    """The telling words of every template with the template's number and the word's place in it."""
    found = []
    for number, text in enumerate(texts):
        telling = telling_words(template_bigrams(text), threshold)
        found += [F.struct(F.lit(w).alias("word"), F.lit(number).alias("template"), F.lit(i).alias("place"))
                  for i, w in enumerate(re.findall("[a-z0-9]+", text.lower())) if w in telling]
    return F.array(*found)


def licence_notices(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Lines and paragraphs of a text that state a licence, and notices within longer ones.

    A passage's distinct word bigrams are compared with those of every
    template by the Dice coefficient.  Its number of bigrams bounds the best
    coefficient it can reach, so templates much shorter or longer aren't
    compared; texts without any telling word of a template aren't even split.
    Returns ``doc_id``, ``unit`` (line or paragraph), ``number``
    (from 0), ``licence`` and ``similarity`` of the best template, for each
    passage at or above ``threshold``; a one-line paragraph counts as a line.

    In what is left of each paragraph, runs of as many words as a template has
    are compared with it, laid so that a telling word falls on its place.  Of
    runs that overlap the most similar is returned, with the unit ``within``
    and the paragraph's number.  Comment marks aren't words, so they don't matter.
    Null and empty texts have none.  No rows are shuffled.
    """
    known = [(name, template_bigrams(text)) for name, text in TEMPLATES]
    slack = (2 - threshold) / threshold
    shortest, longest = min(len(b) for _, b in known) / slack, max(len(b) for _, b in known) * slack
    text = F.col("text")
    telling = dict.fromkeys(word for _, bigrams in known for word in telling_words(bigrams, threshold))

    def hopeful_in(passage: Column) -> Column:
        return bound(F.lower(passage), lambda t: reduce(lambda a, b: a | b, [t.contains(word) for word in telling]))

    units = F.concat(
        F.transform(F.split(text, "\n"), lambda t, i: F.struct(F.lit("line").alias("unit"), i.alias("number"), t.alias("passage"))),
        F.filter(F.transform(F.split(text, r"\n[ \t\r]*\n"), lambda t, i: F.struct(
            F.lit("paragraph").alias("unit"), i.alias("number"), t.alias("passage"))), lambda u: u["passage"].contains("\n")),
        F.filter(F.transform(F.split(text, r"\n[ \t\r]*\n"), lambda t, i: F.struct(
            F.lit("within").alias("unit"), i.alias("number"), t.alias("passage"))), lambda u: hopeful_in(u["passage"])))
    passages = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where(hopeful_in(text)).select(
        "doc_id", F.explode(units).alias("u")).select("doc_id", "u.*")

    def words_of(passage: Column) -> Column:
        return F.filter(F.split(F.lower(passage), "[^a-z0-9]+"), lambda w: w != "")

    every = F.array(*[F.lit(b) for b in dict.fromkeys(b for _, bigrams in known for b in bigrams)])

    def bigrams_of(words: Column) -> Column:
        n = F.greatest(F.size(words) - 1, F.lit(0))
        return F.array_distinct(F.zip_with(F.slice(words, F.lit(1), n), F.slice(words, F.lit(2), n),
                                           lambda a, b: F.concat_ws(" ", a, b)))

    def dice(pairs: Column, name: str, bigrams: list[str]) -> Column:
        n = F.size(pairs)
        shared = F.size(F.array_intersect(pairs, F.array(*[F.lit(b) for b in bigrams])))
        near = n.between(len(bigrams) / slack, len(bigrams) * slack)
        return F.struct(F.when(near, 2 * shared / (n + len(bigrams))).otherwise(0.0).alias("similarity"),
                        F.lit(name).alias("licence"))

    def best(pairs: Column) -> Column:
        possible = F.size(pairs).between(shortest, longest) & F.arrays_overlap(pairs, every)
        return F.when(possible, F.array_max(F.array(*[dice(pairs, name, bigrams) for name, bigrams in known])))

    def best_of_words(words: Column) -> Column:
        return F.when(F.size(words) > shortest, bound(bigrams_of(words), best))

    templates = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit(len(re.findall("[a-z0-9]+", t.lower()))).alias("length"),
                                   F.array(*[F.lit(b) for b in template_bigrams(t)]).alias("bigrams")) for name, t in TEMPLATES])
    places = anchors([t for _, t in TEMPLATES], threshold)

    def states(passage: Column) -> Column:
        return F.coalesce(bound(words_of(passage), best_of_words)["similarity"] >= threshold, F.lit(False))

    def run(words: Column, start: Column, template: Column) -> Column:
        def compared(pairs: Column) -> Column:
            shared = F.size(F.array_intersect(pairs, template["bigrams"]))
            return F.struct((2 * shared / (F.size(pairs) + F.size(template["bigrams"]))).alias("similarity"),
                            template["length"].alias("length"), (-start).alias("before"), template["licence"].alias("licence"))

        return bound(bigrams_of(F.slice(words, start + 1, template["length"])), compared)

    def runs(words: Column) -> Column:
        # Start and template in one number, as distinct numbers are found in linear time and distinct structs aren't.
        starts = F.array_distinct(F.flatten(F.transform(words, lambda w, i: F.transform(
            F.filter(places, lambda a: a["word"] == w),
            lambda a: F.greatest(i - a["place"], F.lit(0)).cast("long") * len(TEMPLATES) + a["template"]))))
        every_run = F.transform(starts, lambda s: run(
            words, F.floor(s / len(TEMPLATES)).cast("int"), F.get(templates, (s % len(TEMPLATES)).cast("int"))))
        return bound(F.filter(every_run, lambda r: r["similarity"] >= threshold), lambda found: F.filter(
            found, lambda r: ~F.exists(found, lambda o: (o > r) & (-o["before"] < r["length"] - r["before"])
                                       & (-r["before"] < o["length"] - o["before"]))))

    def within(passage: Column) -> Column:
        left = F.flatten(F.transform(F.split(passage, "\n"), lambda t: F.when(states(t), F.array(F.lit("\n"))).otherwise(words_of(t))))
        return F.when(~states(passage), F.transform(bound(left, runs), lambda r: F.struct(r["similarity"], r["licence"])))

    whole = passages.where("unit != 'within'").select("doc_id", "unit", "number", bound(words_of(F.col("passage")), best_of_words).alias("best"))
    inner = passages.where("unit = 'within'").select("doc_id", "unit", "number", F.explode(within(F.col("passage"))).alias("best"))
    return whole.unionByName(inner).select(
        "doc_id", "unit", "number", "best.licence", "best.similarity").where(F.col("similarity") >= threshold)


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def documents_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return licence_notices(read_table(spark, data_dir, "documents"))
