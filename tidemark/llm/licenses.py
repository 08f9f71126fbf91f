"""Find licence notices in documents with a positional index of their rarest words.

The index holds, for each notice, the places of those of its words that the fewest documents hold.  Every such word in a
document votes for the place where the notice would begin.  Where enough words agree on one beginning, the notice is
compared word by word: its mandatory phrase must stand there whole, and most of its other words too, so that a mere
mention of a licence is none.  DataFrame functions only.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters between words, after lower-casing: everything in ASCII but digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Least share of a notice's words in their places.  Naming another version of the Apache License leaves 0.75.
NOTICE_SHARE = 0.8
#: Indexed words that must agree on a beginning, whichever words of the notice are missing.
AGREEING_WORDS = 2


@dataclass(frozen=True)
class Notice:
    """A passage of a licence or its notice, and the phrase in it that must stand there word for word."""

    label: str
    text: str
    phrase: str

    @cached_property
    def words(self) -> list[str]:
        return [word for word in re.split(BETWEEN_WORDS, self.text.lower()) if word]

    @cached_property
    def phrase_words(self) -> list[str]:
        return self.phrase.split()

    @cached_property
    def phrase_at(self) -> int:
        n = len(self.phrase_words)
        return next(i for i in range(len(self.words)) if self.words[i : i + n] == self.phrase_words)

    def postings(self, frequency: dict[str, int]) -> tuple[list[int], int]:
        """Places of the notice to index, the rarest words first, and how many of them must agree.

        A notice may lack some words, so that many more places are indexed; none is lost to the index.
        """
        spare = 0 if self.words == self.phrase_words else int(len(self.words) * (1 - NOTICE_SHARE) + 1e-9)
        places = sorted(range(len(self.words)), key=lambda i: (frequency.get(self.words[i], 0), i))[: spare + AGREEING_WORDS]
        return places, len(places) - spare


#: Phrases whose places are counted, by label.
PHRASES = [Notice("cc-by", "cc by", "cc by"), Notice("gpl", "general public license", "general public license"),
           Notice("reserved", "all rights reserved", "all rights reserved")]
#: Passages of public licences, and the notices that they ask to be put into files.
NOTICES = [
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "permission is hereby granted free of charge"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
           "http://www.apache.org/licenses/LICENSE-2.0", "apache org licenses license 2 0"),
    Notice("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
           "of the Software.", "copies or substantial portions of the software"),
    Notice("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
           "disclaimer.", "must retain the above copyright notice"),
    Notice("gpl-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any "
           "later version.", "either version 2 of the license"),
    Notice("gpl-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
           "later version.", "either version 3 of the license"),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies.",
           "for any purpose with or without fee"),
    Notice("unlicense", "This is free and unencumbered software released into the public domain.", "free and unencumbered software"),
]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), BETWEEN_WORDS), "")


def document_frequencies(docs: DataFrame, notices: list[Notice], text_column: str = "text") -> dict[str, int]:
    """In how many documents each word of the notices occurs; words found in none are left out."""
    vocabulary = sorted({word for notice in notices for word in notice.words})
    found = F.array_intersect(F.array(*map(F.lit, vocabulary)), _words(F.col(text_column)))
    return {row["word"]: row["count"] for row in docs.select(F.explode(found).alias("word")).groupBy("word").count().collect()}


def scan_licenses(docs: DataFrame, text_column: str = "text", phrases: list[Notice] = PHRASES,
                  notices: list[Notice] = NOTICES) -> DataFrame:
    """All rows and columns of ``docs`` with ``n_words`` and ``found``, an array of (label, is_phrase, start, share).

    ``start`` is the word, from 0, where a counted phrase or the mandatory phrase of a notice begins; ``share`` is
    how much of the notice's words stand around it, ``NOTICE_SHARE`` at least.  A null or empty text has no words and no finds.  Rows are
    scanned one by one, so repeated rows and null ids keep theirs; existing ``n_words`` and ``found`` are replaced.
    """
    docs = docs.drop("n_words", "found")
    wanted = [*phrases, *notices]
    frequency = document_frequencies(docs, wanted, text_column)
    # A phrase with a word that no document holds stands nowhere.
    wanted = [x for x in wanted if all(word in frequency for word in x.phrase_words)]
    index: dict[str, list[Column]] = {}
    agreeing = []
    for number, notice in enumerate(wanted):
        places, needed = notice.postings(frequency)
        agreeing.append(needed)
        for at in places:
            index.setdefault(notice.words[at], []).append(F.struct(F.lit(number).alias("notice"), F.lit(at).alias("at")))
    text = F.coalesce(F.col(text_column), F.lit(""))
    kind = "array<struct<label:string,is_phrase:boolean,start:int,share:double>>"
    out = docs.withColumn("n_words", F.regexp_count(text, F.lit(WORD)).cast("bigint"))
    if not wanted:
        return out.withColumn("found", F.array().cast(kind))

    # Whatever is found has a whole mandatory phrase, so other texts are not taken apart.
    possible = F.lit(False)
    for word in sorted({min(notice.phrase_words, key=lambda word: (frequency[word], word)) for notice in wanted}):
        possible = possible | F.contains(F.lower(text), F.lit(word))
    postings = F.create_map(*(x for word, places in index.items() for x in (F.lit(word), F.array(*places))))
    templates = F.array(*(F.array(*map(F.lit, notice.words)) for notice in wanted))
    needed = F.array(*map(F.lit, agreeing))
    about = F.array(*(F.struct(F.lit(x.label).alias("label"), F.lit(x in phrases).alias("is_phrase"), F.lit(x.phrase_at).alias("ahead"),
                               F.lit(len(x.phrase_words)).alias("length")) for x in wanted))

    words, votes = F.col("_words"), F.col("_votes")
    places = F.filter(F.transform(words, lambda word, i: F.struct(word.alias("word"), i.alias("at"))), lambda x: x["word"].isin(*index))
    begins = F.flatten(F.transform(places, lambda x: F.transform(
        F.element_at(postings, x["word"]), lambda y: F.struct(y["notice"].alias("notice"), (x["at"] - y["at"]).alias("start")))))
    # Equal votes stand side by side: the first of a run counts if the run is long enough.
    agreed = F.filter(votes, lambda vote, i: F.get(votes, i + F.get(needed, vote["notice"]) - 1).eqNullSafe(vote) & ~F.get(votes, i - 1).eqNullSafe(vote))
    compared = F.transform(agreed, lambda x: F.struct(
        F.get(about, x["notice"]).alias("about"), x["start"].alias("start"),
        F.transform(F.get(templates, x["notice"]), lambda word, i: F.get(words, x["start"] + i).eqNullSafe(word)).alias("same")))
    whole = F.filter(compared, lambda x: F.forall(F.slice(x["same"], x["about"]["ahead"] + 1, x["about"]["length"]), lambda same: same))
    found = F.transform(whole, lambda x: F.struct(
        x["about"]["label"].alias("label"), x["about"]["is_phrase"].alias("is_phrase"), (x["start"] + x["about"]["ahead"]).alias("start"),
        (F.size(F.filter(x["same"], lambda same: same)) / F.size(x["same"])).alias("share")))
    return (out.withColumn("_words", F.when(possible, _words(text)).otherwise(F.array().cast("array<string>")))
            .withColumn("_votes", F.array_sort(begins))
            .withColumn("found", F.filter(found, lambda x: x["share"] >= NOTICE_SHARE).cast(kind))
            .drop("_words", "_votes"))
