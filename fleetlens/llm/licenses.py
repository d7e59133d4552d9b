"""Licence names and notices in texts, found by the diagonals that shared word sequences lie on."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.terms import terms

#: Words in a sequence that texts and templates are compared by; shorter templates are compared whole.
WIDTH = 4

#: Different words of all templates: WIDTH of their numbers fit in 64 bits.
_NUMBERS = 1 << 15

#: Places of all templates, which every executor holds: 40 MB at most.
_PLACES = 1_000_000


@dataclass(frozen=True)
class Template:
    """A text to look for, and the label of documents that have it."""
    label: str
    text: str


#: Licences by the names that documents commonly give them.
PHRASES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)

#: Names of further licences and variants.
MORE_PHRASES = (
    Template("agpl", "gnu affero general public license"),
    Template("bsd", "bsd license"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-nd", "cc by nd"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc0", "cc0 1 0"),
    Template("creative-commons", "creative commons attribution"),
    Template("lgpl", "gnu lesser general public license"),
    Template("mpl", "mozilla public license"),
)

#: The standard notices that licences ask for, or their opening sentences.
NOTICES = (
    Template("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                       "compliance with the License. You may obtain a copy of the License at"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                    "that the following conditions are met"),
    Template("gnu", "is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                    "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
                    "any later version"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                    "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
                    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
                    "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
                    "conditions"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                    "was not distributed with this file, You can obtain one at"),
    Template("unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
                          "modify, publish, use, compile, sell, or distribute this software"),
)


class _Sequences:
    """Word sequences as numbers, equal only for equal sequences."""

    def __init__(self, templates: Sequence[Template]):
        self.words = [[w for piece in terms(t.text.encode()) for w in piece] for t in templates]
        if not all(self.words):
            raise ValueError("a template has no words")
        self.widths = [min(WIDTH, len(w)) for w in self.words]
        self.numbers = {w: i for i, w in enumerate(sorted({w for own in self.words for w in own}), 1)}
        if len(self.numbers) >= _NUMBERS:
            raise ValueError(f"templates have {len(self.numbers)} different words; at most {_NUMBERS - 1} are possible")
        #: for each width, whether a template compared at that width has the word
        self.known = {width: np.zeros(len(self.numbers) + 1, bool) for width in set(self.widths)}
        for own, width in zip(self.words, self.widths):
            self.known[width][[self.numbers[w] for w in own]] = True

    def __call__(self, numbers: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Where every sequence of known words starts, and its number."""
        n = max(0, len(numbers) - width + 1)
        inside, code = np.ones(n, bool), np.zeros(n, np.int64)
        for i in range(width):
            inside &= self.known[width][numbers[i:n + i]]
            code = code * _NUMBERS + numbers[i:n + i]
        at = np.flatnonzero(inside)
        return at, code[at]

    def places(self) -> list[tuple[int, int, int]]:
        """(sequence, template, place) for all templates."""
        return [(int(code), t, int(at)) for t, (own, width) in enumerate(zip(self.words, self.widths))
                for at, code in zip(*self(np.array([self.numbers[w] for w in own]), width))]


def _sequence_rows(docs: DataFrame, sequences: _Sequences) -> DataFrame:
    """Each document's sequences that templates might have, and one row without a sequence."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, sizes = [], []
            for text in batch.column("text").to_pylist():
                own = [np.fromiter(map(sequences.numbers.get, piece, repeat(0)), np.int64, len(piece)) for piece in terms(text)]
                sizes.append(sum(map(len, own)))
                parts += [*own, np.zeros(1, np.int64)]  # no sequence runs on into the next text
            sizes = np.array(sizes, np.int64)
            numbers, starts = np.concatenate(parts), np.cumsum(sizes + 1) - sizes - 1
            found = [sequences(numbers, width) for width in sequences.known]
            at, codes = (np.concatenate(a) for a in zip(*found))
            doc = np.searchsorted(starts, at, side="right") - 1
            rows = np.concatenate([np.arange(len(sizes)), doc])
            empty = np.arange(len(rows)) < len(sizes)
            fill = np.zeros(len(sizes), np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows)), batch.column("digest").take(pa.array(rows)), pa.array(sizes[rows]),
                 pa.array(np.concatenate([fill, codes]), mask=empty), pa.array(np.concatenate([fill, at - starts[doc]]), mask=empty)],
                ["id", "digest", "n_words", "sequence", "at"])

    return docs.mapInArrow(rows, f"id {docs.schema['id'].dataType.simpleString()}, digest bigint, n_words bigint, sequence bigint, at bigint")


def _covered(places: Column, width: Column) -> Column:
    """How many template words lie in sequences that start at ``places``."""
    return F.size(F.array_distinct(F.flatten(F.transform(places, lambda p: F.sequence(p, p + width - 1)))))


def scan(docs: DataFrame, templates: Sequence[Template] = (*PHRASES, *MORE_PHRASES, *NOTICES), min_share: float = 0.8,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where documents have one of the ``templates``, whole or nearly so.

    Every sequence of four words is joined with the places where templates have it.  Matches at
    the same distance from each other in document and template lie on one diagonal.  An added or
    missing word moves the rest to a neighbouring diagonal, so diagonals up to a tenth of the
    template's length apart are merged.  A merged span counts if its matches cover ``min_share`` of
    the template's words and as large a share of the document's words between them.  Templates of
    up to four words only match exactly.

    Returns one row per document: the id, ``n_words`` and ``spans``, an array of ``template`` (its
    place in ``templates``), ``first`` and ``last`` (words from 0) and ``share``.  Null and empty texts
    have no words and no spans.  Rows equal in id and text count once, and different texts with one
    id each have a row.  An empty table gives an empty result.  Other columns are ignored.
    """
    sequences = _Sequences(templates)
    spark = docs.sparkSession
    places = [(code, t, at, len(sequences.words[t]), sequences.widths[t]) for code, t, at in sequences.places()]
    if len(places) > _PLACES:
        raise ValueError(f"templates have {len(places)} word sequences; at most {_PLACES} are possible")
    known = F.broadcast(spark.createDataFrame(places, "sequence bigint, template int, place bigint, length int, width int"))
    text = docs[text_col]
    rows = _sequence_rows(docs.select(docs[id_col].alias("id"), F.xxhash64(text).alias("digest"), text.cast("binary").alias("text")), sequences)
    doc = ["id", "digest", "n_words"]
    votes = (rows.join(known, "sequence", "left").filter(F.col("template").isNotNull() | F.col("sequence").isNull())
             .repartition("id", "digest")
             .groupBy(*doc, "template", "length", "width", (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.collect_set("place").alias("places"), F.min("at").alias("first"), F.max("at").alias("last")))
    in_order = Window.partitionBy(*doc, "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(in_order) > F.floor(F.col("length") / 10)
    spans = (votes.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("run", F.sum("apart").over(in_order))
             .groupBy(*doc, "template", "length", "width", "run")
             .agg(F.flatten(F.collect_list("places")).alias("places"), F.min("first").alias("first"),
                  (F.max("last") + F.first("width") - 1).alias("last"))
             .withColumn("covered", _covered(F.col("places"), F.col("width"))))
    enough = F.least(F.col("covered") / F.col("length"), F.col("covered") / (F.col("last") - F.col("first") + 1)) >= min_share
    span = F.struct("template", "first", "last", (F.col("covered") / F.col("length")).alias("share"))
    return (spans.groupBy(*doc).agg(F.sort_array(F.collect_list(F.when(enough, span))).alias("spans"))
            .select(F.col("id").alias(id_col), "n_words", "spans"))
