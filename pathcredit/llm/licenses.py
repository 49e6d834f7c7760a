"""Detect licence notices with an exact set-similarity join, using only DataFrame functions.

A text block matches a template if it contains a given fraction of the template's distinct words.
Words are ordered by block frequency in the corpus, rarest first. Prefix, length and positional
filters (Xiao et al., 2008) then prune nearly all candidate pairs with no false negatives.

A block may contain a template's words by chance, scattered across unrelated sentences, so a match
contributes its label only if it also passes a proximity check.
"""

import json
import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pathcredit.llm.batches import sanitize_text
from pathcredit.llm.storage import workspace
from pathcredit.llm.words import WORD_PATTERN, words_of
from pathcredit.sources.scratch import materialize


class LicenseTemplate(NamedTuple):
    """A licence notice. Templates in a ``family`` have similar wording, so one may contain another.

    A long notice can match with some words missing, but the words in ``naming``, which identify
    the licence or version, are required.
    """

    label: str
    family: str
    text: str
    naming: str = ""


# Phrases that identify a licence wherever their words appear consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# The names of the GNU licences, and of the conditions of the Creative Commons licences.
_GNU_LICENSES = {
    "gpl-2": ("", "2"),
    "gpl-3": ("", "3"),
    "lgpl-2.1": ("Lesser", "2.1"),
    "lgpl-3": ("Lesser", "3"),
    "agpl-3": ("Affero", "3"),
}
_CREATIVE_COMMONS_LICENSES = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# The standard notices and opening clauses of common licences.
TEMPLATES = (
    LicenseTemplate("mit", "mit", "Released under the MIT License"),
    LicenseTemplate("mit", "mit", "under the terms of the MIT License"),
    LicenseTemplate("mit", "mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    LicenseTemplate(
        "apache-2", "apache", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate("apache-2", "apache", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate(
        "apache-2",
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License",
        "Apache 2",
    ),
    LicenseTemplate(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    *(
        LicenseTemplate(label, "gnu", text, f"{variant} {version}")
        for label, (variant, version) in _GNU_LICENSES.items()
        for text in (
            f"GNU {variant} General Public License, version {version}",
            f"you can redistribute it and/or modify it under the terms of the GNU {variant} General "
            "Public License as published by the Free Software Foundation, either version "
            f"{version} of the License",
        )
    ),
    LicenseTemplate(
        "mpl-2",
        "mozilla",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla 2",
    ),
    *(
        LicenseTemplate(f"cc-{code}", "cc", text)
        for code, full_name in _CREATIVE_COMMONS_LICENSES.items()
        for text in (
            f"CC {code.upper()} 4.0",
            f"Creative Commons {full_name} 4.0 International",
        )
    ),
    LicenseTemplate(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("all-rights-reserved", "reserved", "All rights reserved"),
)

# Notices under ten words must match in full, since a single word identifies the licence.
CONTAINMENT_THRESHOLD = 0.9
# A block ends at a blank line or at a line that ends a sentence, so wrapped lines stay together.
BLOCK_END_PATTERN = r"[.!?\n][ \t\r]*+\n"

_TEMPLATE_SCHEMA = (
    "template_no int, label string, family string, wanted array<bigint>, needed int, "
    "spelled array<string>, naming array<string>"
)
_MATCH_COLUMNS = (
    "doc",
    "block_no",
    "template_no",
    "family",
    "label",
    "wanted",
    "containment",
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Label each row of ``docs`` (``doc_id``, ``text``) with the licences detected in its text.

    ``n_base`` counts the occurrences of ``phrases``, ``first_word`` and ``last_word`` are the word
    offsets of the first and last, and ``base_labels`` lists their labels. ``labels`` adds the
    labels of template matches that pass the proximity check. ``score`` is 1 if a phrase matches,
    otherwise the highest containment among those template matches, or 0 if there are none.

    Null and empty texts have no words and no labels. Long texts are not truncated. Each input row
    produces one output row, even if its id is null or duplicated. A template match is suppressed
    only if its words are a strict subset of another template's in the same family, and the same
    block matches that template at least as well: CC BY-SA alone is not also labelled CC BY. Other
    columns are not read, and empty input returns no rows.
    """
    is_subsumed = (
        "exists(matches, other -> other.containment >= own.containment "
        "AND size(other.wanted) > size(own.wanted) "
        "AND size(array_except(own.wanted, other.wanted)) = 0)"
    )
    with workspace(docs.sparkSession, "licenses") as store:
        parsed_df = store(_parse_documents(docs, templates, phrases))
        template_labels = (
            _join_templates(parsed_df, templates, threshold)
            .where("together")
            .groupBy("doc", "block_no", "family")
            .agg(
                F.collect_list(F.struct("label", "containment", "wanted")).alias(
                    "matches"
                )
            )
            .selectExpr("doc", f"inline(filter(matches, own -> NOT {is_subsumed}))")
            .groupBy("doc")
            .agg(
                F.collect_set("label").alias("found"), F.max("containment").alias("top")
            )
        )
        labelled_df = parsed_df.join(template_labels, "doc", "left").selectExpr(
            "doc.doc_id",
            "bigint(n_words) AS n_words",
            "bigint(size(places)) AS n_base",
            "bigint(array_min(places.word)) AS first_word",
            "bigint(array_max(places.word)) AS last_word",
            "array_join(sort_array(array_distinct(places.label)), ',') AS base_labels",
            "array_join(sort_array(array_union(places.label, nvl(found, array()))), ',') AS labels",
            "if(size(places) > 0, 1d, nvl(top, 0d)) AS score",
        )
        return materialize(labelled_df)


def find_template_matches(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return each (``doc_id``, ``block_no``, ``template_no``) that meets the containment threshold.

    Input rows with the same id and text are deduplicated.
    """
    matches = _join_templates(
        materialize(_parse_documents(docs, templates, {})), templates, threshold
    )
    return matches.select(
        "doc.doc_id", "block_no", "template_no", "label", "containment"
    )


def _split(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _build_vocabulary(templates: Sequence[LicenseTemplate]) -> list[str]:
    return sorted({word for template in templates for word in _split(template.text)})


def _parse_documents(
    docs: DataFrame, templates: Sequence[LicenseTemplate], phrases: Mapping[str, str]
) -> DataFrame:
    """Tokenize documents into blocks and locate phrases, in the only pass over the raw text.

    Each block's ``words`` are limited to the template vocabulary. Its ``outline`` keeps those words
    in their original positions and replaces every other word with an empty token.
    """
    vocabulary = _build_vocabulary(templates)

    def mask_unknown_words(block: Column) -> Column:
        return F.array_join(
            F.transform(block, lambda w: F.when(w.isin(vocabulary), w)), " ", ""
        )

    blocks = docs.select(
        F.struct("doc_id", F.xxhash64("text").alias("version")).alias("doc"),
        F.transform(F.split(sanitize_text("text"), BLOCK_END_PATTERN), words_of).alias(
            "blocks"
        ),
    )
    empty_positions = F.array().cast("array<struct<word: int, label: string>>")
    positions = [
        _phrase_positions(_split(phrase), label) for phrase, label in phrases.items()
    ]
    return blocks.withColumn("words", F.flatten("blocks")).select(
        "doc",
        F.size("words").alias("n_words"),
        F.concat(empty_positions, *positions).alias("places"),
        F.transform(
            "blocks",
            lambda block: F.array_distinct(
                F.filter(block, lambda w: w.isin(vocabulary))
            ),
        ).alias("words"),
        F.transform("blocks", mask_unknown_words).alias("outline"),
    )


def _phrase_positions(phrase: list[str], label: str) -> Column:
    """Return the phrase's start offsets in ``words``, skipping texts that lack its longest word."""
    candidate_words = F.when(
        F.array_contains("words", max(phrase, key=len)), F.col("words")
    )
    starts = F.transform(
        F.coalesce(candidate_words, F.array()),
        lambda word, pos: F.when(
            (word == phrase[0])
            & (F.slice("words", pos + 1, len(phrase)) == F.lit(phrase)),
            pos,
        ),
    )
    return F.transform(
        F.array_compact(starts),
        lambda pos: F.struct(pos.alias("word"), F.lit(label).alias("label")),
    )


def _join_templates(
    parsed_df: DataFrame, templates: Sequence[LicenseTemplate], threshold: float
) -> DataFrame:
    """Run the similarity join. Collected and broadcast data is bounded by the templates' size."""
    if not 0 < threshold <= 1 or not templates:
        raise ValueError("a scan needs templates and a threshold above 0 and up to 1")
    blocks = parsed_df.selectExpr(
        "doc", "posexplode(arrays_zip(words, outline)) AS (block_no, block)"
    )
    blocks = blocks.select("doc", "block_no", "block.*")
    block_words = parsed_df.selectExpr("explode(flatten(words)) AS word")
    counts = dict(block_words.groupBy("word").count().collect())
    words_by_rarity = sorted(
        _build_vocabulary(templates), key=lambda word: counts.get(word, 0)
    )
    prefixes, min_overlap = _template_prefixes(
        parsed_df.sparkSession, templates, words_by_rarity, threshold
    )

    ranks = F.sort_array(
        F.transform("words", lambda w: F.array_position(F.lit(words_by_rarity), w))
    )
    probes = (
        blocks.where(F.size("words") >= min_overlap)
        .select("doc", "block_no", "outline", ranks.alias("ranks"))
        .selectExpr(
            "*",
            f"posexplode(slice(ranks, 1, size(ranks) - {min_overlap} + 1)) AS (at, rank)",
        )
    )
    length_filter = F.expr("size(ranks) >= needed")
    positional_filter = F.expr(
        "least(size(ranks) - at, size(wanted) - wanted_at) >= needed"
    )
    is_rarest_shared_word = F.expr(
        "NOT arrays_overlap(slice(ranks, 1, at), slice(wanted, 1, wanted_at))"
    )
    return (
        probes.join(F.broadcast(prefixes), "rank")
        .where(length_filter & positional_filter & is_rarest_shared_word)
        .withColumn("overlap", F.size(F.array_intersect("ranks", "wanted")))
        .where("overlap >= needed")
        .withColumn("containment", F.expr("overlap / size(wanted)"))
        .withColumn("together", _passes_proximity_check())
        .select(*_MATCH_COLUMNS, "together")
        .distinct()
    )


def _passes_proximity_check() -> Column:
    """Check that enough template words occur in a window of the template's length plus slack."""
    window = "slice(placed, at + 1, size(spelled) + 2 * (size(wanted) - needed))"
    has_min_overlap = f"size(array_intersect(spelled, {window})) >= needed"
    has_required_words = f"size(array_except(naming, {window})) = 0"
    starts = f"filter(placed, (word, at) -> array_contains(spelled, word) AND {has_min_overlap} AND {has_required_words})"
    # The guard stops the optimizer from running this check on pairs that the join later discards.
    overlap_guard = "size(array_intersect(ranks, wanted)) >= needed"
    return F.expr(
        f"{overlap_guard} AND exists(array(split(outline, ' ')), placed -> size({starts}) > 0)"
    )


def _template_prefixes(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    words_by_rarity: list[str],
    threshold: float,
) -> tuple[DataFrame, int]:
    """Return one row per template prefix word, and the minimum overlap required by any template.

    A matching block must contain at least one of the template's prefix words.
    """
    word_to_rank = {word: rank for rank, word in enumerate(words_by_rarity, 1)}
    rows, required_overlaps = [], []
    for template_no, (label, family, text, naming) in enumerate(templates):
        word_ranks = sorted({word_to_rank[word] for word in _split(text)})
        if not word_ranks:
            raise ValueError(f"template {template_no} has no words")
        required_overlaps.append(math.ceil(Fraction(str(threshold)) * len(word_ranks)))
        values = (
            template_no,
            label,
            family,
            word_ranks,
            required_overlaps[-1],
            _split(text),
            _split(naming),
        )
        rows.append(dict(zip(StructType.fromDDL(_TEMPLATE_SCHEMA).names, values)))
    template_array = F.from_json(
        F.lit(json.dumps(rows)), f"array<struct<{_TEMPLATE_SCHEMA}>>"
    )
    templates_df = spark.range(1, numPartitions=1).select(F.inline(template_array))
    prefix_expr = (
        "posexplode(slice(wanted, 1, size(wanted) - needed + 1)) AS (wanted_at, rank)"
    )
    return templates_df.selectExpr("*", prefix_expr), min(required_overlaps)
