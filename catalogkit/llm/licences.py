"""Licence recognition by known sentences and ordered rules.

A text is cut into fragments at line ends and after sentence marks.  Fragments
are normalised (lower case, words and digits only); one fragment, or several
in a row where a sentence was wrapped over lines, is looked up among known
licence sentences.  The sequence of sentence ids of a document is then held
against ordered rules, longest first: a rule names a licence when its ids
follow each other in the document, other text between them aside.

Everything runs as DataFrame expressions.  Documents without any word that
occurs in every known sentence skip the work.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogkit.llm.tables import text_or_empty

#: Known licence sentences by id.  Several wordings can share an id.
SENTENCES: dict[str, tuple[str, ...]] = {
    "mit-name": ("MIT License", "The MIT License (MIT)", "The MIT License"),
    "mit-pointer": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
    ),
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
        "to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "mit-notice": (
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this permission "
        "notice appear in all copies.",
    ),
    "apache-pointer": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\");",
        "This project is licensed under the Apache License 2.0.",
    ),
    "apache-compliance": (
        "you may not use this file except in compliance with the License.",
    ),
    "apache-copy": ("You may obtain a copy of the License at",),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials "
        "provided with the distribution.",
    ),
    "bsd-names": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written "
        "permission.",
    ),
    "gpl3-pointer": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License v3.0.",
        "Licensed under the GPLv3 license.",
    ),
    "gpl2-pointer": (
        "This work is licensed under the GNU General Public License, version 2.",
        "Licensed under the GNU General Public License v2.0.",
    ),
    "gpl2-later": (
        "This program is free software; you can redistribute it and/or modify it under the terms of "
        "the GNU General Public License as published by the Free Software Foundation; either version "
        "2 of the License, or (at your option) any later version.",
    ),
    "gpl3-later": (
        "This program is free software: you can redistribute it and/or modify it under the terms of "
        "the GNU General Public License as published by the Free Software Foundation, either version "
        "3 of the License, or (at your option) any later version.",
    ),
    "mpl2-pointer": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ),
    "cc-by-pointer": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-sa-pointer": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
        "License.",
    ),
    "cc-by-nc-pointer": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
        "License.",
    ),
    "cc-by-nd-pointer": ("Licensed under CC BY-ND 4.0.",),
    "unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "all-rights": ("All rights reserved, no licence is granted.",),
    "rights-notice": ("All rights reserved.",),
}

#: Sentence ids that name a licence when they follow each other, and its kind of terms.
RULES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("MIT", "permissive", ("mit-grant", "mit-notice")),
    ("MIT", "permissive", ("mit-pointer",)),
    ("MIT", "permissive", ("mit-name",)),
    ("ISC", "permissive", ("isc-grant",)),
    ("Apache-2.0", "permissive", ("apache-pointer", "apache-compliance", "apache-copy")),
    ("Apache-2.0", "permissive", ("apache-pointer", "apache-compliance")),
    ("Apache-2.0", "permissive", ("apache-pointer",)),
    ("BSD-3-Clause", "permissive", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", "permissive", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("GPL-3.0-only", "copyleft", ("gpl3-pointer",)),
    ("GPL-2.0-only", "copyleft", ("gpl2-pointer",)),
    ("GPL-3.0-or-later", "copyleft", ("gpl3-later",)),
    ("GPL-2.0-or-later", "copyleft", ("gpl2-later",)),
    ("MPL-2.0", "copyleft", ("mpl2-pointer",)),
    ("CC-BY-4.0", "permissive", ("cc-by-pointer",)),
    ("CC-BY-SA-4.0", "copyleft", ("cc-by-sa-pointer",)),
    ("CC-BY-NC-4.0", "restricted", ("cc-by-nc-pointer",)),
    ("CC-BY-ND-4.0", "restricted", ("cc-by-nd-pointer",)),
    ("Unlicense", "permissive", ("unlicense",)),
    ("NONE", "restricted", ("all-rights",)),
    ("NONE", "restricted", ("rights-notice",)),
)

#: Licences that short notices name: identifier, kind of terms, name as notices write it.
NAMED: tuple[tuple[str, str, str], ...] = (
    ("BSD-2-Clause", "permissive", "BSD 2-Clause License"),
    ("BSD-3-Clause", "permissive", "BSD 3-Clause License"),
    ("ISC", "permissive", "ISC License"),
    ("CC0-1.0", "permissive", "CC0 1.0 Universal License"),
    ("LGPL-2.1-only", "copyleft", "GNU Lesser General Public License v2.1"),
    ("LGPL-3.0-only", "copyleft", "GNU Lesser General Public License v3.0"),
    ("AGPL-3.0-only", "copyleft", "GNU Affero General Public License v3.0"),
    ("EPL-2.0", "copyleft", "Eclipse Public License 2.0"),
)

#: What short notices put before the name of a licence.
NOTICES = ("Licensed under the", "Released under the", "This project is licensed under the")

SENTENCES |= {f"{name}-notice": tuple(f"{start} {title}." for start in NOTICES) for name, _, title in NAMED}
RULES += tuple((name, terms, (f"{name}-notice",)) for name, terms, _ in NAMED)

#: Identifier tags in source files, for each licence that a rule names and the variants that allow later versions.
TAGGED = {name: terms for name, terms, _ in RULES if name != "NONE"} | {
    name: "copyleft" for name in ("LGPL-2.1-or-later", "LGPL-3.0-or-later", "AGPL-3.0-or-later")
}
SENTENCES |= {f"{name}-tag": (f"SPDX-License-Identifier: {name}",) for name in TAGGED}
RULES += tuple((name, terms, (f"{name}-tag",)) for name, terms in TAGGED.items())

#: Each known sentence holds one of these.
HINT = r"(?i)licen[cs]e|permi(?:ssion|tted)|redistribution|public[^a-z0-9]+domain|rights[^a-z0-9]+reserved"

#: Reserved rights ahead of a licence belong to its copyright line and refuse nothing.
COPYRIGHT_LINE = "(?:<rights-notice>)+(?=<(?!all-rights|rights-notice))"

FRAGMENT_END = r"\R|(?<=[.!?;:])\s+"


def _normalise(text: str) -> str:
    return re.sub(r"[^a-z0-9]+", " ", text.lower()).strip()


def _fragments(text: Column) -> Column:
    cleaned = F.transform(
        F.split(text, FRAGMENT_END),
        lambda part: F.trim(F.regexp_replace(F.lower(part), r"[^a-z0-9]+", " ")),
    )
    return F.array_remove(cleaned, "")


def _sentence_ids(fragments: Column) -> Column:
    """Ids of known sentences, in text order; of several that start at one fragment, the longest.

    A fragment holds a word at least, so a sentence wraps over as many as it has words at most.
    """
    names = {_normalise(t): name for name, texts in SENTENCES.items() for t in texts}
    known = F.create_map(*(F.lit(x) for pair in names.items() for x in pair))
    sentences = F.array(*(F.lit(f"{t} ") for t in names))
    most_words = max(len(t.split(" ")) for t in names)

    def starting(fragment: Column, at: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(most_words), F.lit(1), F.lit(-1)),
            lambda n: F.try_element_at(known, F.array_join(F.slice(fragments, at + 1, n), " ")),
        )
        return F.when(
            F.exists(sentences, lambda s: F.startswith(s, F.concat(fragment, F.lit(" ")))),
            F.get(F.array_compact(runs), F.lit(0)),
        )

    return F.array_compact(F.transform(fragments, starting))


def _apply_rules(ids: Column) -> Column:
    """Fold the rules over the id sequence; each match takes its ids out of the sequence."""
    rules = F.array(
        *(
            F.struct(
                F.lit(name).alias("name"),
                F.lit(terms).alias("terms"),
                F.lit("".join(f"<{x}>" for x in sequence)).alias("sequence"),
            )
            for name, terms, sequence in sorted(RULES, key=lambda r: -len(r[2]))
        )
    )
    joined = F.array_join(F.transform(ids, lambda x: F.concat(F.lit("<"), x, F.lit(">"))), "")
    start = F.struct(
        F.regexp_replace(joined, COPYRIGHT_LINE, "").alias("rest"),
        F.array().cast("array<string>").alias("licences"),
        F.array().cast("array<string>").alias("terms"),
    )

    def step(state: Column, rule: Column) -> Column:
        found = F.contains(state["rest"], rule["sequence"])
        return F.struct(
            F.when(found, F.replace(state["rest"], rule["sequence"], F.lit("|")))
            .otherwise(state["rest"]).alias("rest"),
            F.when(found, F.array_append(state["licences"], rule["name"]))
            .otherwise(state["licences"]).alias("licences"),
            F.when(found, F.array_append(state["terms"], rule["terms"]))
            .otherwise(state["terms"]).alias("terms"),
        )

    return F.aggregate(rules, start, step)


def recognise_licences(docs: DataFrame) -> DataFrame:
    """The licences that each document names or quotes, one row per input row.

    Returns doc_id; sentence_ids, the known sentences in text order; licences
    and terms, sorted and distinct; incomplete, true when a known sentence fits
    no rule.  A null or empty text has empty arrays.  A sentence may be wrapped
    over any number of lines.  Other columns of `docs` are ignored; repeated
    rows each keep their row.
    """
    empty = F.array().cast("array<string>")
    text = text_or_empty()
    found = docs.select("doc_id", F.when(text.rlike(HINT), text).alias("_text")).select(
        "doc_id", _fragments(F.col("_text")).alias("_fragments")
    ).select("doc_id", _sentence_ids(F.col("_fragments")).alias("sentence_ids"))
    matched = found.select("doc_id", "sentence_ids", _apply_rules(F.col("sentence_ids")).alias("_m"))
    return matched.select(
        "doc_id",
        F.coalesce("sentence_ids", empty).alias("sentence_ids"),
        F.coalesce(F.array_sort(F.array_distinct("_m.licences")), empty).alias("licences"),
        F.coalesce(F.array_sort(F.array_distinct("_m.terms")), empty).alias("terms"),
        F.coalesce(F.contains(F.col("_m.rest"), F.lit("<")), F.lit(False)).alias("incomplete"),
    )
