"""Recognising licences from sentences and the order they stand in.

A text is cut into sentences, each is normalised, and known licence sentences
become short identifiers. Ordered rules then read the identifiers: a rule is a
run of them that names one licence, so the longer BSD text is not taken for the
shorter one. Known sentences that no rule uses are reported as well.

All of it happens within a row, as SQL expressions. Only texts with one of the
words that every known sentence contains are cut at all.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.tables import read_raw

#: Normalised sentences of common licence texts and notices, and their identifiers.
SENTENCES = {
    "released under the mit license": "MIT-ref",
    "licensed under the mit license": "MIT-ref",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so subject to the following conditions": "MIT-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    "the software": "MIT-notice",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the "
    "warranties of merchantability fitness for a particular purpose and noninfringement": "MIT-warranty",
    "licensed under the apache license version 2.0": "Apache-2.0-ref",
    "licensed under the apache license version 2.0 the license": "Apache-2.0-ref",
    "you may not use this file except in compliance with the license": "Apache-comply",
    "this work is licensed under the gnu general public license version 3": "GPL-3.0-ref",
    "this work is licensed under the gnu general public license version 2": "GPL-2.0-ref",
    "licensed under cc by-nc 4.0": "CC-BY-NC-4.0-ref",
    "licensed under cc by 4.0": "CC-BY-4.0-ref",
    "licensed under cc by-sa 4.0": "CC-BY-SA-4.0-ref",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "BSD-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "BSD-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
    "disclaimer in the documentation and or other materials provided with the distribution": "BSD-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission": "BSD-endorse",
    "this software is provided by the copyright holders and contributors as is and any express or implied warranties "
    "including but not limited to the implied warranties of merchantability and fitness for a particular purpose are "
    "disclaimed": "BSD-warranty",
    "apache license version 2.0 january 2004 http www.apache.org licenses": "Apache-2.0-text",
    "this source code form is subject to the terms of the mozilla public license v": "MPL-2.0-ref",
    "the contents of this file are subject to the mozilla public license version 1.1 the license": "MPL-1.1-ref",
    "mozilla public license version 2.0": "MPL-2.0-text",
    "mozilla public license version 1.1": "MPL-1.1-text",
    "licensed under the mozilla public license version 2.0": "MPL-2.0-ref",
    "licensed under the mozilla public license 2.0": "MPL-2.0-ref",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies": "ISC-grant",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies": "ISC-grant",
    "released under the isc license": "ISC-ref",
    "licensed under the isc license": "ISC-ref",
}

#: GNU licences: family, version, name and the date in the heading of the full text.
GNU = (
    ("GPL", "1", "gnu general public license", "february 1989"),
    ("GPL", "2", "gnu general public license", "june 1991"),
    ("GPL", "3", "gnu general public license", "29 june 2007"),
    ("LGPL", "2", "gnu library general public license", "june 1991"),
    ("LGPL", "2.1", "gnu lesser general public license", "february 1999"),
    ("LGPL", "3", "gnu lesser general public license", "29 june 2007"),
    ("AGPL", "3", "gnu affero general public license", "19 november 2007"),
)


def _long(version: str) -> str:
    return version if "." in version else f"{version}.0"


# The notice names the version in the same sentence, or after a semicolon in the next.
for _family, _version, _name, _date in GNU:
    _ref, _number = f"{_family}-{_long(_version)}-ref", f"version {_version}"
    _terms = f"you can redistribute it and or modify it under the terms of the {_name}"
    _published = "as published by the free software foundation"
    SENTENCES[f"{_name} {_number} {_date}"] = f"{_family}-{_long(_version)}-text"
    SENTENCES[f"{_terms} {_published}"] = f"{_family}-terms"
    SENTENCES[f"{_terms} {_number} {_published}"] = _ref
    for _which in (f"either {_number} of the license or at your option any later version", f"{_number} of the license"):
        SENTENCES[_which] = f"GNU-{_long(_version)}"
        SENTENCES[f"{_terms} {_published} {_which}"] = _ref
    SENTENCES[f"{_terms} {_published} {_number}"] = _ref
    for _start in ("released", "licensed", "this work is licensed"):
        for _end in (_number, f"{_number} or later", f"v{_version}", f"version {_long(_version)}"):
            SENTENCES[f"{_start} under the {_name} {_end}"] = _ref

#: Licences and the identifiers that must follow each other; ``?`` marks one that may be missing.
RULES = (
    ("BSD-3-Clause", ("BSD-grant", "BSD-source", "BSD-binary", "BSD-endorse", "BSD-warranty?")),
    ("BSD-2-Clause", ("BSD-grant", "BSD-source", "BSD-binary", "BSD-warranty")),
    ("MIT", ("MIT-grant", "MIT-notice", "MIT-warranty?")),
    ("MIT", ("MIT-ref",)),
    ("Apache-2.0", ("Apache-2.0-ref", "Apache-comply?")),
    ("Apache-2.0", ("Apache-2.0-text",)),
    *[(f"{family}-{_long(version)}", ids) for family, version, _, _ in reversed(GNU) for ids in (
        (f"{family}-{_long(version)}-ref",), (f"{family}-{_long(version)}-text",), (f"{family}-terms", f"GNU-{_long(version)}"))],
    *[(f"MPL-{version}", (f"MPL-{version}-{kind}",)) for version in ("2.0", "1.1") for kind in ("ref", "text")],
    ("ISC", ("ISC-grant",)),
    ("ISC", ("ISC-ref",)),
    ("CC-BY-NC-4.0", ("CC-BY-NC-4.0-ref",)),
    ("CC-BY-4.0", ("CC-BY-4.0-ref",)),
    ("CC-BY-SA-4.0", ("CC-BY-SA-4.0-ref",)),
)

#: Each known sentence contains one of these.
CUES = r"(?i)licen[sc]e|redistribution|permission|warrant|copyright"
#: Sentences end at an empty line or at signs before white space, one of them a mark; text lines run on in wrapped
#: licence texts. Signs are taken whole from their first one on, so that long rows of dots take no second look.
_END = r"(?:(?<![^\w\s])(?=[^\w\s]*[.;:!?])[^\w\s]++(?=\s|$)\s*|\n\s*\n)"


#: American spelling, single spaces, no quotes, commas and comment marks.
_PLAIN = ((r"licence", "license"), (r"[^a-z0-9.\-]+", " "), (r"(^| )[.\-]+|(?<![.\-])[.\-]++(?= |$)", " "), (r" +", " "))


def normalised(sentence: Column) -> Column:
    """Lower case, American spelling, single spaces, without quotes, commas and comment marks."""
    plain = F.lower(sentence)
    for pattern, to in _PLAIN:
        plain = F.regexp_replace(plain, pattern, to)
    return F.trim(plain)


def _normalised(sentence: str) -> str:
    plain = sentence.lower()
    for pattern, to in _PLAIN:
        plain = re.sub(pattern, to, plain)
    return plain.strip(" ")


def sentence_ids(text: Column, sentences: dict[str, str] = SENTENCES) -> Column:
    """Identifiers of the known sentences of a text, in order."""
    plain = {_normalised(s): i for s, i in sentences.items()}
    if not plain:
        return F.array().cast("array<string>")
    known = F.create_map(*[F.lit(x) for pair in plain.items() for x in pair])
    cues = CUES if all(re.search(CUES, s) for s in plain) else ""
    # A notice may also follow other words without a mark before it.
    lead = r"(?i)(?<=[\s\p{Punct}])(?<!work is )(?=(?:released|licensed|this work is licensed) under )"
    parts = F.split(F.concat(F.lit(" "), text), f"{_END}|{lead}", -1)
    ids = F.filter(F.transform(parts, lambda s: F.try_element_at(known, normalised(s))), lambda i: i.isNotNull())
    return F.when(text.rlike(cues), ids).otherwise(F.array().cast("array<string>"))


def recognise(documents: DataFrame, text: str = "text", sentences: dict[str, str] = SENTENCES,
              rules: tuple[tuple[str, tuple[str, ...]], ...] = RULES) -> DataFrame:
    """Adds ``sentences`` (identifiers in order) and ``licences`` (by rule order, each once).

    A null or empty text has neither. Rows are judged alone; columns of these names are replaced.
    ``sentences`` and ``rules`` are of the form of ``SENTENCES`` and ``RULES``; identifiers have no spaces. A
    sentence that has "licensed under" or "released under" is known by its part from there on.
    """
    found = documents.withColumn("sentences", sentence_ids(F.coalesce(F.col(text), F.lit("")), sentences))
    joined = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" "))
    pattern = lambda ids: " " + "".join(f"(?:{re.escape(i[:-1])} )?" if i.endswith("?") else f"{re.escape(i)} " for i in ids)
    named = F.array(*[F.when(joined.rlike(pattern(ids)), F.lit(name)) for name, ids in rules], F.lit(None).cast("string"))
    return found.withColumn("licences", F.array_distinct(F.array_compact(named)))


def run_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences named in every document, with the sentences that named them."""
    return recognise(read_raw(spark, source_dir, "documents").select("doc_id", "text")).select("doc_id", "licences", "sentences")
