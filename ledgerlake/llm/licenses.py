"""License notices in text, found by how well known notices help to compress it.

Passages around words that notices use are compressed with each license's notices as a raw dictionary. The licenses
are ranked by the bytes this saves, and confirmed word by word against their notices: a name with its version, the
standard header, or the title or opening of the full text. Words that lead in to a name don't matter.
"""

from __future__ import annotations

import difflib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import arrowtext as at

_GNU_HEADER = "under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License"
_PERMISSION = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"


def _gnu(name: str, short: str, version: str) -> list[str]:
    """Ways to name a GNU license, the header it asks for, and with its first words the title of its full text."""
    names = [f"GNU {name}", f"GNU {short}", short]
    return [f"{n} {version}" for n in names] + [f"version {version} of the {n}" for n in names] + [_GNU_HEADER.format(name, version)]


def _creative_commons(code: str, name: str) -> list[str]:
    versions = ("4.0", "4.0 International", "4.0 International License")
    return [f"CC {code} 4.0", *[f"Creative Commons {name} {v}" for v in versions], f"creativecommons.org/licenses/{code}/4.0"]


# Names, standard headers and openings of the texts of licenses, by SPDX identifier where there is one.
NOTICES = {
    "Apache-2.0": [
        "Apache License 2",
        "Apache Software License 2",
        "Apache 2.0",
        "Apache 2 License",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ],
    "MIT": [
        "MIT License",
        "MIT licensed",
        "licensed under MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "GPL-3.0": _gnu("General Public License", "GPL", "3"),
    "GPL-1.0": _gnu("General Public License", "GPL", "1"),
    "GPL-2.0": _gnu("General Public License", "GPL", "2"),
    "LGPL-3.0": _gnu("Lesser General Public License", "LGPL", "3"),
    "LGPL-2.1": _gnu("Lesser General Public License", "LGPL", "2.1"),
    "LGPL-2.0": _gnu("Library General Public License", "LGPL", "2"),
    "AGPL-3.0": _gnu("Affero General Public License", "AGPL", "3"),
    "GFDL-1.3": _gnu("Free Documentation License", "FDL", "1.3"),
    "GFDL-1.2": _gnu("Free Documentation License", "FDL", "1.2"),
    "MPL-2.0": ["Mozilla Public License 2.0", "MPL 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "MPL-1.1": ["Mozilla Public License 1.1", "MPL 1.1"],
    "EPL-2.0": ["Eclipse Public License 2.0", "EPL 2.0"],
    "BSD-3-Clause": [
        "BSD 3-Clause",
        "3-Clause BSD",
        "New BSD License",
        "Modified BSD License",
    ],
    "BSD-2-Clause": [
        "BSD 2-Clause",
        "2-Clause BSD",
        "Simplified BSD License",
        "FreeBSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "ISC": ["ISC License", "licensed under ISC", f"{_PERMISSION}, provided that the above copyright notice"],
    "0BSD": ["Zero-Clause BSD", "BSD Zero Clause", f"{_PERMISSION}."],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSL-1.0": ["Boost Software License 1.0"],
    "Zlib": ["zlib License", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it"],
    "Unlicense": ["The Unlicense", "This is free and unencumbered software released into the public domain"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0", "creativecommons.org/publicdomain/zero/1.0"],
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "proprietary": ["All rights reserved."],
}
for _name, _notices in NOTICES.items():
    _notices.append(f"SPDX-License-Identifier: {_name}")

# The BSD licenses open alike; the one with three clauses has this one as well, within so many characters.
THIRD_CLAUSE, CLAUSES = re.compile(r"neither\W+the\W+names?\W+of", re.IGNORECASE), 1500

# Every notice has one of these, perhaps after a lead-in.
HINTS = re.compile(
    r"licen[sc]e|all\W+rights\W+reserved|permission\W+(?:is|to)\b|redistribution|public\W+(?:license|domain)|terms\W+of"
    r"|\b(?:[al]?gpl|cc\W+by|cc0|creative\W+?commons|apache\W+2|mpl\W+[12v]|epl\W+[2v]|bsd)",
    re.IGNORECASE,
)

# Words of a passage before and after a hint.
BEFORE, AFTER = 8, 28
# Words of a notice that may be missing, as a share; names and version numbers never may. Shorter notices are names.
MISSING, NAME_WORDS = 0.1, 10

RESULT = "array<struct<license:string,start:bigint,saved:int,differences:array<string>>>"


_VERSION = re.compile(r"(?:(?<=gpl)|(?<![^\W_]))v(?:ersion)?[\s.]*(?=\d)")


def words(text: str) -> list[str]:
    """Words in lower case, without "version" or "v" before a number."""
    return re.findall(r"[^\W_]+", _VERSION.sub(" ", text.lower()))


_NOTICE_WORDS = {name: [words(n) for n in notices] for name, notices in NOTICES.items()}
_COMMON = {"this", "work", "is", "a", "the", "of", "to", "you", "may", "it", "as", "by", "under", "released", "licensed", "either", "and", "or"}
# Words that lead from a hint to the name of a license.
_LEAD_IN = _COMMON | {"license", "licence", "terms", "distributed", "available", "published", "provided", "software", "code", "project", "gnu"}
# Words that make another license of the one whose name they stand in.
_QUALIFIERS = {"lesser", "library", "affero"}


# Lower levels skip through short passages without looking at the dictionary.
LEVEL = 19


@lru_cache(maxsize=1)
def _compressors() -> tuple[zstandard.ZstdCompressor, dict[str, zstandard.ZstdCompressor]]:
    def compressor(name: str) -> zstandard.ZstdCompressor:
        known = " ".join(" ".join(n) for n in _NOTICE_WORDS[name]).encode()
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT))

    return zstandard.ZstdCompressor(level=LEVEL), {name: compressor(name) for name in NOTICES}


def _confirm(notice: list[str], found: list[str], at_word: int) -> tuple[int, tuple[str, ...]] | None:
    """Words of a notice that a passage has around one of its words, and those it lacks; names must be there in full."""
    if len(notice) < NAME_WORDS:
        for start in range(len(found) - len(notice) + 1):
            if found[start] == notice[0] and found[start : start + len(notice)] == notice:
                end = start + len(notice)
                while start > at_word and found[start - 1] in _LEAD_IN:
                    start -= 1
                if start <= at_word < end:
                    return len(notice), ()
        return None
    if not set(notice) - _COMMON <= set(found):
        return None
    blocks = difflib.SequenceMatcher(None, notice, found, autojunk=False).get_matching_blocks()
    start, end = blocks[0].b, blocks[-2].b + blocks[-2].size
    present = {i for b in blocks for i in range(b.a, b.a + b.size)}
    missing = [w for i, w in enumerate(notice) if i not in present]
    close = len(missing) <= MISSING * len(notice) and set(missing) <= _COMMON
    close = close and not (set(found[start:end]) - set(notice)) & _QUALIFIERS
    whole = start <= at_word < end <= start + len(notice) * (1 + MISSING) + 1
    return (len(notice) - len(missing), tuple(missing)) if close and whole else None


@lru_cache(maxsize=50_000)
def identify(passage: str, at_word: int) -> tuple[str, int, tuple[str, ...]] | None:
    """License, bytes saved and missing words of the notice that a passage holds around one of its words, if any.

    The passage is words in lower case. Of several notices the longest counts, then the one that saves more bytes.
    """
    plain, known = _compressors()
    raw = passage.encode()
    size = len(plain.compress(raw))
    ranked = sorted(((size - len(c.compress(raw)), name) for name, c in known.items()), key=lambda x: (-x[0], x[1]))
    found, best = passage.split(" "), None
    for saved, name in ranked:
        for notice in _NOTICE_WORDS[name]:
            match = _confirm(notice, found, at_word)
            if match and (best is None or match[0] > best[0]):
                best = (match[0], name, saved, match[1])
    return best and best[1:]


def notices_in(text: str) -> list[dict]:
    """The notices of a text: license, first character of the hint, bytes saved and wording differences."""
    found: list[dict] = []
    for hint in HINTS.finditer(text):
        around = [words(text[max(0, hint.start() - 200) : hint.start()])[-BEFORE:], words(text[hint.start() : hint.end() + 400])[:AFTER]]
        match = identify(" ".join(around[0] + around[1]), len(around[0]))
        if not match:
            continue
        name = match[0]
        if name == "BSD-2-Clause" and hint[0].lower() == "redistribution" and THIRD_CLAUSE.search(text, hint.end(), hint.end() + CLAUSES):
            name = "BSD-3-Clause"
        if not any(f["license"] == name for f in found):
            found.append({"license": name, "start": hint.start(), "saved": match[1], "differences": list(match[2])})
    return found


def find_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``notices``: each license that the whole text names, at its first notice.

    A null or empty text has none. Letters' case and punctuation do not matter. Other columns are not read.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("license", pa.string()), ("start", pa.int64()), ("saved", pa.int32()), ("differences", pa.list_(pa.string()))])
        for batch in at.pieces(batches, "text"):
            found = [notices_in(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(kind))], names=["doc_id", "notices"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(find, f"doc_id bigint, notices {RESULT}")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each of the ``documents`` names, with the evidence for them."""
    found = find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.transform("notices", lambda n: n["license"]).alias("licenses"), "notices")
