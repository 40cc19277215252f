"""Finding license statements in documents by ordered signature rules.

Each license gives a set of signatures, from its SPDX tag down to a bare name beside the word
"license". A rule runs only on texts that hold its keyword. Where detections overlap, the
one of higher priority, then the longer one, stands, and those inside its interval are
dropped. Statements may be wrapped over the lines of a comment. Three plain phrases are always reported, wherever their words stand together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loadwright.llm import arrays as A
from loadwright.llm.near_duplicates import parts

BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Label, SPDX identifiers and names (regular expressions over lower-case text), and a keyword that each name holds.
LICENSES = [
    ("0bsd", r"0bsd", r"zero[- ]clause bsd", "bsd"),
    ("afl", r"afl-\d\.\d", r"academic free", "academic"),
    ("agpl", r"agpl-\d(?:\.\d)?(?:-only|-or-later)?", r"(?:gnu )?affero general public|agpl(?:v?\d)?", "a"),
    ("apache", r"apache-\d(?:\.\d)?", r"apache(?: software)?", "apache"),
    ("apsl", r"apsl-\d\.\d", r"apple public source", "apple"),
    ("artistic", r"artistic-\d\.\d(?:-perl)?", r"(?:perl |the )?artistic", "artistic"),
    ("bsd", r"bsd-\d-clause(?:-\w+)?", r"(?:new |modified |simplified |revised |original )?bsd|[234][- ]clause bsd", "bsd"),
    ("bsl", r"bsl-1\.0", r"boost software", "boost"),
    ("busl", r"busl-1\.1", r"business source", "business"),
    ("cc-by", r"cc-by-\d\.\d", r"creative commons attribution|cc[- ]by", "c"),
    ("cc-by-nc", r"cc-by-nc-\d\.\d", r"creative commons attribution[- ]noncommercial|cc[- ]by-nc", "c"),
    ("cc-by-nc-nd", r"cc-by-nc-nd-\d\.\d", r"creative commons attribution[- ]noncommercial[- ]noderiv\w*|cc[- ]by-nc-nd", "c"),
    ("cc-by-nc-sa", r"cc-by-nc-sa-\d\.\d", r"creative commons attribution[- ]noncommercial[- ]sharealike|cc[- ]by-nc-sa", "c"),
    ("cc-by-nd", r"cc-by-nd-\d\.\d", r"creative commons attribution[- ]noderiv\w*|cc[- ]by-nd", "c"),
    ("cc-by-sa", r"cc-by-sa-\d\.\d", r"creative commons attribution[- ]share ?alike|cc[- ]by-sa", "c"),
    ("cc0", r"cc0-1\.0", r"cc0|creative commons zero", "c"),
    ("cddl", r"cddl-\d\.\d", r"common development and distribution|cddl", "d"),
    ("cecill", r"cecill-\d\.\d|cecill-[bc]", r"cecill(?:-[bc])?", "cecill"),
    ("cpl", r"cpl-1\.0", r"common public", "common public"),
    ("ecl", r"ecl-\d\.\d", r"educational community", "educational"),
    ("epl", r"epl-\d\.\d", r"eclipse public", "eclipse"),
    ("eupl", r"eupl-\d\.\d", r"european union public|eupl", "eu"),
    ("gfdl", r"gfdl-\d\.\d(?:-only|-or-later)?", r"gnu free documentation|gfdl", "g"),
    ("gpl", r"gpl-\d(?:\.\d)?(?:-only|-or-later|\+)?", r"(?:gnu )?general public|(?:gnu )?gpl(?:v?\d)?", "g"),
    ("isc", r"isc", r"isc", "isc"),
    ("lgpl", r"lgpl-\d(?:\.\d)?(?:-only|-or-later|\+)?", r"(?:gnu )?(?:lesser|library) general public|lgpl(?:v?\d)?", "l"),
    ("llama", r"llama-?\d(?:\.\d)?", r"llama \d(?:\.\d)? community", "llama"),
    ("lppl", r"lppl-\d\.\d\w?", r"latex project public", "latex"),
    ("mit", r"mit(?:-0)?", r"mit|expat|x11", ""),
    ("mpl", r"mpl-\d\.\d", r"mozilla public|mpl", "m"),
    ("ms-pl", r"ms-pl", r"microsoft public", "microsoft"),
    ("ms-rl", r"ms-rl", r"microsoft reciprocal", "microsoft"),
    ("mulan", r"mulanpsl-\d\.\d", r"mulan permissive", "mulan"),
    ("ncsa", r"ncsa", r"university of illinois/ncsa(?: open source)?", "ncsa"),
    ("odbl", r"odbl-1\.0", r"open database|odbl", "d"),
    ("odc-by", r"odc-by-1\.0", r"open data commons attribution", "open data"),
    ("ofl", r"ofl-1\.\d", r"(?:sil )?open font", "font"),
    ("openssl", r"openssl", r"openssl", "openssl"),
    ("osl", r"osl-\d\.\d", r"open software", "open software"),
    ("php", r"php-3\.\d+", r"php", "php"),
    ("postgresql", r"postgresql", r"postgresql", "postgresql"),
    ("python", r"python-2\.0|psf-2\.0", r"python software foundation|psf", "p"),
    ("qpl", r"qpl-1\.0", r"q public", "q public"),
    ("sspl", r"sspl-1\.0", r"server side public", "server side"),
    ("unlicense", r"unlicense", r"the unlicense", "unlicense"),
    ("w3c", r"w3c(?:-\d+)?", r"w3c(?: software)?", "w3c"),
    ("wtfpl", r"wtfpl", r"wtfpl|do what the fuck you want to public", "w"),
    ("zlib", r"zlib", r"zlib(?:/libpng)?", "zlib"),
    ("zpl", r"zpl-\d\.\d", r"zope public", "zope"),
]
# What a signature says around a license's name, its priority and how sure it is. {s} is the SPDX identifier, {n} the name.
SIGNATURES = [
    (r"spdx-license-identifier:\s*(?:{s})(?![\w.-])", 5, 1.0, "spdx"),
    (r"(?:licen[sc]ed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?(?:{n})(?![\w-])(?: licen[sc]e)?(?:,? v(?:ersion)? ?\d(?:\.\d)?| \d\.\d)?", 4, 0.95, "under"),
    (r"(?<![\w-])(?:{n})(?![\w-])(?: \d\.\d)? licen[sc]e,? (?:v(?:ersion)? ?)?\d(?:\.\d)?", 3, 0.9, "licen"),
    (r"(?<![\w-])(?:{n})(?![\w-]) licen[sc]e", 2, 0.8, "licen"),
    (r"licen[sc]e: ?(?:{s}|{n})(?![\w-])", 1, 0.7, "licen"),
]
# Statements that belong to no license of the list: label, expression, priority, sureness, keyword.
STATEMENTS = [
    ("mit", r"permission is hereby granted, free of charge, to any person obtaining a copy", 4, 0.95, "hereby"),
    ("bsd", r"redistribution and use in source and binary forms, with or without modification, are permitted", 4, 0.95, "redistribution"),
    ("isc", r"permission to use, copy, modify, and/or distribute this software for any purpose", 4, 0.95, "permission to use"),
    ("public-domain", r"(?:released into|dedicated to|in) the public domain", 2, 0.7, "public domain"),
    ("proprietary", r"all rights reserved", 0, 0.4, "all rights"),
    ("proprietary", r"(?:proprietary|confidential) and (?:proprietary|confidential)", 1, 0.6, "proprietary"),
]
GATES = (b"licen", b"spdx", b"under", b"hereby", b"redistribution", b"permission", b"domain", b"rights", b"proprietary")
# Whitespace, and the comment markers around a line break. Signatures see one space instead.
MARKS = rb"(?:[*#/;%!|>]|--|<!|\.\.|(?:dnl|rem)(?![^\s]))"
GAP = re.compile(rb"(?:[ \t]+" + MARKS + rb"+)?[ \t\r]*\n(?:\s|" + MARKS + rb")*|\s+")
NO_WORD = bytes(i for i in range(128) if not chr(i).isalnum())


def all_rules() -> list[tuple[str, re.Pattern, int, float, tuple[str, ...]]]:
    """All signatures as (label, expression, priority, sureness, keywords).

    A text must hold the last keyword and one of the others: the name's, or where the signature
    takes an SPDX identifier, the first part of one.
    """
    out = []
    for form, priority, sure, near in SIGNATURES:
        for label, spdx, name, word in LICENSES:
            words = [word] * ("{n}" in form) + re.findall(r"(?:^|\|)([a-z0-9]+)", spdx) * ("{s}" in form)
            out.append((label, re.compile(form.format(s=spdx, n=name)), priority, sure, (*words, near)))
    return out + [(label, re.compile(x), priority, sure, (word, word)) for label, x, priority, sure, word in STATEMENTS]


def detections(text: str, rules: list[tuple]) -> list[tuple[str, int, int, float]]:
    """Label, start, end and sureness of what stands after suppression. ``text`` is in lower case, with single spaces."""
    found = []
    for label, pattern, priority, sure, (*words, near) in rules:
        if near in text and any(w in text for w in words):
            found += [(-priority, m.start() - m.end(), m.start(), m.end(), label, sure) for m in pattern.finditer(text)]
    kept: list[tuple[str, int, int, float]] = []
    starts, ends = [], []  # of what stands, in order; they never contain each other
    from bisect import bisect_right, insort

    for _, _, start, end, label, sure in sorted(found):
        i = bisect_right(starts, start)
        if i and max(ends[max(0, i - 2) : i]) >= end:
            continue
        insort(starts, start)
        insort(ends, end)
        kept.append((label, start, end, sure))
    return kept


def license_findings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_words``, the plain phrases found (``n_base``, ``first_word``, ``last_word``, ``base_labels``), all ``labels`` and a ``score``.

    Words are runs of ASCII letters, digits and all characters beyond ASCII. Labels are
    distinct, sorted and joined by commas. The score is the sureness of the surest finding,
    0 without any. Null texts are empty.
    """
    phrases = [(re.compile(b"[\x00-/:-`{-\x7f]+".join(p.encode().split())), label, p.split()[0].encode()) for p, label in BASE.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = all_rules()
        for batch in parts(batches):
            data, offsets = A.binary_column(batch["text"])
            starts, ends, texts = A.word_bounds(data, offsets, NO_WORD)
            lower = data.tobytes().lower()
            rows = []
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                text, places, base = lower[a:b], [], set()
                if not any(g in text for g in GATES):
                    rows.append((0, None, None, "", "", 0.0))
                    continue
                own = starts[texts[i] : texts[i + 1]] - a
                last = ends[texts[i] : texts[i + 1]] - a
                for pattern, label, _ in phrases:
                    for m in pattern.finditer(text):
                        at = int(np.searchsorted(own, m.start()))
                        if at < len(own) and own[at] == m.start() and last[np.searchsorted(last, m.end())] == m.end():
                            places.append(at)
                            base.add(label)
                more = detections(GAP.sub(b" ", text).decode("utf-8", "replace"), rules)
                labels = base | {d[0] for d in more}
                score = max([0.8 * bool(base), *(d[3] for d in more)])
                rows.append((len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), score))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
            yield pa.record_batch([batch["id"], pa.array(np.diff(texts)), *columns], names=["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    texts = docs.selectExpr(f"cast(`{id_col}` as long) as id", f"cast(`{text_col}` as string) as text")
    return texts.mapInArrow(scan, "id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
