"""Licence statements in texts, found by likeness to templates.

Texts are normalised to lower-case words. A passage, which is any run of words, matches a template when it
holds the template's key phrases and the Dice coefficient over word bigrams is high: twice the distinct
bigrams in both, over the bigrams of the one and of the other. The key phrases tell licences and versions
apart whose statements are alike. Of matches that overlap, the best one counts.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_DICE = 0.8


class Template(NamedTuple):
    """A licence's name, a statement that stands for it, and phrases of the statement that a match must hold."""

    name: str
    text: str
    keys: tuple[str, ...]


def _gnu() -> list[Template]:
    out = []
    kinds = (("GPL", "General", ("1.0", "2.0", "3.0")), ("LGPL", "Library General", ("2.0",)), ("LGPL", "Lesser General", ("2.1", "3.0")), ("AGPL", "Affero General", ("3.0",)))
    for short, kind, versions in kinds:
        for version in versions:
            number = version.removesuffix(".0")
            name, title, keys = f"{short}-{version}", f"GNU {kind} Public License", (f"GNU {kind}", f"version {number}")
            out += [
                Template(name, f"Licensed under the {title}, version {number}.", keys),
                Template(name, f"Licensed under the {title} v{number}.", (f"GNU {kind}", f"License v{number}")),
                Template(name, f"Licensed under the {short}v{number}.", (f"the {short}v{number}",)),
                Template(name, f"Licensed under the GNU {short} v{number}.", (f"GNU {short} v{number}",)),
                Template(name, f"Licensed under the GNU {short} version {number}.", (f"GNU {short} version {number}",)),
                Template(
                    name,
                    f"you can redistribute it and/or modify it under the terms of the {title} as published by the Free Software "
                    f"Foundation, either version {number} of the License, or (at your option) any later version.",
                    keys,
                ),
                Template(
                    name,
                    f"you can redistribute it and/or modify it under the terms of the {title} as published by the Free Software "
                    f"Foundation, version {number} of the License.",
                    keys,
                ),
            ]
    return out


def _creative_commons() -> list[Template]:
    out = []
    words = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        for version, area in (("4.0", "International"), ("3.0", "Unported"), ("2.0", "Generic")):
            title = "-".join(words[k] for k in kind.split("-"))
            out += [
                Template(f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}.", (f"CC {kind} {version}",)),
                Template(f"CC-{kind}-{version}", f"Licensed under a Creative Commons {title} {version} {area} License.", (f"Commons {title} {version}",)),
            ]
    return out


_STATEMENTS = (
    Template("Apache-2.0", "Licensed under the Apache License, Version 2.0.", ("Apache License", "Version 2.0")),
    Template(
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ("Apache License", "Version 2.0"),
    ),
    Template("Apache-2.0", "Licensed under the Apache License 2.0.", ("Apache License 2.0",)),
    Template("Apache-2.0", "Apache License Version 2.0, January 2004", ("Apache License Version 2.0", "January 2004")),
    Template("Apache-1.1", "Licensed under the Apache Software License, Version 1.1.", ("Apache Software", "Version 1.1")),
    Template("MIT", "The MIT License (MIT)", ("MIT License (MIT)",)),
    Template("MIT", "Released under the MIT License.", ("MIT License",)),
    Template("MIT", "Licensed under the MIT License.", ("MIT License",)),
    Template("MIT", "This project is licensed under the terms of the MIT license.", ("MIT license",)),
    Template(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions:",
        ("hereby granted",),
    ),
    Template(
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met:",
        ("binary forms",),
    ),
    Template("BSD-2-Clause", "Licensed under the BSD 2-Clause License.", ("BSD 2-Clause",)),
    Template("BSD-3-Clause", "Licensed under the BSD 3-Clause License.", ("BSD 3-Clause",)),
    Template(
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission.",
        ("neither the name",),
    ),
    Template("ISC", "Licensed under the ISC License.", ("ISC License",)),
    Template(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
        ("hereby granted",),
    ),
    Template("MPL-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0.", ("Mozilla Public", "v. 2.0")),
    Template("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0.", ("Mozilla Public", "version 2.0")),
    Template("MPL-1.1", "Subject to the Mozilla Public License Version 1.1.", ("Mozilla Public", "Version 1.1")),
    Template("EPL-2.0", "Made available under the terms of the Eclipse Public License 2.0.", ("Eclipse Public License 2.0",)),
    Template("EPL-1.0", "Made available under the terms of the Eclipse Public License v1.0.", ("Eclipse Public License v1.0",)),
    Template("BSL-1.0", "Distributed under the Boost Software License, Version 1.0.", ("Boost Software",)),
    Template("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal.", ("CC0 1.0",)),
    Template("Unlicense", "This is free and unencumbered software released into the public domain.", ("unencumbered software",)),
    Template(
        "Zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any "
        "damages arising from the use of this software.",
        ("authors be held",),
    ),
)



def _identifiers(templates: list[Template]) -> list[Template]:
    """The one-line tags that name a licence by its short identifier."""
    names = sorted({t.name for t in templates})
    return [Template(name, f"SPDX-License-Identifier: {name}", (f"Identifier: {name}",)) for name in names]


_WORDED = [*_STATEMENTS, *_gnu(), *_creative_commons()]

#: Licence names and the statements that stand for them.
TEMPLATES = (*_WORDED, *_identifiers(_WORDED))


def _pairs(text: str) -> list[str]:
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return [" ".join(pair) for pair in zip(words, words[1:], strict=False)]


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


_MATCH = "array<struct<dice:double,start:int,end:int,name:string>>"


def _matches(common: Column, template: Column) -> Column:
    """The best passage from each place in the text where one that matches the template can begin.

    ``common`` has the text's bigrams that any template has, with their places. ``template`` is one of _rules().
    """
    holds = lambda pairs: F.forall(template["keys"], lambda k: F.array_contains(pairs, k))
    longest = template["longest"]

    def best_from(hits: Column, first: Column, i: Column) -> Column:
        begin = F.struct(F.array().cast("array<string>").alias("seen"), F.lit(0.0).alias("dice"), F.lit(0).alias("end"))

        def add(done: Column, hit: Column) -> Column:
            def judge(seen: Column) -> Column:
                dice = F.when(holds(seen), F.lit(2.0) * F.size(seen) / (hit["at"] - first["at"] + 1 + F.size(template["own"]))).otherwise(0.0)
                best = lambda dice: F.struct(
                    seen.alias("seen"), F.greatest(dice, done["dice"]).alias("dice"), F.when(dice > done["dice"], hit["at"] + 1).otherwise(done["end"]).alias("end")
                )
                return _bound(dice, best)

            return _bound(F.array_union(done["seen"], F.array(hit["pair"])), judge)

        near = F.filter(F.slice(hits, i + 1, longest), lambda h: h["at"] < first["at"] + longest)
        finish = lambda d: F.struct(d["dice"].alias("dice"), first["at"].alias("start"), d["end"].alias("end"), template["name"].alias("name"))
        return F.when(F.get(hits, i + template["fewest"] - 1)["at"] < first["at"] + longest, F.aggregate(near, begin, add, finish))

    hits = F.filter(common, lambda p: F.array_contains(template["own"], p["pair"]))
    found = _bound(hits, lambda hits: F.filter(F.transform(hits, lambda first, i: best_from(hits, first, i)), lambda m: m["dice"] >= template["least"]))
    return F.when(holds(common["pair"]), found).otherwise(F.array().cast(_MATCH))


def _rules(templates: tuple[Template, ...], least: float) -> Column:
    """The templates' bigrams, with the fewest that a match shares and the most that it has."""
    rules = []
    for t in templates:
        own = sorted({*_pairs(t.text)})
        fewest, longest = math.ceil(len(own) * least / (2 - least) - 1e-9), math.floor(len(own) * (2 - least) / least + 1e-9)
        keys = [k for key in t.keys for k in _pairs(key)]
        rules.append({"name": t.name, "own": own, "keys": keys, "fewest": fewest, "longest": longest, "least": least})
    return F.from_json(F.lit(json.dumps(rules)), "array<struct<name:string,own:array<string>,keys:array<string>,fewest:int,longest:int,least:double>>")


def licences(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: tuple[Template, ...] = TEMPLATES, least: float = LEAST_DICE
) -> DataFrame:
    """Per document: doc_id, licences (sorted names, comma-joined), n_licences and best_dice, null without a match.

    Null and empty texts name no licence. Repeated rows stay repeated. Other columns are not read.
    """
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"[^\p{L}\p{N}]++", " "))
    rows = docs.select(F.col(id_col).alias("doc_id"), plain.alias("plain"))
    first_keys = sorted({_pairs(t.keys[0])[0] for t in templates})
    named = F.concat(F.lit(" "), "plain", F.lit(" ")).rlike(rf" (?:{'|'.join(first_keys)}) ")
    every = sorted({pair for t in templates for pair in _pairs(t.text)})
    paired = lambda words: F.transform(
        F.slice(words, 2, F.size(words)), lambda w, i: F.struct(i.alias("at"), F.concat_ws(" ", F.get(words, i), w).alias("pair"))
    )
    common = _bound(F.split("plain", " ", -1), lambda words: F.filter(paired(words), lambda p: p["pair"].isin(every)))
    found = _bound(common, lambda common: F.flatten(F.transform(_rules(templates, least), lambda t: _matches(common, t))))
    rows = rows.select("doc_id", F.when(named, found).otherwise(F.array().cast(_MATCH)).alias("found"))
    size = lambda m: m["end"] - m["start"]
    beats = lambda o, m: (o["start"] < m["end"]) & (m["start"] < o["end"]) & ((o["dice"] > m["dice"]) | ((o["dice"] == m["dice"]) & (size(o) > size(m))))
    rows = rows.select("doc_id", F.filter("found", lambda m: ~F.exists("found", lambda o: beats(o, m))).alias("found"))
    names = F.array_sort(F.array_distinct(F.transform("found", lambda m: m["name"])))
    return rows.select(
        "doc_id", F.array_join(names, ",").alias("licences"), F.size(names).cast("long").alias("n_licences"), F.array_max(F.transform("found", lambda m: m["dice"])).alias("best_dice")
    )
