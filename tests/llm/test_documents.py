"""Operators on documents against direct readings of their rules. All texts are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from roadpulse.llm.fingerprints import edited_fingerprints, fingerprints, likeness
from roadpulse.llm.jaccard_join import one_of_each, similar_documents
from roadpulse.llm.licences import licences
from roadpulse.llm.mixing import balanced_choice, mix_report, mixed, source_targets
from roadpulse.llm.personal_data import personal_data_report, sanitised
from roadpulse.llm.queries import ranks_path
from roadpulse.llm.secrets import secrets, secrets_report
from roadpulse.llm.tokens import SPLIT_PATTERN, ByteBPE, load_ranks, token_digests, tokenize

COLUMNS = "doc_id long, text string, lang string, source string, size string"


def _texts() -> list[str | None]:
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choice(words) for _ in range(120)]
    out: list[str | None] = [None, "", " \n\t", "one two", "one two", "One  TWO", " ".join(words * 30)]
    for edits in (0, 0, 1, 1, 2, 3, 4, 6, 9):
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
        out.append(" ".join(copy))
    shared = " ".join(words[:60])
    return out + [shared + " " + " ".join(rng.choice(words) for _ in range(60)) for _ in range(80)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 4}" if i % 7 else None, "other") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows + [rows[8], (None, rows[9][1], None, None, None)], COLUMNS).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def _shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_copies_equal_brute_force(docs):
    rows = [(r.doc_id, _shingles(r.text)) for r in docs.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = defaultdict(list)
    for g, (i, _) in zip(group, rows, strict=True):
        ids[g] += [] if i is None else [i]
    expected = Counter((i, len(s), min(ids[g], default=None)) for g, (i, s) in zip(group, rows, strict=True))
    found = similar_documents(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, found)) == expected
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.where(F.col("text").rlike(r"[^ \n\t]")).count() == len({g for g, (_, s) in zip(group, rows, strict=True) if s})


def test_fingerprints(docs):
    ordered = sorted(((r.doc_id, r.text or "") for r in docs.where("doc_id is not null").dropDuplicates(["doc_id"]).collect()), reverse=True)
    found = {r.doc_id: r for r in edited_fingerprints(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()}
    assert len(found) == len(ordered)
    for k, (i, text) in enumerate(ordered):
        after = ordered[(k + 1) % len(ordered)][1]
        cut = len(text) // 3
        edited = text[: len(text) - cut] + after[:cut]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        for near, other in ((found[i].near_edited, edited), (found[i].near_next, after)):
            a, b = _shingles(text), _shingles(other)
            assert abs(near - (len(a & b) / len(a | b) if a | b else 1.0)) < 0.2
    import pyarrow as pa

    same = fingerprints(pa.array(["a b c d e f", "A b c  d e f", None, ""]))
    assert same[0] == same[1] and same[2] == same[3] == "" and likeness(same[0], same[2]) == 0


def test_tokens_round_trip(docs):
    with open(ranks_path()) as file:
        ranks = load_ranks(file.readlines())
    codec = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = Counter(
        (r.doc_id, len(ids := codec.encode_ordinary(r.text or "")), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((r.text or "").encode()).hexdigest())
        for r in docs.collect()
    )
    assert Counter(map(tuple, token_digests(docs, ranks_path()).collect())) == expected
    assert all(r.token_ids == codec.encode_ordinary(r.text or "") for r in tokenize(docs, ranks_path()).collect())


@pytest.mark.parametrize("name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def test_texts_in_chunks_get_the_tokens_of_the_whole(name):
    with open(os.path.join(os.path.dirname(ranks_path()), name)) as file:
        ranks = load_ranks(file.readlines())
    codec = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng, small = random.Random(4), ByteBPE(ranks, chunk=40, overlap=4)
    parts = ["a", "bc", "  ", " ", "\n", "\t ", "'s", "'ll", "1", "22", "!?", "é", "漢", "x" * 30, " " * 20, "😀"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 60)))
        assert small.encode(text) == codec.encode_ordinary(text)


def _luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _digits(match) -> str:
    return re.sub("[^0-9]", "", match[0])


PERSONAL = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(_digits(m)) <= 19 and _luhn(_digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(_digits(m)) <= 15),
]
SECRETS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
    ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 16),
]


@pytest.mark.parametrize(("kinds", "report"), [(PERSONAL, personal_data_report), (SECRETS, secrets_report)])
def test_pattern_spans_equal_brute_force(spark, kinds, report):
    # Invented numbers, addresses and credentials, cut and joined at random.
    parts = ["1", "4111 1111 1111 1111", "4111-1111-1111-11112", " ", "-", ".", "@", "a@b.co", "_x@c.de", "+1", "+49 (301) 555-0101"]
    parts += ["1.2.3.4", "256.1.1.1", "é", "😀", "\n", "token=", "secret: token: ", "PassWord = '", "abcdefghijkl", "AKIA", "ABCDEFGHIJKLMN", "0123456789abcdef", "="]
    rng = random.Random(5)
    texts = [None, "", "9" * 200_000, "a" * 200_000] + ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(1500)]
    found = report(spark.createDataFrame([(i, t, "en", "s", "") for i, t in enumerate(texts)], COLUMNS).repartition(4)).collect()
    assert len(found) == len(texts)
    for row in found:
        spans = sorted((m.start(), k, kind, m.end()) for k, (kind, p, ok) in enumerate(kinds) for m in re.finditer(p, texts[row.doc_id] or "" if len(texts[row.doc_id] or "") < 1e5 else "") if ok(m))
        if len(texts[row.doc_id] or "") < 1e5:
            assert row.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, k, b in spans).encode()).hexdigest()
            assert [row[f"n_{k}"] for k, *_ in kinds] == [sum(s[2] == k for s in spans) for k, *_ in kinds]


def test_telling_words_are_masked(spark):
    # "Zanzibar" stands beside one invented address in several texts and nowhere else.
    rows = [(i, f"note {i} from our Zanzibar desk, write to kim@x.example now about thing{i}", "en", "s", "") for i in range(4)]
    rows += [(i, f"other text number {i} without any desk, from nobody, write what you like", "en", "s", "") for i in range(4, 60)] + [(60, None, "en", "s", "")]
    out = {r.doc_id: r.text for r in sanitised(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert "kim@" not in out[0] and "[email]" in out[0] and "Zanzibar" not in out[0] and "write" in out[0]
    assert out[5] == rows[5][1] and out[60] is None


def test_telling_words_in_copies_are_masked(spark):
    # An invented address and name that occur in exact copies of one text, and others in copies and one more text.
    texts = ["ask our Zanzibar desk or kim@x.example today"] * 5 + ["ask our Samarkand desk or lee@y.example today"] * 5
    texts += ["ask the Samarkand people or lee@y.example soon"] + [f"ask our other desk or people today or soon {i}" for i in range(60)]
    out = sanitised(spark.createDataFrame([(i, t, "en", "s", "") for i, t in enumerate(texts)], COLUMNS)).collect()
    assert len(out) == len(texts) and not any("Zanzibar" in r.text or "Samarkand" in r.text for r in out)
    assert all("desk" in r.text for r in out if r.doc_id < 10)


def test_telling_words_are_masked_throughout_the_text(spark):
    # An invented address whose owner's names stand first, far away, in brackets, at a line's end and in the line above.
    far = " ".join(["plain words that say nothing at all"] * 20)
    texts = [f"Quentin wrote part {i}. {far} (Bo) and QUENTIN\n{far}\nQuentin\nquentin@x.example" for i in range(4)]
    texts += [f"part {i} wrote and {far}, see there for nothing" for i in range(60)]
    out = {r.doc_id: r.text for r in sanitised(spark.createDataFrame([(i, t, "en", "s", "") for i, t in enumerate(texts)], COLUMNS)).collect()}
    for i in range(4):
        assert "quentin" not in out[i].lower() and "Bo" not in out[i] and out[i].count(far) == 2 and "[email]" in out[i]
    assert all(out[i] == texts[i] for i in range(4, 64))


def test_secrets_by_owner(spark):
    # Invented strings: one that five owners copied, one that a single owner has.
    copied, own = "Ab1" * 10, "Zx9" * 10
    rows = [(i, f"use {copied} here", "en", f"s{i}", "") for i in range(5)] + [(5, f"use {own} here", "en", "s0", "")]
    found = {r.doc_id: r for r in secrets(spark.createDataFrame(rows, COLUMNS), "source", "lang").collect()}
    assert [s.kind for s in found[5].spans] == ["live"] and found[5].n_live == 1
    assert found[0].spans == [] and found[0].n_copied == 1


def test_secrets_in_many_repositories_of_one_owner_are_copied(spark):
    # Invented strings of one owner: one in six repositories, one twelve times in two.
    spread, kept = "Ab1" * 10, "Zx9" * 10
    rows = [(i, f"use {spread} here", f"r{i}", "s", "") for i in range(6)] + [(i, f"use {kept} here", f"r{i % 2}", "s", "") for i in range(6, 18)]
    found = secrets(spark.createDataFrame(rows, COLUMNS), "source", "lang").collect()
    assert len(found) == 18 and all((r.n_copied, r.n_live) == ((1, 0) if r.doc_id < 6 else (0, 1)) for r in found)


def test_mix(spark, docs):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), ("d", 0), (None, 900)], "source string, source_size long")
    targets = {r.source: r.target for r in source_targets(sizes).collect()}
    # Weights a 5, b 2, c 1, d 5, null 2; a stops at 300, d at 0; the rest share 2700 by 2, 1, 2.
    assert targets == pytest.approx({"a": 300, "b": 1080, "c": 540, "d": 0, None: 1080})
    found = mix_report(docs).collect()
    assert len(found) == docs.count() and sorted(found, key=str) == sorted(mix_report(docs.repartition(7)).collect(), key=str)
    assert all(r.taken <= 3 * r.size for r in found)
    assert mixed(docs).columns == docs.columns
    units = spark.range(5000).select(F.col("id").alias("unit"), (F.col("id") % 2).alias("stratum"), (F.col("id") % 97 + 1).alias("size"), F.lit(0.3).alias("chance"))
    chosen = units.join(balanced_choice(units, block=100), "unit").groupBy("stratum").agg(F.sum(F.col("chosen").cast("int")), F.sum(F.col("size") * F.col("chosen").cast("int")), F.sum(F.col("size") * 0.3))
    for _, n, size, goal in chosen.collect():
        assert abs(n - 750) <= 1 and abs(size - goal) <= 100


def test_licences(spark):
    rows = [(0, "Text.\nLicensed under the Apache License, version 2.0\nMore.", "", "", ""), (1, None, "", "", ""), (2, "A version of a license to kill.", "", "", "")]
    found = {r.doc_id: (r.licences, r.n_licences) for r in licences(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert found == {0: ("Apache-2.0", 1), 1: ("", 0), 2: ("", 0)}


def test_licences_within_longer_lines_and_by_version(spark):
    terms = "This is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    texts = {
        "Copyright 2020 Example Authors. Licensed under the Apache License, Version 2.0. See LICENSE.": "Apache-2.0",
        "# Licensed under the Apache\n# License, Version 2.0 by us": "Apache-2.0",
        terms.format("General", 2): "GPL-2.0",
        terms.format("General", 3): "GPL-3.0",
        terms.format("Lesser General", "2.1"): "LGPL-2.1",
        terms.format("Affero General", 3): "AGPL-3.0",
        "Subject to the terms of the Mozilla Public License, v. 2.0, or released under the MIT license, as you like": "MIT,MPL-2.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "SPDX-License-Identifier: GPL-2.0-or-later\nint main": "GPL-2.0",
        "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "Licensed under the Apache License 2.0": "Apache-2.0",
        "The MIT License (MIT)\n\nCopyright 2020 Example Authors": "MIT",
        "Licensed under the GNU GPL v2 or later": "GPL-2.0",
        "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/": "Apache-2.0",
        "The general public may see the MIT museum under the bridge.": "",
    }
    found = licences(spark.createDataFrame([(i, t, "", "", "") for i, t in enumerate(texts)], COLUMNS)).collect()
    assert {r.doc_id: r.licences for r in found} == dict(enumerate(texts.values()))


def test_empty_tables(empty):
    assert os.path.exists(ranks_path())
    for run in (similar_documents, one_of_each, edited_fingerprints, personal_data_report, sanitised, secrets_report, mix_report, mixed, licences):
        assert run(empty).count() == 0
    assert token_digests(empty, ranks_path()).count() == 0


def test_sources_come_near_their_targets(spark):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    taken = mix_report(documents).join(documents.select("doc_id", "source"), "doc_id").groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"))
    assert all(abs(r.taken - r.target) <= 0.03 * r.target for r in taken.collect())


def test_texts_with_very_many_matches(spark):
    # Invented addresses and tokens; the places of all of them are known.
    many = 20_000
    mails, tokens = [f"a{i}@ex{i % 7}.org" for i in range(many)], [f"token=abcdefghijkl{i}" for i in range(many)]
    rows = [(1, " ".join(mails), "en", "s", None), (2, " ".join(tokens), "en", "s", None)]
    table = spark.createDataFrame(rows, COLUMNS)

    def digest(kind, words):
        spans, at = [], 0
        for word in words:
            spans.append(f"{kind}:{at}:{at + len(word)}")
            at += len(word) + 1
        return hashlib.sha256(",".join(spans).encode()).hexdigest()

    found = personal_data_report(table.where("doc_id = 1")).head()
    assert (found.n_email, found.base_sha256) == (many, digest("email", mails))
    found = secrets_report(table.where("doc_id = 2")).head()
    assert (found.n_assign, found.base_sha256) == (many, digest("assign", tokens))
    assert sanitised(table.where("doc_id = 1")).head().text == " ".join(["[email]"] * many)
