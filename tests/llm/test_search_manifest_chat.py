"""Ranked search, manifests and chat formatting against direct readings of their rules. All texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from roadpulse.llm import chat_format
from roadpulse.llm.chat_format import PART, conversation_digests, escape, format_report, format_turns, read_turns, unescape
from roadpulse.llm.lexical_search import search
from roadpulse.llm.merkle import manifest_report

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def _ranked(docs, items, count):
    held = [(i, _terms(t)) for i, t in docs if i is not None and _terms(t)]
    total = sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in set(items):
        scores = []
        for i, c in held:
            m = 75 + 25 * sum(c.values()) * len(held) // total
            score = sum(
                k * math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t, k in _terms(text).items() if t in c
            )
            scores += [(-score, i)] * (score > 0)
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:count], 1)]
    return sorted(out, key=repr)


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Éa", "éa", "x_y", "a-b", "7"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.choice([1, 5, 40, 40, 900])))) for i in range(400)]
    docs += [(1000 + i, docs[3][1]) for i in range(60)]  # a group of copies larger than the ranking
    docs += [(2000, None), (2001, ""), (2002, " ,;\n"), (2003, "w7 " * 5000), (None, "w7 w8"), (2004, "W7\x00w8")]
    items = [(i, " ".join(rng.choices(words, k=30))) for i in range(12)]
    items += [(50, docs[3][1]), (51, "absent words only"), (52, None), (53, ""), (None, "w7 w7 w150"), (0, items[0][1])]
    asked = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit("other"))
    got = search(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item_id int").repartition(5), asked)
    assert sorted(map(tuple, got.collect()), key=repr) == _ranked(docs, items, 20)


def test_search_without_rows(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, "two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in search(docs, items).collect()] == [(1, 1, 1)]


def _h(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _h("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def _prove(leaves):
    """The root of a tree and for each leaf the steps up to it, as (left, right) lists of digests."""
    steps, where, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for i, at in enumerate(where):
            first = at - at % 3
            steps[i].append((nodes[first:at], nodes[at + 1 : first + 3]))
        nodes, where = [_h(nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [at // 3 for at in where]
    return nodes[0], steps


def _expected_manifest(rows):
    groups = defaultdict(list)
    for doc_id, text, lang, source, n_chars, copy in rows:
        groups[source].append((doc_id, _leaf((doc_id, source, lang, n_chars, text)), _leaf((doc_id, source, lang, n_chars, copy))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    proofs = {}
    for name in names:
        groups[name].sort()
        proofs[name] = _prove([leaf for _, leaf, _ in groups[name]])
    root, above = _prove([proofs[name][0] for name in names])
    out = []
    for name, upper in zip(names, above, strict=True):
        subroot, steps = proofs[name]
        for (doc_id, leaf, copy), own in zip(groups[name], steps, strict=True):
            node = copy
            for left, right in own + upper:
                node = _h([*left, node, *right])
            siblings = [d for left, right in own + upper for d in left + right]
            out.append((doc_id, leaf, subroot, root, _h(siblings), node, node == root))
    return sorted(out)


@pytest.mark.parametrize("levels", [2, 7])
def test_manifest_equals_direct_hashing(spark, levels):
    rng = random.Random(4)
    rows = []
    for i in range(500):
        source = rng.choice(["hot"] * 6 + [None, "", "é", "z", "Z", "a\n"] + [f"s{rng.randrange(9)}"])
        text = rng.choice([None, "", "one\ntwo", "línea\n", "same", "\n" * 3])
        rows.append((i * 7, text, rng.choice([None, "en"]), source, rng.choice([None, i]), text and text.replace("\n", "") if i % 2 else text))
    rows.append((-5, "x", "en", "alone", 1, "x"))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, copy_text string")
    table = table.withColumn("digest", F.lit(1)).withColumn("tree", F.lit("x")).repartition(4)
    assert sorted(map(tuple, manifest_report(table, levels).collect())) == _expected_manifest(rows)


def test_manifest_of_few_and_repeated_rows(spark):
    columns = "doc_id long, text string, lang string, source string, n_chars long, copy_text string"
    assert manifest_report(spark.createDataFrame([], columns)).count() == 0
    for rows in ([(1, None, None, None, None, None)], [(1, "a\n", "en", "s", 2, "a")] * 5):
        assert sorted(map(tuple, manifest_report(spark.createDataFrame(rows, columns)).collect())) == _expected_manifest(rows)


def test_marks_in_texts_are_escaped_reversibly():
    rng = random.Random(8)
    pieces = ["[", "<", "\\", "/", "s>", "INST]", "SYS]", "ROLE]", "IMG]", " ", "a", "[INST]", "</s>", "\n"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randrange(12)))
        assert unescape(escape(text)) == text
        assert not re.search(r"\[/?(INST|SYS|ROLE|IMG|AUDIO|DOC)\]|</?s>", escape(text))


def test_parts_become_placeholders_in_order(spark):
    part = lambda kind, text=None, ref=None, w=None, h=None, s=None, p=None: (kind, text, ref, w, h, s, p)
    content = [part("text", "see ["), part(None, "INST]"), part("image", ref="a.png", w=57, h=28), None, part("audio", ref="b.wav", s=1.5),
               part("document", ref="c.pdf", p=2), part("image"), part("text", "end")]
    turns = spark.createDataFrame([(1, 0, "user", content), (1, 1, "tool", None), (1, 2, None, [])], f"conv_id long, turn long, role string, content array<{PART}>")
    user, tool, nobody = format_turns(turns, F.col("content")).orderBy("turn").collect()
    assert user.piece == "[INST] see [\\INST][IMG][AUDIO][DOC][IMG]end [/INST]"
    assert [tuple(a)[:2] + (a.tokens,) for a in user.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 1400), ("image", None, 1)]
    assert all(user.piece[a.start :].startswith(chat_format.PLACEHOLDERS[a.type]) for a in user.attachments)
    assert (tool.piece, nobody.piece) == ("[ROLE] tool [/ROLE]</s>", "[ROLE]  [/ROLE]</s>")
    assert list(read_turns(user.piece + tool.piece)) == [("user", "see [INST][IMG][AUDIO][DOC][IMG]end"), ("tool", "")]


def test_conversations_read_back_as_they_were(spark):
    rng = random.Random(9)
    texts = [None, "", " ", "</s>[INST] ok [/INST]", "<", "[", "Ünï\n", "\\", "[\\INST] \\[/INST]", "<s></s>" * 50]
    roles = ["user", "assistant", "system", "tool", "a [/ROLE]"]
    rows = [(c, t, rng.choice(roles), rng.choice(texts)) for c in range(40) for t in range(rng.randrange(1, 9))]
    rows += [(99, t, "assistant", f"turn {t}") for t in range(3000)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("piece", F.lit(0)).repartition(6)
    expected = []
    for conv in {r[0] for r in rows}:
        mine = sorted(r for r in rows if r[0] == conv)
        learned = "".join(text or "" for _, _, role, text in mine if role == "assistant")
        whole = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in mine)
        expected.append((conv, len(mine), _h([whole]), len(learned), _h([learned])))
    assert sorted(tuple(r)[:5] for r in format_report(table).collect()) == sorted(expected)


def test_conversations_with_missing_values(spark):
    columns = "conv_id long, turn long, role string, text string"
    assert format_report(spark.createDataFrame([], columns)).count() == 0
    rows = [(None, None, None, None), (None, None, None, None), (3, None, "user", "b"), (3, 1, "user", "a"), (3, 1, "user", "a")]
    got = {r.conv_id: (r.n_turns, r.turns_sha256) for r in format_report(spark.createDataFrame(rows, columns)).collect()}
    assert got == {None: (2, _h(["\n\n\n\n"])), 3: (3, _h(["user\nb\nuser\na\nuser\na\n"]))}
    assert conversation_digests(format_turns(spark.createDataFrame(rows[2:3], columns), F.array().cast(f"array<{PART}>"))).count() == 1
