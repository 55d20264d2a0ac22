"""Importance resampling, repeated passages and conversation repair against plain versions."""

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordercraft.llm.conversation_repair import cheapest_repair, repair_conversations, turn_faults
from ordercraft.llm.repeated_passages import remove_repeated
from ordercraft.llm.resampling import resample

DOCUMENT = "doc_id long, text string, rank string, weight string, own string, marks string"


def documents(spark, rows):
    """Documents with extra columns named like what the operators add."""
    return spark.createDataFrame([(i, t, *"abcd") for i, t in rows], DOCUMENT)


def _runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, words + [" ".join(p) for p in zip(words, words[1:])]


def _resampled(docs, target, size=10_000):
    """Every number worked out as it is defined, in one process."""
    bucket = lambda run: zlib.crc32(run.encode()) % size
    own, aim = (Counter(bucket(r) for t in texts for r in _runs(t)[1]) for texts in ([t for _, t in docs], target))
    gain = lambda b: math.floor(1000 * math.log((aim[b] + 1) * (own.total() + size) / ((own[b] + 1) * (aim.total() + size))))
    rows = []
    for doc_id, text in docs:
        words, runs = _runs(text)
        weight = sum(gain(bucket(r)) for r in runs) // len(runs) if runs else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(runs), weight, score, None, len(words) >= 20])
    able = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(able[: 25 * len(able) // 100], 1):
        row[4] = place
    return sorted((tuple(r[:5]) for r in rows), key=str)


def test_resampling_equals_its_definition(spark):
    chance = random.Random(3)
    words = ["Éa", "b2", "the", "THE", "x y", "né", "ß", "word", "7"]
    text = lambda n: "".join(chance.choice(words) + chance.choice([" ", ", ", "\n", "--", " _ "]) for _ in range(n))
    docs = [(i, text(chance.choice((3, 19, 20, 60)))) for i in range(150)] + [(200, None), (201, ""), (202, "!?"), (None, "one two"), (203, "a " * 50_000)]
    target = [text(30) for _ in range(5)] + [None]
    got = resample(documents(spark, docs), spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == _resampled(docs, target)


def test_resampling_of_nothing_and_of_repeated_rows(spark):
    docs = documents(spark, [(1, "the same words " * 10)] * 8 + [(1, "other words " * 15)] * 4)
    got = resample(docs, docs.select("text").limit(0)).toPandas()
    assert len(got) == 12 and sorted(got["rank"].dropna()) == [1, 2, 3]
    assert resample(docs.limit(0), docs.select("text")).count() == 0


def _without_repeats(docs, window):
    """Counts all windows by their words."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in docs]
    starts = lambda own: range(len(own) - window + 1)
    seen = Counter(tuple(own[i:i + window]) for own in words for i in starts(own))
    rows = []
    for (doc_id, _), own in zip(docs, words):
        gone = {i + k for i in starts(own) if seen[tuple(own[i:i + window])] > 1 for k in range(window)}
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        rows.append((doc_id, len(own), len(gone), kept))
    return sorted(rows, key=str)


@pytest.mark.parametrize("window, most_stretches", [(35, 4096), (35, 2), (8, 4096), (64, 4096), (11, 0)])
def test_repeated_passages_equal_a_full_count(spark, window, most_stretches):
    chance = random.Random(window)
    text = lambda n, words=200: [chance.choice("aébcd") + str(chance.randrange(words)) for _ in range(n)]
    passages = [text(n) for n in (window - 1, window, window + 1, 3 * window)]
    docs = []
    for i in range(60):
        own = text(chance.randrange(0, 90)) + chance.choice(passages) + text(chance.randrange(0, 30)) + chance.choice(passages)
        docs.append((i, chance.choice((" ", "\n", " \t ")).join(own)))
    near = text(300)
    for i in range(100, 130):
        near[chance.randrange(300)] = "changed"
        docs.append((i, " ".join(near)))
    docs += [(200, None), (201, ""), (202, "one"), (203, "so " * 400), (204, "so " * window), (205, "A" * 100_000), (None, " ".join(passages[3])), (7, docs[7][1]), (7, docs[7][1])]
    docs += [(206, " ".join(text(5000, 2))), (207, " ".join(f"p{i % 9}" for i in range(200)))]
    got = remove_repeated(documents(spark, docs), window, most_stretches).collect()
    assert sorted((tuple(r) for r in got), key=str) == _without_repeats(docs, window)


def test_no_passages_without_documents(spark):
    assert remove_repeated(documents(spark, [])).count() == 0
    assert remove_repeated(documents(spark, [(1, "a b")])).first()["kept"] == "a b"


def _best_by_trial(roles, faults):
    """Tries every string of edits up to a length that the cheapest repair cannot exceed."""
    best = None
    for length in range(2 * len(roles) + 3):
        for audit in itertools.product("DIKR", repeat=length):
            if sum(e != "I" for e in audit) != len(roles):
                continue
            for inserted in itertools.product("ua", repeat=sum(e in "IR" for e in audit)):
                made, turn, free, cost = "", 0, iter(inserted), 0
                for e in audit:
                    if e == "I":
                        made, cost = made + next(free), cost + 2
                        continue
                    role, fault, turn = roles[turn], faults[turn], turn + 1
                    if e == "D":
                        cost += 3
                        continue
                    if fault in ("blank", "duplicate"):
                        break
                    made, cost = made + (role if e == "K" else next(free)), cost + 2 * (e == "R") + (fault == "truncated")
                else:
                    if re.fullmatch("(s?(ua)+)?", made):
                        best = min(best or (99, ""), (cost, "".join(audit)))
    return best


def test_cheapest_repair_equals_trying_everything():
    chance = random.Random(1)
    for _ in range(60):
        roles = "".join(chance.choices("suax", k=chance.randrange(4)))
        faults = chance.choices(["", "", "", "blank", "duplicate", "truncated"], k=len(roles))
        assert cheapest_repair(roles, faults) == _best_by_trial(roles, faults), (roles, faults)


# The chat turns below are made up for the test.
def test_conversations_are_repaired(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 3, "assistant", "Hello"), (1, 4, "user", "Bye."),
        (2, None, "user", "Hi!"), (2, 5, "user", "Hi!"), (2, 6, None, None), (2, 7, "assistant", " \n"),
        (None, 1, "assistant", "Well."),
    ] + [(3, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(2000)]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, turns string")
    got = {r["conv_id"]: r for r in repair_conversations(turns).collect()}
    one, two, none, long = (got[k] for k in (1, 2, None, 3))
    assert (one["cost"], one["audit"]) == (3, "KKKKI")
    assert [tuple(t) for t in one["repaired"]][-1] == ("assistant", "")
    assert two[1:8] == (0, 2, 1, 0, 3, 11, "KDDDI") and [t["text"] for t in two["repaired"]] == ["Hi!", ""]
    assert (none["cost"], none["audit"]) == (2, "IK")
    assert (long["cost"], long["audit"]) == (0, "K" * 2000)
    assert repair_conversations(turns.limit(0)).count() == 0


def test_first_fault_counts():
    turns = [("user", "A."), ("user", "A."), ("user", ""), ("user", ""), ("user", "b "), ("user", "b! \n")]
    assert turn_faults(turns) == ["", "duplicate", "blank", "blank", "truncated", ""]
