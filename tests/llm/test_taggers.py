"""Secret and personal-data scans: known forms against the plain patterns, learned ones on held-out insertions.

All secrets, addresses and numbers here are made up for the tests.
"""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from cargoledger.llm import crf, personal_data, secret_scan

KEY, TOKEN = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
TEXTS = [None, "", f'é token = "{TOKEN}" and {KEY}.', "password=short", "PassWord: 'abcdefghijklmnop'", "a" * 30000, "9" * 30000, "deadbeef" * 2 + " AKIA12",
         "mail bob.1@mail.example.com, a@b@c.de x@y", "10.0.0.255 1.2.3.4.5.6.7.8 300.1.1.1 1.2.3",
         "1.2.3." + "0" * 5000 + " 1.2.3." + "0" * 5000 + "7", "4111 1111 1111 1111 and 4111111111111112", "+1 (555) 010-9999 +12 3", "@" * 5000]


def plain_secrets(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.A) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def plain_data(text):
    text = text if len(text) < 20000 else ""  # the plain patterns take squared time there
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x.lstrip("0") or 0) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        total = sum(int(d) if i % 2 == 0 else (2 * int(d) - 9 if int(d) > 4 else 2 * int(d)) for i, d in enumerate(digits[::-1]))
        if 13 <= len(digits) <= 19 and total % 10 == 0:
            found.append((2, *m.span()))
    return found + [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def scrambled(rng):
    return "".join(rng.choices(["a", "f", "Z", "9", "1", "0", "255", ".", "@", "+", " ", "-", "(", ")", "AKIA", KEY, TOKEN, "token", "=", ":", '"', "é", "4111 1111 1111 1111"], k=40))


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(1)
    return [" ".join("".join(rng.choices(["an", "the", "or", "ti", "es"], k=rng.randint(1, 4))) for _ in range(90)) for _ in range(120)]


def test_known_forms_equal_the_plain_patterns():
    rng = random.Random(2)
    for text in [t or "" for t in TEXTS] + [scrambled(rng) for _ in range(1500)]:
        assert secret_scan.known_secrets(text) == plain_secrets(text)
        if len(text) < 20000:
            assert sorted(personal_data.known_data(text)) == sorted(plain_data(text))


def test_fields_find_unseen_forms_and_leave_prose_alone(prose):
    model = secret_scan.train(prose[:60])
    data_model = personal_data.train(prose[:60])
    rng, right = random.Random(3), {"secrets": [], "data": []}
    for text in prose[60:] * 3:
        assert secret_scan.more_secrets(text, [], model) == [] == personal_data.more_data(text, [], *data_model)
        for name, made_up in (("secrets", secret_scan.made_up), ("data", personal_data.made_up)):
            lead, value, kind = made_up(rng)
            whole = f"{text[:200]} {lead}{value} {text[200:]}"
            if name == "secrets":
                known = secret_scan.known_secrets(whole)
                found = known + secret_scan.more_secrets(whole, known, model)
            else:
                known = personal_data.known_data(whole)
                found = known + personal_data.more_data(whole, known, *data_model)
            right[name].append(bool(found) == bool(kind))
    assert min(sum(x) / len(x) for x in right.values()) > 0.85


def test_keys_of_letters_alone_are_found(prose):
    model, rng = secret_scan.train(prose[:60]), random.Random(6)
    found = 0
    for text in prose[60:]:
        key = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", k=24))
        lead = text[:300] + rng.choice([" Bearer ", ' client_secret = "', " with key "])
        found += (len(lead), 3, len(lead) + 24) in secret_scan.more_secrets(lead + key + " " + text[300:], [], model)
    assert found >= 54  # of 60


def test_one_telling_mention_gives_all_bare_ones_away(prose):
    model = personal_data.train(prose[:60])
    number, told = "00 44 555 0109", 0
    for text in prose[60:]:
        words = text.split()
        bare = [" ".join(words[7 * i : 7 * i + 7]) + f" {number} " for i in range(10)]
        whole = " ".join(words[70:]) + f" phone {number} " + "".join(bare)
        want = {m.span() for m in re.finditer(number, whole)}
        told += {(a, b) for k, a, b in personal_data.more_data(whole, [], *model) if k == 3} >= want
    assert told >= 50  # of 60


def test_settled_messages_equal_exact_chances():
    import itertools

    import numpy as np
    rng = np.random.default_rng(8)
    model, bounds = crf.Chain(np.zeros((1, 3)), rng.normal(size=(3, 3))), np.array([0, 2, 4, 6])
    scores, pairs, pull = rng.normal(size=(6, 3)), np.array([[1, 2], [3, 5]]), rng.uniform(0, 2, (2, 3))
    exact = np.zeros((6, 3))
    for path in itertools.product(range(3), repeat=6):
        worth = scores[range(6), path].sum() + sum(model.moves[path[i], path[i + 1]] for i in (0, 2, 4))
        worth += sum(w[path[a]] for (a, b), w in zip(pairs, pull, strict=True) if path[a] == path[b])
        exact[range(6), path] += np.exp(worth)
    exact /= exact.sum(1, keepdims=True)
    assert np.allclose(np.exp(personal_data.settle(model, scores, bounds, pairs, pull)), exact, atol=0.002)
    loop = np.array([[0, 2], [2, 4], [4, 0], [1, 3], [3, 5]])
    chances = np.exp(personal_data.settle(model, scores, bounds, loop, np.full((5, 3), 6.0)))
    assert np.allclose(chances.sum(1), 1)


def test_queries_on_odd_rows(spark, prose):
    docs = spark.createDataFrame([(t, i, "x") for i, t in enumerate(TEXTS)] + [(None, None, None)], "text string, doc_id long, spans string")
    rows = docs.select("doc_id", "text", secret_scan.secrets(F.col("text"), secret_scan.train(prose[:20])).alias("s"),
                       personal_data.personal_data(F.col("text"), *personal_data.train(prose[:20])).alias("p")).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        want = ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in plain_secrets(r.text or ""))
        assert r.s.base_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert set(filter(None, want.split(","))) <= set(r.s.spans.split(","))
        assert r.s.masked is None or (KEY not in r.s.masked and TOKEN not in r.s.masked)
        assert r.p.n_email == sum(x.startswith("email") for x in r.p.spans.split(",")) or r.p.n_email == 0


def test_best_tags_equal_every_path_tried():
    import itertools

    import numpy as np
    rng = np.random.default_rng(4)
    model = crf.Chain(np.zeros((1, 3)), rng.normal(size=(3, 3)))
    for n in (1, 2, 5):
        scores = rng.normal(size=(n, 3))
        worth = lambda p, s=scores: s[range(len(p)), p].sum() + sum(model.moves[a, b] for a, b in itertools.pairwise(p))
        paths = [list(p) for p in itertools.product(range(3), repeat=n)]
        assert list(model.best(scores)) == max(paths, key=worth)
        ahead, behind = model.messages(scores)
        assert np.allclose(crf.log_sum(ahead + behind + scores, 1), np.log(sum(np.exp(worth(p)) for p in paths)))
