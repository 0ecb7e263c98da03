"""Find e-mail addresses, network addresses, card numbers and phone numbers in texts.

Four patterns find the usual forms.  A skip-chain conditional random field adds others:
it tags the tokens near digits and @ signs, and besides neighbouring tokens it links
equal or similar ones anywhere in the document.  Linked tokens share a potential that
favours equal labels, so a number that one mention gives away is also found where it
stands bare.  Messages pass along the chains exactly and over the links loopily, in
turns, until they no longer change.

The field learns from a bounded sample of texts with made-up personal data, and harmless
figures that look alike, put in; so it needs no labelled data and stores none.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoledger.llm import crf
from cargoledger.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits that is no address is taken whole, so that its tail isn't tried again.
ADDRESS = re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
#: Where the field looks: digits in a row, perhaps with signs between them, and @ signs.
FIGURES = re.compile(r"[0-9](?:[0-9 ().:/-]{0,30}[0-9])?|@")
SAMPLE = 150

Found = tuple[int, int, int]  # place in KINDS, start, end


def luhn(digits: str) -> bool:
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def emails(text: str) -> Iterator[Found]:
    """Each @ with the longest run of address characters before it and a domain after it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        done = at + 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield 0, start, done
        at = text.find("@", done)


def known_data(text: str) -> list[Found]:
    found = list(emails(text))
    if not DIGIT.search(text):
        return found
    for m in ADDRESS.finditer(text):
        if "." in m[0] and all(len(x) <= 3 and int(x or 0) <= 255 for x in (y.lstrip("0") for y in m[0].split("."))):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def made_up(rng: random.Random) -> tuple[str, str, int]:
    """(what stands before, string, label), all invented to train the field; label 0 is harmless."""
    draw = lambda n: "".join(rng.choices("0123456789", k=n))
    name = "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9)))
    kind = rng.choice([0, 0, 0, 1, 2, 3, 4])
    if kind == 1:
        return "", rng.choice([f"{name}@{name[:4]}.example", f"{name}.{draw(2)}@mail{draw(1)}.example.com", f"{name} @ example.org", f"{name}(@)example.org"]), 1
    if kind == 2:
        parts = [str(rng.randint(1, 255)) for _ in range(4)]
        return rng.choice(["", "ip ", "host "]), rng.choice([".".join(parts), ".".join(parts) + ":" + draw(4), " . ".join(parts)]), 2
    if kind == 3:
        blocks = [draw(4) for _ in range(4)]
        return rng.choice(["", "card ", "card no. "]), rng.choice(["", " ", "-", "."]).join(blocks), 3
    if kind == 4:
        a, b, c = draw(3), draw(3), draw(4)
        lead = rng.choice(["", "phone ", "tel. ", "call "])
        return lead, rng.choice([f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"00{draw(2)} {a} {b} {c}", f"00 {draw(2)} {a} {c}", f"+{draw(2)} {a} {b}{c}"]), 4
    return rng.choice(["", "version ", "page ", "$", "no. "]), rng.choice([
        draw(rng.randint(1, 7)), f"{draw(1)}.{draw(1)}", f"{draw(1)}.{draw(1)}.{draw(2)}", f"20{draw(2)}-0{draw(1)}-1{draw(1)}", f"{draw(2)}:{draw(2)}",
        f"{draw(2)},{draw(3)}", f"{draw(3)}-{draw(3)}", f"{draw(1)}/{draw(1)}/{draw(4)}", f"@{name}", f"{draw(4)}-{draw(4)}"]), 0


def train(texts: list[str], seed: int = 9) -> tuple[crf.Chain, np.ndarray]:
    """The chain's weights, and the potential of equal labels on linked tokens (one for each label)."""
    rng, chains, agree, ends = random.Random(seed), [], np.ones(5), np.ones(5)
    for text in texts or [""]:
        near, truth = "", {}
        for _ in range(4):
            at = text.find(" ", rng.randrange(len(text) + 1)) + 1
            lead, value, kind = made_up(rng)
            near += text[max(0, at - 120) : at] + " " + lead
            truth[len(near), len(near) + len(value)] = kind
            near += value + rng.choice(["", ".", ","]) + " " + text[at : at + 120] + " "
            if rng.random() < 0.3:  # a second mention, bare
                truth[len(near), len(near) + len(value)] = kind
                near += value + " " + text[:60] + " "
        tokens, labels = [], []
        for part in crf.segments(near, truth):
            labels.append(crf.label_tokens(part, truth))
            chains.append((crf.features(near, part, ""), labels[-1]))
            tokens += part
        flat = np.concatenate(labels)
        for one, other in (pair for group in mentions(near, tokens) for pair in itertools.pairwise(group)):
            agree[flat[one]] += flat[one] == flat[other]
            ends[[flat[one], flat[other]]] += 0.5
    model = crf.fit(chains, 5)
    # How much likelier linked tokens are to agree than tokens drawn apart.
    return model, np.log(np.maximum(agree / ends, 0.05) / np.maximum(ends / ends.sum(), 0.05)).clip(0, 3)


def mentions(text: str, tokens: list[crf.Span]) -> list[list[int]]:
    """Tokens that say the same, where a text has several: digits, or a word that is part of an address.

    Tokens of one or two digits count together with their neighbours, as in a number written in short blocks.
    """
    digits = ["".join(filter(str.isdigit, text[a:b])) for a, b in tokens]
    same: dict[tuple[str, ...], list[int]] = {}
    for i, (a, b) in enumerate(tokens):
        if len(digits[i]) >= 3:
            key = (digits[i],)
        elif digits[i]:
            key = ("".join(digits[max(0, i - 1) : i]), digits[i], "".join(digits[i + 1 : i + 2]))
        elif b - a >= 3 and (text[a - 1 : a] in ("@", ".") or text[b : b + 1] in ("@", ".") and text[b + 1 : b + 2].isalnum()):
            key = (text[a:b].lower(),)
        else:
            continue
        if sum(map(len, key)) >= 3:
            same.setdefault(key, []).append(i)
    return [x for x in same.values() if len(x) > 1]


def chain_beliefs(model: crf.Chain, scores: np.ndarray) -> np.ndarray:
    """Log chances of each token's labels in one chain."""
    ahead, behind = model.messages(scores)
    belief = ahead + behind + scores
    return belief - crf.log_sum(belief, 1)[:, None]


def settle(model: crf.Chain, scores: np.ndarray, bounds: np.ndarray, pairs: np.ndarray, pull: np.ndarray) -> np.ndarray:
    """Log chances of all tokens' labels, once messages along the chains and the linked ``pairs`` no longer change.

    Chains lie between ``bounds``; ``pull`` is each pair's potential for either label shared.  Only chains that heard
    something new are worked through again.  After 20 rounds the steps shrink, so that messages in a loop that would
    swing for ever come to rest as well.
    """
    belief, heard = np.empty_like(scores), scores
    told = np.zeros((2, len(pairs), scores.shape[1]))  # to the second token of each pair, to the first
    chain = np.searchsorted(bounds, pairs, "right") - 1
    stale, step = range(len(bounds) - 1), 1.0
    for turn in itertools.count():
        for k in stale:
            low, high = bounds[k : k + 2]
            belief[low:high] = chain_beliefs(model, heard[low:high])
        cavity = belief[pairs.T] - told[::-1]
        cavity = np.exp(cavity - cavity.max(-1, keepdims=True))
        message = np.log(cavity.sum(-1, keepdims=True) + cavity * np.expm1(pull))
        change = step * (message - message.max(-1, keepdims=True) - told)
        moved = np.abs(change).max(-1) > 1e-3
        if not moved.any():
            return belief
        told[moved] += change[moved]
        heard = scores.copy()
        np.add.at(heard, pairs[:, ::-1].T, told)
        stale = np.unique(chain[:, ::-1].T[moved])
        step *= 0.9 if turn >= 20 else 1.0


def link(belief: np.ndarray, same: list[list[int]], agree: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each mention paired with the one whose surroundings say most, and the potential of each pair.

    What gives one mention away counts for the pair as a whole, so many bare mentions don't outvote it.
    """
    odds = (belief - belief[:, :1]).clip(0, 8)
    pairs, pull = [], []
    for group in same:
        centre = group[int(odds[group].max(1).argmax())]
        pairs += [(centre, i) for i in group if i != centre]
        pull += [agree + odds[centre]] * (len(group) - 1)
    return np.array(pairs, int).reshape(-1, 2), np.array(pull).reshape(-1, belief.shape[1])


def more_data(text: str, known: list[Found], model: crf.Chain, agree: np.ndarray) -> list[Found]:
    """Data that the field tags, where no known item lies."""
    spots = [m.span() for m in FIGURES.finditer(text) if m.end() - m.start() > 6 or m[0] == "@"] if "@" in text or DIGIT.search(text) else []
    parts = crf.segments(text, spots + [(a, b) for _, a, b in known]) if spots else []
    if not parts:
        return []
    tokens = [t for part in parts for t in part]
    bounds = np.cumsum([0, *map(len, parts)])
    scores = model.scores(np.concatenate([crf.features(text, part, "") for part in parts]))
    belief = np.concatenate([chain_beliefs(model, scores[a:b]) for a, b in itertools.pairwise(bounds)])
    if same := mentions(text, tokens):
        belief = settle(model, scores, bounds, *link(belief, same, agree))
    tags = np.where(belief.max(1) > np.log(0.8), belief.argmax(1), 0)
    found = []
    for low, high in zip(bounds, bounds[1:], strict=False):
        run: list[int] = []
        for i in [*range(low, high), -1]:
            if run and (i < 0 or tags[i] != tags[run[0]]):
                found.append((int(tags[run[0]]) - 1, tokens[run[0]][0], tokens[run[-1]][1]))
                run = []
            if i >= 0 and tags[i]:
                run.append(i)
    return [x for x in found if plausible(x[0], text[x[1] : x[2]]) and not any(x[1] < b and a < x[2] for _, a, b in known)]


def plausible(kind: int, value: str) -> bool:
    """Long enough to be what the field says; its tags can cover only a part."""
    digits = sum(map(str.isdigit, value))
    return "@" in value and len(value) > 5 if kind == 0 else (4, 13, 9)[kind - 1] <= digits <= (16, 19, 15)[kind - 1]


def written(found: list[Found]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(found))


def learn_personal_data(docs: DataFrame, sample: int = SAMPLE) -> tuple[crf.Chain, np.ndarray]:
    """Train on about ``sample`` texts of ``docs`` (doc_id, text), picked by a hash of the id."""
    docs = docs.where("text is not null").select("doc_id", "text")
    share = min(1.0, sample / max(1, docs.count()))
    rows = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).select("text").collect()
    return train(sorted(r["text"] for r in rows))


def personal_data(text: Column, model: crf.Chain, agree: np.ndarray) -> Column:
    """struct(n_email, n_ip, n_card, n_phone, base_sha256, spans) of a text; a null counts as empty.

    spans: kind:start:end of all items in code points, end exclusive, ordered by kind and
    start; the counts and the digest cover those that the patterns find.
    """
    names = [*(f"n_{k}" for k in KINDS), "base_sha256", "spans"]

    @F.arrow_udf("struct<n_email: long, n_ip: long, n_card: long, n_phone: long, base_sha256: string, spans: string>")
    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            rows = []
            for value in column:
                text = value.as_py() or ""
                known = known_data(text)
                counts = [sum(k == kind for k, _, _ in known) for kind in range(4)]
                rows.append([*counts, hashlib.sha256(written(known).encode()).hexdigest(), written(known + more_data(text, known, model, agree))])
            columns_out = zip(*rows, strict=True) if rows else [[]] * 6
            kinds = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.StructArray.from_arrays([pa.array(list(c), k) for c, k in zip(columns_out, kinds, strict=True)], names)

    return scan(text)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the usual forms, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_data(F.col("text"), *learn_personal_data(docs)).alias("p"))
    return found.select("doc_id", "p.n_email", "p.n_ip", "p.n_card", "p.n_phone", "p.base_sha256", "p.spans")
