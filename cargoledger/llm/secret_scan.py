"""Find passwords, keys and tokens in texts.

Three patterns find secrets of known form.  A linear-chain conditional random field adds
others: it tags the tokens in and near all long unbroken strings as begin, inside or outside of
a secret, from their shape, the words around them and how much of the text is code-like,
and Viterbi's algorithm picks the likeliest tags.

The field learns from a bounded sample of texts into which made-up secrets, and harmless
strings that look alike, are inserted; so it needs no labelled secrets and stores none.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoledger.llm import crf
from cargoledger.sources.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
NAMES = ("password", "passwd", "secret", "token", "api")
KINDS = ("assign", "access", "hex", "learned")
LEAST = 12
#: Where the field looks: every string without a space that is long enough to hold a secret.
UNBROKEN = re.compile(rf"\S{{{LEAST},}}")
WORD = re.compile(rf"\b[^\W\d_]{{{LEAST},}}\b")
OUTSIDE, BEGIN, INSIDE = range(3)
SAMPLE = 300

Found = tuple[int, int, int]  # start, place in KINDS, end


def known_secrets(text: str) -> list[Found]:
    found = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    lower = text.lower()
    if any(x in lower for x in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    return sorted(found)


def about(text: str) -> str:
    """How code-like a text is: its share of signs that prose seldom has."""
    return str(min(3, 200 * sum(map(text.count, "={}<>_;\"|")) // (len(text) + 1)))


def made_up(rng: random.Random) -> tuple[str, str, bool]:
    """(what stands before, string, is it a secret), all invented to train the field."""
    letters, digits = string.ascii_letters, string.digits
    alphabet = rng.choice([letters, letters + digits, letters + digits + "+/", string.ascii_uppercase + digits, string.ascii_lowercase + digits, letters + digits + "-_"])
    draw = lambda n, of=digits: "".join(rng.choices(of, k=n))
    if rng.random() < 0.55:
        value = draw(rng.randint(16, 44), alphabet)
        name = rng.choice(["auth", "key", "client_secret", "access_token", "pass", "credential", "private_key"])
        return rng.choice(["", "", f"{name}=", f'{name}: "', f"{name} = ", "Bearer ", "with key "]), value, True
    part = lambda: "".join(rng.choices(["ta", "re", "on", "is", "el", "mu"], k=rng.randint(2, 4)))
    return "", rng.choice([
        f"{part()}{part().title()}{part().title()}", f"{part()}_{part()}_{part()}", f"{part()}-{part()}", f"{part()}/{part()}/{part()}.html", f"{part()}.{part()}({part()})",
        f"{draw(4)}-{draw(2)}-{draw(2)}", f"+{draw(11)}", f"{draw(3)}.{draw(2)}.{draw(3)}.{draw(2)}", draw(rng.randint(1, 19)),
        f"report_{draw(4)}.pdf", f"ver-{draw(1)}-{draw(2)}-build", f"mail{draw(2)}@example.org", f"figure{draw(2)}", f"{draw(3)}-{draw(4)}",
        f"chapter-{draw(1)}-section-{draw(2)}", f"https://example.org/page/{draw(3)}", f"{draw(2)}:{draw(2)}:{draw(2)}", f"{draw(4)} {draw(4)} {draw(4)} {draw(4)}",
    ]), False


def train(texts: list[str], seed: int = 5) -> crf.Chain:
    """Fit the field on three insertions into each text, and on some of its own long words, which are none."""
    rng, chains = random.Random(seed), []
    for text in texts or [""]:
        for _ in range(3):
            gaps = [0, *(i + 1 for i in (text.find(" ", rng.randrange(len(text) + 1)),) if i >= 0)]
            at = gaps[-1]
            lead, value, secret = made_up(rng)
            low, high = at + len(lead), at + len(lead) + len(value)
            near = text[max(0, at - 200) : at] + lead + value + rng.choice(["", ".", ",", '"'] if lead else ["", ".", ","]) + " " + text[at : at + 200]
            shift = min(at, 200) - at
            low, high = low + shift, high + shift
            for tokens in crf.segments(near, [(low, high)]):
                truth = {(low, high): BEGIN} if secret else {}
                chains.append((crf.features(near, tokens, about(text)), crf.label_tokens(tokens, truth, lambda _: INSIDE)))
        words = [m.span() for m in WORD.finditer(text) if text[m.start() + 1 : m.end()].islower()]
        for tokens in crf.segments(text, rng.sample(words, min(2, len(words)))):
            chains.append((crf.features(text, tokens, about(text)), crf.label_tokens(tokens, {})))
    return crf.fit(chains, 3)


def more_secrets(text: str, known: list[Found], model: crf.Chain) -> list[Found]:
    """Secrets that the field tags, where no known one lies."""
    places, found = [m.span() for m in UNBROKEN.finditer(text)], []
    if not places:
        return []
    kind = about(text)
    for tokens in crf.segments(text, places):
        tags = model.best(model.scores(crf.features(text, tokens, kind)))
        run: list[crf.Span] = []
        for span, tag in [*zip(tokens, tags, strict=True), ((0, 0), OUTSIDE)]:
            if run and (tag != INSIDE or span[0] != run[-1][1]):
                found.append((run[0][0], 3, run[-1][1]))
                run = []
            if tag == BEGIN or (tag == INSIDE and run):
                run.append(span)
    return [x for x in found if x[2] - x[0] >= LEAST and not any(x[0] < b and a < x[2] for a, _, b in known)]


def written(found: list[Found]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in found)


def learn_secrets(docs: DataFrame, sample: int = SAMPLE) -> crf.Chain:
    """Train on about ``sample`` texts of ``docs`` (doc_id, text), picked by a hash of the id."""
    docs = docs.where("text is not null").select("doc_id", "text")
    share = min(1.0, sample / max(1, docs.count()))
    rows = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).select("text").collect()
    return train(sorted(r["text"] for r in rows))


def secrets(text: Column, model: crf.Chain) -> Column:
    """struct(n_assign, n_access, n_hex, base_sha256, spans, masked) of a text; a null counts as empty.

    spans: kind:start:end of all secrets in code points, end exclusive, ordered by start;
    base_sha256: a digest of those of known form; masked: the text with a mark for each
    secret, null where it has none.
    """
    names = ["n_assign", "n_access", "n_hex", "base_sha256", "spans", "masked"]

    @F.arrow_udf("struct<n_assign: long, n_access: long, n_hex: long, base_sha256: string, spans: string, masked: string>")
    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            rows = []
            for value in column:
                text = value.as_py() or ""
                known = known_secrets(text)
                found = sorted(known + more_secrets(text, known, model))
                counts = [sum(k == kind for _, k, _ in known) for kind in range(3)]
                rows.append([*counts, hashlib.sha256(written(known).encode()).hexdigest(), written(found), masked(text, found) if found else None])
            columns_out = zip(*rows, strict=True) if rows else [[]] * 6
            kinds = [pa.int64()] * 3 + [pa.string()] * 3
            yield pa.StructArray.from_arrays([pa.array(list(c), k) for c, k in zip(columns_out, kinds, strict=True)], names)

    return scan(text)


def masked(text: str, found: list[Found]) -> str:
    """The text with each secret, or run of overlapping ones, replaced by a mark."""
    parts, done = [], 0
    for start, _, end in found:
        if start >= done:
            parts += [text[done:start], "[secret]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, their digest, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secrets(F.col("text"), learn_secrets(docs)).alias("s"))
    return found.select("doc_id", *(F.col(f"s.{x}").alias(x) for x in ("n_assign", "n_access", "n_hex", "base_sha256", "spans")))
