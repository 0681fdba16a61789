"""Finding personal data with weak supervision.

Patterns that are certain enough to count alone give the plain matches.  Looser
patterns give further candidates, on which labelers vote yes, no or nothing:
a check of the form, lists of known prefixes and domains, and listed words
around.  How far each labeler can be trusted is estimated by
expectation-maximisation from the votes on all spans, without any labels.

The estimated labels train a logistic classifier that does not see the votes but
the span itself: the shape of its characters and the words beside it.  So it also
decides where no labeler knows a word, by the company that word keeps elsewhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.tables import read_documents, stored
from voltaic.llm.words import slices

PLAIN = ("email", "ip", "card", "phone")
KINDS = (*PLAIN, "ssn", "iban")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
LOOSE = {
    "phone": re.compile(r"(?<![\w+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])"),
    "ssn": re.compile(r"(?<![\w.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "iban": re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"),
}
#: Domain ends, calling codes and IBAN countries in common use.
KNOWN = {
    "email": ("com org net edu gov mil int info biz name pro io co me tv app dev ai cloud online shop site eu uk de fr es it nl ch at be us ca au nz ie pt pl cz sk hu "
              "ro bg gr hr si rs ua ru by lt lv ee fi se no dk is lu li mc mt cy tr il ae sa qa eg ma tn za ng ke gh in pk bd lk cn hk tw jp kr sg my th vn id ph br ar "
              "cl pe uy ve ec bo py mx cr pa").split(),
    "phone": ("1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98 211 212 213 "
              "216 218 220 221 225 233 234 237 243 244 249 250 251 254 255 256 260 263 351 352 353 354 355 356 357 358 359 370 371 372 373 374 375 376 377 380 381 382 "
              "385 386 387 389 420 421 423 502 503 504 505 506 507 591 593 595 598 852 853 855 856 880 886 960 961 962 963 964 965 966 967 968 971 972 973 974 975 976 "
              "977 992 993 994 995 996 998").split(),
    "iban": ("AD AE AL AT AZ BA BE BG BH BR BY CH CR CY CZ DE DK DO EE EG ES FI FO FR GB GE GI GL GR GT HR HU IE IL IQ IS IT JO KW KZ LB LC LI LT LU LV MC MD ME MK MR "
             "MT MU NL NO PK PL PS PT QA RO RS SA SC SE SI SK SM TN TR UA VA VG XK").split(),
    "card": "3 4 5 6".split(),
}
#: Words near a span that speak for its kind, and words that speak against any.
FOR = {
    "email": "mail email contact write", "ip": "ip address host server client", "card": "card visa mastercard amex credit debit",
    "phone": "phone call tel telephone mobile fax contact", "ssn": "ssn social security", "iban": "iban account bank transfer",
}
AGAINST = re.compile(r"\b(?:version|isbn|issn|order|serial|part|invoice|example|release|build)\b", re.I)
CUES = {kind: re.compile(rf"\b(?:{words.replace(' ', '|')})\b", re.I) for kind, words in FOR.items()}
NEAR_CHARS = 40
ROUNDS = 100
ACCEPTED = 0.5
WORD = re.compile(r"[^\W\d_]+")
NEAR_WORDS = 3
BUCKETS = 1 << 14
TRAINING_SPANS = 20_000
#: The votes on a span of sound form about which no other labeler knows anything.
UNDECIDED = "1,0,0,0,0"
SPANS = "array<struct<kind: string, start: long, end: long, plain: boolean, votes: string, features: array<int>>>"


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(DIGIT.findall(text))


def plain_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """The spans that always count, by kind and then place."""
    end, at = 0, text.find("@")
    while at >= 0:
        # The part before the sign cannot hold one, so it is what its characters reach back to.
        start = at
        while start > end and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            yield "email", start, end
        else:
            end = at + 1
        at = text.find("@", end)
    if not DIGIT.search(text):
        return
    for m in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in CARD.finditer(text):
        if m.end() - m.start() <= 37 and 13 <= len(digits := digits_of(m[0])) <= 19 and luhn(digits):
            yield "card", m.start(), m.end()
    for m in PHONE.finditer(text):
        if 9 <= len(digits_of(m[0])) <= 15:
            yield "phone", m.start(), m.end()


def loose_spans(text: str, taken: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    """Candidates of the looser patterns that touch no other span."""
    covered = sorted((start, end) for _, start, end in taken)
    for kind, pattern in LOOSE.items():
        i = 0
        for m in pattern.finditer(text):
            while i < len(covered) and covered[i][1] <= m.start():
                i += 1
            if i == len(covered) or covered[i][0] >= m.end():
                yield kind, m.start(), m.end()


def votes_on(text: str, kind: str, start: int, end: int) -> list[int]:
    """What the labelers say of a span: 1 for personal data, -1 against, 0 for no opinion."""
    span, digits = text[start:end], digits_of(text[start:end])
    near = text[max(0, start - NEAR_CHARS) : start] + " " + text[end : end + NEAR_CHARS]
    if kind == "iban":
        letters = span.replace(" ", "")
        form = 1 if int("".join(str(int(c, 36)) for c in letters[4:] + letters[:4])) % 97 == 1 else -1
    elif kind == "ssn":
        form = -1 if digits[:3] in ("000", "666") or digits[0] == "9" or digits[3:5] == "00" or digits[5:] == "0000" else 1
    elif kind == "phone":
        form = -1 if span[0] != "+" and digits[0] in "01" else 1
    else:
        form = 1
    known = KNOWN.get(kind)
    key = {"email": span.rsplit(".", 1)[-1].lower(), "iban": span[:2], "card": digits[:1]}.get(kind, "")
    listed = any(digits.startswith(k) for k in known) if kind == "phone" and span[0] == "+" else key in known if known and key else None
    return [
        form,
        0 if listed is None else 1 if listed else -1,
        1 if CUES[kind].search(near) else 0,
        -1 if AGAINST.search(near) else 0,
        -1 if digits and len(set(digits)) <= 2 and len(digits) > 4 else 0,
    ]


def estimate(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The chance that each combination of votes marks personal data, by expectation-maximisation.

    Labelers are taken to err independently.  Each has its own chances of its
    three answers on true and on false spans, which start out in favour of what
    it says.
    """
    answers = votes[:, :, None] == np.array([-1, 0, 1])
    chances = np.array([[0.1, 0.4, 0.5], [0.5, 0.4, 0.1]])[:, None, :].repeat(votes.shape[1], axis=1)
    share = 0.7
    for _ in range(ROUNDS):
        logs = np.einsum("nla,cla->nc", answers, np.log(chances)) + np.log([share, 1 - share])
        true = 1 / (1 + np.exp(np.clip(logs[:, 1] - logs[:, 0], -50, 50)))
        weights = np.stack([true, 1 - true]) * counts
        # One made-up answer of each sort keeps chances above 0 and a labeler's direction as it was.
        prior = np.array([[0.5, 1.0, 1.5], [1.5, 1.0, 0.5]])[:, None, :]
        chances = np.einsum("cn,nla->cla", weights, answers) + prior
        chances /= chances.sum(axis=2, keepdims=True)
        share = float(np.clip((weights[0].sum() + 1) / (counts.sum() + 2), 0.01, 0.99))
    return true


def features_of(text: str, kind: str, start: int, end: int) -> list[int]:
    """Hashed features of a span: its kind, the shape of its characters, and the nearest words on both sides."""
    shape = re.sub("[a-z]", "a", re.sub("[A-Z]", "A", DIGIT.sub("9", text[start:end])))
    before = WORD.findall(text[max(0, start - NEAR_CHARS) : start].lower())[-NEAR_WORDS:]
    after = WORD.findall(text[end : end + NEAR_CHARS].lower())[:NEAR_WORDS]
    names = [kind, f"{kind} {shape}", f"{kind} {text[start : start + 2]}", *(f"near {w}" for w in before + after), *(f"{kind} < {w}" for w in before), *(f"{kind} > {w}" for w in after)]
    return sorted({crc32(name.encode()) % BUCKETS for name in names})


def fit(features: list[list[int]], labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic classifier over hashed features, the last one being its constant, for labels between 0 and 1."""
    column = np.concatenate([np.array([*f, BUCKETS]) for f in features])
    row = np.repeat(np.arange(len(features)), [len(f) + 1 for f in features])
    weights, squares = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-8)
    for _ in range(300):
        sums = np.bincount(row, weights[column], len(features))
        error = labels - 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
        step = np.bincount(column, error[row], BUCKETS + 1) - 0.1 * weights
        squares += step**2
        weights += 0.3 * step / np.sqrt(squares)
    return weights


def train(spans: DataFrame) -> np.ndarray | None:
    """The classifier's weights, or None if there is nothing to judge.

    Votes are counted over all spans.  The classifier learns from about
    ``TRAINING_SPANS`` of the candidates that it has to judge, or all if fewer.
    Those that only their form speaks for would teach it that everything is
    personal data, so they are left out unless there are no others.
    """
    each = spans.select(F.explode("spans").alias("s")).select("s.*")
    # At most 3 to the power of the number of labelers.
    rows = each.groupBy("votes").agg(F.count("*").alias("n"), F.count_if(~F.col("plain")).alias("loose")).orderBy("votes").collect()
    decided = sum(r["loose"] for r in rows if r["votes"] != UNDECIDED)
    loose = decided or sum(r["loose"] for r in rows)
    if not loose:
        return None
    votes = np.array([[int(v) for v in r["votes"].split(",")] for r in rows])
    chances = dict(zip([r["votes"] for r in rows], estimate(votes, np.array([r["n"] for r in rows], dtype=float))))
    place = F.xxhash64("doc_id", "s.kind", "s.start", "s.features")
    chosen = spans.select("doc_id", F.explode("spans").alias("s")).where(~F.col("s.plain") & (F.lit(not decided) | (F.col("s.votes") != UNDECIDED)))
    chosen = chosen.where(F.pmod(place, F.lit(1 << 30)) < min(1.0, TRAINING_SPANS / loose) * (1 << 30))
    sample = chosen.select("s.votes", "s.features").orderBy("votes", "features").collect()
    return fit([r["features"] for r in sample], np.array([chances[r["votes"]] for r in sample])) if sample else None


def with_scores(spans: DataFrame, weights: np.ndarray) -> DataFrame:
    """``spans`` with the classifier's score of every span, as a list ``scores``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("spans")
            features = lists.flatten().field("features")
            row = np.repeat(np.arange(len(features)), features.value_lengths().to_numpy())
            sums = np.bincount(row, weights[features.flatten().to_numpy()], len(features)) + weights[BUCKETS]
            offsets = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            scores = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30)))))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "scores"])

    return spans.mapInArrow(run, f"doc_id long, spans {SPANS}, scores array<double>")


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every document: ``(doc_id, spans)``, one row per input row.

    A span has ``kind``, ``start``, ``end`` (code points, end exclusive) and
    ``plain``, true for those that count whatever the classifier says.  Spans
    are ordered by kind, then place.  A NULL or empty text has none.  Rows with
    a missing or repeated id keep their own spans.
    """
    fields = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_()), ("votes", pa.string()), ("features", pa.list_(pa.int32()))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out = []
            for text in batch.column("text").to_pylist():
                plain = list(plain_spans(text or ""))
                found = [(*span, True) for span in plain]
                if text and DIGIT.search(text):
                    found += [(*span, False) for span in loose_spans(text, plain)]
                spans = []
                for kind, start, end, sure in sorted(found, key=lambda s: (KINDS.index(s[0]), s[1])):
                    votes = ",".join(map(str, votes_on(text, kind, start, end)))
                    features = [] if sure else features_of(text, kind, start, end)
                    spans.append({"kind": kind, "start": start, "end": end, "plain": sure, "votes": votes, "features": features})
                out.append(spans)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "spans": pa.array(out, pa.list_(pa.struct(fields)))})

    spans = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc_id long, spans {SPANS}"), "spans")
    weights = train(spans)
    if weights is None:
        kept = F.filter("spans", lambda s: s["plain"])
    else:
        spans = with_scores(spans, weights)
        kept = F.filter("spans", lambda s, i: s["plain"] | (F.get("scores", i) >= ACCEPTED))
    return spans.select("doc_id", F.transform(kept, lambda s: s.dropFields("votes", "features")).alias("spans"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of a folder the number of plain spans of each kind, their digest, and all spans as text."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["plain"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    plain = F.filter("spans", lambda s: s["plain"])
    return personal_spans(read_documents(spark, data_dir)).select(
        "doc_id", *map(count, PLAIN), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
