"""Personal data by fixed rules and a semi-Markov conditional random field.

The rules find e-mail and IP addresses, card and phone numbers. The field adds
spans that no rule describes, such as access keys. It scores whole spans of up
to ``LONGEST`` words by features of the span and the word before it, and
chooses the best way to cut a run of words into spans with types and words
without.

It learns from spans whose type is beyond doubt: those of the rules, keys in
formats that their issuers publish, and quoted values that are assigned to a
name such as ``token`` or ``password``.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.plans.session import ship_package, stored

Span = tuple[str, int, int]
KINDS = ("email", "ip", "card", "phone", "secret")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: No address begins inside a number whose start doesn't begin one; the same holds for words in RUN. So long ones are read once.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Keys whose format their issuers publish: cloud access keys, code-hosting and payment tokens.
KEY = re.compile(r"\b(?:AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|[sr]k_live_[0-9A-Za-z]{24,})\b")
#: Values assigned to a name that says they are secret.
ASSIGNED = re.compile(r"(?i)(?:token|key|secret|password|passwd)[\"']?[ ]?[=:][ ]?[\"']([^\s\"']{8,})[\"']")
#: The name and the opening quote where no blank parts them from the value.
NAMED = re.compile(r"[^\s=:]+[=:][\"']")
#: Words with a digit or an at sign, and the word before them; only there can a span be.
RUN = re.compile(r"(?<!\S)[^\s0-9@]*[0-9@]\S*(?:[ ][^\s0-9@]*[0-9@]\S*)*")
WORD = re.compile(r"\S+")
LONGEST = 5
#: Documents with such words that the field learns from at most, chosen by a hash of their text, and its passes over them.
TRAINING_ROWS, PASSES, PACE = 3_000, 4, 0.2


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """From each at sign back over the local part, so that a long word is read once."""
    end = 0
    for at in re.finditer("@", text):
        start = at.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at.start() and at.start() >= end and (m := DOMAIN.match(text, at.start())):
            end = m.end()
            yield "email", start, end


def by_rule(text: str) -> list[Span]:
    """The spans of the rules, by start and then by kind."""
    found = list(emails(text)) if "@" in text else []
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def features(words: list[str], i: int, j: int, before: str) -> list[str]:
    """What the field sees of the span of words ``i`` to ``j``."""
    span = " ".join(words[i:j]).strip(".,;:!?\"'()")
    shape = re.sub(r"(.)\1+", r"\1+", re.sub(r"[a-z]", "a", re.sub(r"[A-Z]", "A", re.sub(r"[0-9]", "9", span))))
    digits, letters = sum(c.isdigit() for c in span), sum(c.isalpha() for c in span)
    kinds = any(c.isdigit() for c in span) + any(c.islower() for c in span) + any(c.isupper() for c in span)
    turns = sum(a.isdigit() != b.isdigit() for a, b in zip(span, span[1:]))
    return ["any", f"words={j - i}", f"shape={shape[:12]}", f"digits={min(digits, 20) // 2}", f"letters={min(letters, 40) // 4}",
            f"length={min(len(span), 48) // 4}", f"mixed={kinds}", f"turns={min(turns, 12) // 3}", f"at={'@' in span}",
            f"dots={min(span.count('.'), 4)}", f"plus={span[:1] == '+'}", f"sum={digits}" if digits > 11 and not letters and luhn("".join(filter(str.isdigit, span))) else "sum=",
            f"before={before.lower().strip('.,;:=')[:12]}"]


def best_cut(words: list[str], before: str, weights: dict[tuple[str, str], float]) -> list[tuple[str, int, int]]:
    """The best spans of a run of words, as kind, first word and the word after the last."""
    best: list[tuple[float, list]] = [(0.0, [])]
    for j in range(1, len(words) + 1):
        options = [best[j - 1]]
        for i in range(max(0, j - LONGEST), j):
            seen = features(words, i, j, words[i - 1] if i else before)
            score, kind = max((sum(weights.get((k, f), 0.0) for f in seen), k) for k in KINDS)
            options.append((best[i][0] + score, (best[i][1], (kind, i, j))))
        best.append(max(options, key=lambda o: o[0]))
    cut, rest = [], best[-1][1]
    while rest:
        rest, span = rest
        cut.append(span)
    return cut[::-1]


def runs(text: str) -> Iterator[tuple[int, list[str], str]]:
    """Each run of words in which a span can be: where it begins, its words, and the word before it."""
    for m in RUN.finditer(text):
        before = text[max(0, m.start() - 40):m.start()].split()
        yield m.start(), m[0].split(" "), before[-1] if before else ""


def known_cut(text: str, start: int, words: list[str], sure: list[Span]) -> list[tuple[str, int, int]]:
    """The spans beyond doubt that lie in the run, in words."""
    ends, cut, done = [], [], 0
    for w in words:
        ends.append((ends[-1] + 1 if ends else start) + len(w))
    for kind, a, b in sure:
        i, j = sum(e <= a for e in ends), sum(e < b for e in ends) + 1
        if start <= a and b <= ends[-1] and done <= i < j <= i + LONGEST:
            cut.append((kind, i, j))
            done = j
    return cut


def learn(texts: list[str]) -> dict[tuple[str, str], float]:
    """Weights of features by kind, by raising the probability of the known cut of each run."""
    weights: dict[tuple[str, str], float] = defaultdict(float)
    data = []
    for text in texts:
        secrets = [("secret", *m.span()) for m in KEY.finditer(text)] + [("secret", *m.span(1)) for m in ASSIGNED.finditer(text)]
        sure = sorted(by_rule(text) + secrets, key=lambda s: s[1])
        data += [(words[:40], before, known_cut(text, start, words[:40], sure)) for start, words, before in runs(text)]
    for _ in range(PASSES):
        for words, before, cut in data:
            spans = [(i, j, features(words, i, j, words[i - 1] if i else before))
                     for j in range(1, len(words) + 1) for i in range(max(0, j - LONGEST), j)]
            score = {(k, i, j): sum(weights[k, f] for f in seen) for i, j, seen in spans for k in KINDS}
            # Sums over all cuts before and after each word, in logarithms.
            left, right = [0.0], [0.0] * (len(words) + 1)
            for j in range(1, len(words) + 1):
                left.append(log_sum([left[j - 1]] + [left[i] + score[k, i, j] for i in range(max(0, j - LONGEST), j) for k in KINDS]))
            for i in range(len(words) - 1, -1, -1):
                right[i] = log_sum([right[i + 1]] + [right[j] + score[k, i, j] for j in range(i + 1, min(len(words), i + LONGEST) + 1) for k in KINDS])
            for i, j, seen in spans:
                for k in KINDS:
                    off = ((k, i, j) in cut) - math.exp(min(0.0, left[i] + score[k, i, j] + right[j] - left[-1]))
                    if abs(off) > 1e-3:
                        for f in seen:
                            weights[k, f] += PACE * off
    return dict(weights)


def log_sum(x: list[float]) -> float:
    top = max(x)
    return top + math.log(sum(math.exp(v - top) for v in x))


def find(text: str, weights: dict[tuple[str, str], float]) -> tuple[list[Span], list[Span]]:
    """The spans of the rules, and all spans: those and what the field adds beside them."""
    if not any(c in text for c in "0123456789@"):
        return [], []
    base = by_rule(text)
    added = []
    for start, words, before in runs(text):
        places = [start]
        for w in words:
            places.append(places[-1] + len(w) + 1)
        for kind, i, j in best_cut(words, before, weights):
            a, b = places[i], places[j] - 1
            if kind == "secret" and (m := NAMED.match(text, a, b)):
                a = m.end()
            while b > a and text[b - 1] in ".,;:!?\"')":
                b -= 1
            while a < b and text[a] in "\"'(":
                a += 1
            if a < b and all(e <= a or s >= b for _, s, e in base):
                added.append((kind, a, b))
    return base, sorted(base + added, key=lambda s: (s[1], KINDS.index(s[0])))


def find_personal_data(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The personal data in each whole text.

    Returns ``doc_id``, the number of spans of each rule (``n_email, n_ip,
    n_card, n_phone``), ``base_sha256`` of the rules' spans, and ``spans``: those
    and the field's, as ``kind:start:end``, joined by commas, in characters from
    the text's start. A null text counts as empty, which has none. Repeated rows
    get the same result each.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sample = texts.where(F.col("text").rlike("[0-9@]") & (F.length("text") < 20_000)).select("text", F.xxhash64("text").alias("place"))
    keys = sample.select("place").distinct().orderBy("place").limit(TRAINING_ROWS)
    chosen = sample.join(F.broadcast(stored(keys, "training-texts")), "place").dropDuplicates(["place"]).orderBy("place")
    weights = learn([r["text"] for r in chosen.select("text").limit(TRAINING_ROWS).toLocalIterator()])
    shape = "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"

    @F.pandas_udf(shape)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        write = lambda found: ",".join(f"{k}:{a}:{b}" for k, a, b in found)
        for part in batches:
            rows = []
            for base, every in (find(t, weights) for t in part):
                kinds = [k for k, _, _ in base]
                rows.append((*(kinds.count(k) for k in KINDS[:4]), hashlib.sha256(write(base).encode()).hexdigest(), write(every)))
            yield pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return texts.select("doc_id", spans("text").alias("found")).select("doc_id", "found.*")
