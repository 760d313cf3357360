"""Personal data in texts: fixed patterns, and further spans found by weak supervision.

Spans of the fixed patterns (e-mail and IP addresses, card and phone numbers)
always count. Further candidates are judged without labelled data: quoted or
assigned secrets, phone numbers that the fixed pattern misses, and people's
names, which a gazetteer of given names proposes. A format, a gazetteer and a
context labeler vote on each for or against or abstain;
expectation-maximisation over the counts of their votes estimates how reliable
each labeler is for a kind; and a logistic span classifier trained on the
resulting probabilities decides, also where labelers abstain.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret", "local_phone", "name")
SPANS = "array<struct<kind:string,start:int,end:int>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive repeats keep each pattern linear in the length of the text.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CANDIDATES = {
    "secret": re.compile(r"""(?<=["'=: ])(?=[A-Za-z0-9+/_=-]*[0-9])(?=[A-Za-z0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}+(?![A-Za-z0-9])"""),
    "local_phone": re.compile(r"(?<![0-9A-Za-z+.-])\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z-])"),
}
# Common given names of English, French, German and Spanish speakers.
GIVEN_NAMES = frozenset("""
Alexander Alice Amelia Andrea Andrew Angela Anna Anne Anthony Antonio Barbara Beatriz Benjamin Bernard Brian Camille Carlos Carmen
Carol Caroline Catherine Charles Charlotte Christian Christine Christopher Claire Claudia Daniel David Deborah Diego Dieter Dominique
Dorothy Edward Elena Elizabeth Emily Emma Eric Fernando Florian François Françoise Frank Gabriel George Gerhard Günther Hannah Heinrich
Helen Helga Henry Isabel Isabelle Jacques Jakob James Javier Jean Jennifer Jessica Joan John Jonas Jorge Joseph José Juan Julia Jürgen
Karen Karl Katharina Kevin Klaus Laura Laurent Linda Lisa Louis Lucía Luis Manuel Margaret Maria Marie Mario Mark Martin Mary María
Matthew Matthias Michael Michel Miguel Monika Nancy Nathalie Nicholas Nicolas Olivier Pablo Patricia Patrick Paul Pedro Peter Philippe
Pierre Rachel Rafael Rebecca Richard Robert Rosa Sabine Samuel Sandra Sarah Sebastian Sofia Sophie Stefan Stephen Steven Susan Sylvie
Teresa Thomas Timothy Ursula Uwe Victoria Virginie William Wolfgang
""".split())
# Beginnings of access keys and tokens, as their issuers document them.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "eyJ", "ghp_", "gho_", "ghs_", "glpat-", "npm_", "pypi-", "sk_live_", "sk_test_", "xoxb-", "xoxp-")
# Area codes of North American numbers that companies publish.
_TOLL_FREE = frozenset(("800", "833", "844", "855", "866", "877", "888"))
# Words after a given name that make it the name of a place or an institution.
_PLACES = frozenset("""Airport Avenue Award Bay Beach Boulevard Bridge Castle Cathedral Church City College County Falls Foundation Hall
Hospital Hotel House Institute Island Lake Library Memorial Museum Park Platz Prize River Road School Square Station Street Strasse
Straße Theatre Tower University""".split())
_TITLES = frozenset("Dr Don Doña Frau Herr Madame Miss Monsieur Mr Mrs Ms Prof Professor Señor Señora Sir".split())
# Words before a span that speak for it or against it.
_FOR = {"secret": {"token", "key", "secret", "password", "passwd", "pwd", "bearer", "auth", "credential"},
        "local_phone": {"phone", "tel", "telephone", "call", "fax", "mobile", "cell", "contact"},
        "name": {"attn", "author", "by", "contact", "dear", "from", "hi", "name", "signed", *(t.lower() for t in _TITLES)}}
_AGAINST = {"version", "isbn", "issn", "license", "commit", "sha", "md5", "checksum", "page", "figure", "id", "order", "ref"}
_CAPITALISED = re.compile(r"(?<!\w)[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+(?:[ -][A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+)++(?!\w)")
_PART = re.compile(r"[^ -]+")
# Words directly before a span that a person's name hardly ever follows.
_BEFORE_PLACES = {"a", "along", "an", "at", "der", "die", "el", "im", "in", "la", "le", "near", "the"}
_COUNTRY = re.compile(r"\+[0-9]{1,3} ?$")
_WORD = re.compile(r"[a-z0-9]+")
_LONG_WORD = re.compile(r"[a-z]{10}")  # random keys hardly ever have one
_AROUND = 32


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    twice = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the fixed patterns, by kind, then start."""
    out, cursor = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > cursor and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            cursor = m.end()
            out.append(("email", start, cursor))
    out += [("ip", *m.span()) for m in _IP.finditer(text)
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups())]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return out


def _names(text: str, given: frozenset[str]) -> Iterator[tuple[int, int, int, int]]:
    """(start, end, format vote, gazetteer vote) of given names with the capitalised word after them."""
    for m in _CAPITALISED.finditer(text):
        words = [(w[0], m.start() + w.start(), m.start() + w.end()) for w in _PART.finditer(m[0])]
        i = 0
        while i < len(words) - 1:
            last = i
            while last < len(words) - 1 and words[last][0] in given:
                last += 1
            if last > i:
                # In a heading or a list of repeats, capitals say nothing.
                around = len(words) - (last - i + 1) - (i > 0 and words[i - 1][0] in _TITLES)
                form = 1 if not around and words[last][0] != words[i][0] else 0
                yield words[i][1], words[last][2], form, 0 if words[last][0] in _PLACES else 1
            i = last + 1


def _disjoint(spans: list[tuple[str, int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that the spans cover, in order."""
    starts, ends = [], []
    for start, end in sorted((a, b) for _, a, b in spans):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def candidates(text: str, taken: list[tuple[str, int, int]], given: frozenset[str] = GIVEN_NAMES) \
        -> list[tuple[str, int, int, tuple[int, ...]]]:
    """Further spans that touch none of ``taken``, with their features: three votes, then size and digits.

    A vote is 1 for, 0 against and 2 for an abstention.
    """
    out = []
    starts, ends = _disjoint(taken)

    def free(start: int, end: int) -> bool:
        i = bisect_right(ends, start)  # the first stretch that ends behind the start
        return i == len(starts) or starts[i] >= end

    def said(kind: str, start: int) -> tuple[str, int]:
        """The text before a span, and what its words say."""
        before = text[max(0, start - _AROUND):start].lower()
        words = set(_WORD.findall(before))
        return before, 1 if words & _FOR[kind] else 0 if words & _AGAINST else 2

    for kind, pattern in _CANDIDATES.items():
        for m in pattern.finditer(text):
            start, end = m.span()
            if not free(start, end):
                continue
            found = m[0]
            before, context = said(kind, start)
            digits = sum(c.isdigit() for c in found) / len(found)
            if kind == "secret":
                form = 1 if 0.1 <= digits <= 0.9 and len(set(found)) >= 8 and not _LONG_WORD.search(found) else 0
                known = 1 if found.startswith(KEY_PREFIXES) else 2
                if context == 2 and not before.endswith(("\"", "'")):
                    context = 1 if before.rstrip().endswith(("=", ":")) else 0
            else:
                form = 1 if len({c for c in found if not c.isdigit()} - set("() ")) <= 1 else 0
                known = 0 if found.lstrip("(")[:3] in _TOLL_FREE else 2
                if context == 2:
                    context = 1 if _COUNTRY.search(before) else 0 if before.rstrip()[-1:].isdigit() else 2
            out.append((kind, start, end, (form, known, context, min(len(found) // 8, 8), int(digits * 4))))
    for start, end, form, known in _names(text, given):
        if free(start, end):
            before, context = said("name", start)
            if form == 0 or before.rstrip().rpartition(" ")[2] in _BEFORE_PLACES:
                context = 0
            out.append(("name", start, end, (form, known, context, min((end - start) // 8, 8), 0)))
    return out


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns: P(vote | class, vote cast) per labeler, and each pattern's P(personal).

    Starts from the majority of the votes cast; abstentions say nothing. One
    made-up span per outcome keeps probabilities off zero and one.
    """
    cast = votes != 2
    share = ((votes == 1).sum(1) + 0.5) / (cast.sum(1) + 1)
    seen = votes[:, :, None] == np.arange(2)  # pattern, labeler, vote
    for _ in range(rounds):
        weight = np.stack([1 - share, share]) * counts
        rates = np.einsum("cp,plv->clv", weight, seen) + 1
        rates /= rates.sum(2, keepdims=True)
        prior = (weight.sum(1) + 1) / (weight.sum() + 2)
        score = np.log(prior)[:, None] + np.einsum("plv,clv->cp", seen, np.log(rates))
        share = 1 / (1 + np.exp(np.clip(score[0] - score[1], -50, 50)))
    return rates, share


_CLASSIFIED = (*_CANDIDATES, "name")


def _inputs(kind: str, features: tuple[int, ...]) -> list[float]:
    """What the span classifier sees: the votes within the span's kind, then size and digits."""
    *votes, size, digits = features
    seen = [1.0, *(float(v == x) for v in votes for x in (0, 1)), size / 8, digits / 4]
    return [x * (kind == k) for k in _CLASSIFIED for x in seen]


def train(docs: DataFrame, steps: int = 500, given: frozenset[str] = GIVEN_NAMES) -> list[float]:
    """Weights of the span classifier, from the candidates of all documents (text).

    Each kind has reliabilities and weights of its own, so that a frequent kind doesn't outvote a rare one.

    Only counts by kind and features reach the driver; there are at most a few thousand of these.
    """
    @F.pandas_udf("array<struct<kind:string,features:array<int>>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[(k, list(f)) for k, _, _, f in candidates(t or "", pattern_spans(t or ""), given)] for t in texts])

    rows = docs.select(F.explode(found("text")).alias("c")).groupBy("c.kind", "c.features").count().orderBy("kind", "features").collect()
    if not rows:
        return []
    share, weight = np.zeros(len(rows)), np.zeros(len(rows))
    for kind in {r.kind for r in rows}:
        of = [i for i, r in enumerate(rows) if r.kind == kind]
        counts = np.array([rows[i]["count"] for i in of], float)
        share[of] = reliabilities(np.array([rows[i].features[:3] for i in of]), counts)[1]
        weight[of] = counts / counts.sum()
    x = np.array([_inputs(r.kind, r.features) for r in rows], float)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        w += ((share - 1 / (1 + np.exp(-x @ w))) * weight) @ x
    return w.tolist()


def finder(weights: list[float], least: float = 0.5, given: frozenset[str] = GIVEN_NAMES) -> Callable[[str | None], list[tuple[str, int, int]]]:
    """A function that gives all spans of a text, by kind as in ``KINDS``, then start."""
    def spans(text: str | None) -> list[tuple[str, int, int]]:
        fixed = pattern_spans(text or "")
        return fixed + [(kind, a, b) for kind, a, b, f in (candidates(text or "", fixed, given) if weights else ())
                        if 1 / (1 + np.exp(-np.dot(weights, _inputs(kind, f)))) >= least]
    return spans


def find_personal_data(docs: DataFrame, given: frozenset[str] = GIVEN_NAMES) -> DataFrame:
    """(doc_id, spans) of every document (doc_id, text); a null text has none.

    ``given`` is the gazetteer of given names; it goes to every worker.

    ``spans`` holds (kind, start, end) in code points, by kind as in ``KINDS``, then start.
    """
    weights = train(docs, given=given)

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series(list(map(finder(weights, given=given), texts)))

    return docs.select("doc_id", spans("text").alias("spans"))


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first stands."""
    out, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= cursor:
            out += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*out, text[cursor:]]) if out else text


def masked(docs: DataFrame, given: frozenset[str] = GIVEN_NAMES) -> DataFrame:
    """Documents with personal data masked in ``text``, all else as it is."""
    weights = train(docs, given=given)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        spans = finder(weights, given=given)
        return pd.Series([mask(t, spans(t)) for t in texts], dtype=object)

    return docs.withColumn("text", clean("text"))
