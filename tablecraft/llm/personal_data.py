"""Personal data in texts: exact patterns, and a semi-Markov conditional random field for what they miss."""

from __future__ import annotations

import random
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.batches import derive
from tablecraft.session import read_table

#: Kinds in the order of results. The patterns find the first four; the model may find all.
KINDS = ("email", "ip", "card", "phone", "secret")

#: Local parts are tried only where a run of their characters starts, so that long runs cost linear time.
_LOCAL = r"[A-Za-z0-9._%+-]"
_ADDRESS = _LOCAL + r"++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
EMAIL, EMAIL_AT_START = re.compile(_ADDRESS), re.compile(f"(?<!{_LOCAL}){_ADDRESS}")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]")
TOKEN = re.compile(r"\S+")
WORD = re.compile(r"\w")
EDGES = re.compile(r"^[^\w+(]*(.*?)[^\w)]*$", re.S)
HEX_RUN = re.compile(r"[0-9A-Fa-f]{24,}")
LONG_RUN = re.compile(r"[A-Za-z0-9_-]{20,}")
SEPARATED_DIGITS = re.compile(r"[0-9 -]+")

#: Tokens that a span of the model may have.
SPAN_TOKENS = 4


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(v * 2 - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str):
    at = 0
    while m := EMAIL.match(text, at) or EMAIL_AT_START.search(text, at):
        yield m
        at = m.end()


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by kind, then start; leftmost matches that do not overlap within a kind."""
    found = [("email", *m.span()) for m in _emails(text)] if "@" in text else []
    if not re.search("[0-9]", text):
        return found
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


#: What a whole span is like; each of them is a feature for every kind.
FEATURES = (
    "always", "address", "several tokens", "four numbers", "numbers to 255", "plus", "9 to 15 digits", "13 to 19 digits",
    "check digit", "digits and separators", "letters", "long hexadecimal", "long mixed run", "follows a sign", "other digits", "ragged ends",
)


def span_features(span: str, tokens: int, before: str) -> list[int]:
    """Indices of the ``FEATURES`` that hold for a span of so many tokens after the token ``before``."""
    core = EDGES.match(span)[1]
    digits = _digits(core)
    n, numbers = len(digits), core.split(".")
    four = len(numbers) == 4 and all(p.isascii() and p.isdigit() for p in numbers)
    run = LONG_RUN.search(core)
    plain = bool(SEPARATED_DIGITS.fullmatch(core))
    holds = (
        True,
        "@" in core and bool(EMAIL.fullmatch(core)),
        tokens > 1,
        four,
        four and all(len(p) <= 3 and int(p) <= 255 for p in numbers),
        core.startswith("+"),
        9 <= n <= 15,
        13 <= n <= 19,
        plain and 13 <= n <= 19 and luhn(digits),
        plain,
        any(c.isalpha() for c in core),
        bool(HEX_RUN.search(core)),
        bool(run) and any(c.isdigit() for c in run[0]) and any(c.isalpha() for c in run[0]),
        before.endswith(("=", ":")),
        0 < n < 9 or n > 19,
        any(not TELLING.search(t) for t in (core.split() or [core])[:: max(1, len(core.split()) - 1)]),
    )
    return [i for i, x in enumerate(holds) if x]


def _candidates(line: str, tokens: list[tuple[int, int]]) -> list[tuple[int, int, list[int]]]:
    """(first token, token after the last, features) of spans that hold a digit or an @ in their first and last token."""
    telling = [bool(TELLING.search(line, a, b)) for a, b in tokens]
    found = []
    for i, first in enumerate(telling):
        if first:
            before = line[slice(*tokens[i - 1])] if i else ""
            for j in range(i, min(i + SPAN_TOKENS, len(tokens))):
                if telling[j]:
                    found.append((i, j + 1, span_features(line[tokens[i][0] : tokens[j][1]], j + 1 - i, before)))
    return found


def best_spans(count: int, candidates: list[tuple[int, int, list[int]]], weights: np.ndarray) -> list[tuple[int, int, int]]:
    """The best-scoring set of disjoint (kind, first token, token after the last), by dynamic programming."""
    ending: dict[int, list[tuple[int, float, int]]] = {}
    for i, j, features in candidates:
        scores = weights[:, features].sum(1)
        ending.setdefault(j, []).append((i, float(scores.max()), int(scores.argmax())))
    best, back = [0.0] * (count + 1), [None] * (count + 1)
    for j in range(1, count + 1):
        best[j] = best[j - 1]
        for i, score, kind in ending.get(j, ()):
            if best[i] + score > best[j]:
                best[j], back[j] = best[i] + score, (kind, i, j)
    out, j = [], count
    while j:
        if back[j]:
            out.append(back[j])
            j = back[j][1]
        else:
            j -= 1
    return out[::-1]


def _gradient(count: int, candidates, gold: set[tuple[int, int, int]], weights: np.ndarray) -> np.ndarray:
    """Of the log-likelihood of the gold spans, by the forward and backward sums over all segmentations."""
    scores = [weights[:, f].sum(1) for _, _, f in candidates]
    forward, backward = np.full(count + 1, -np.inf), np.full(count + 1, -np.inf)
    forward[0] = backward[count] = 0.0
    for j in range(1, count + 1):
        forward[j] = np.logaddexp.reduce([forward[j - 1], *[forward[i] + x for (i, e, _), s in zip(candidates, scores) if e == j for x in s]])
    for i in range(count - 1, -1, -1):
        backward[i] = np.logaddexp.reduce([backward[i + 1], *[backward[j] + x for (b, j, _), s in zip(candidates, scores) if b == i for x in s]])
    out = np.zeros_like(weights)
    for (i, j, features), s in zip(candidates, scores):
        wanted = np.array([(k, i, j) in gold for k in range(len(KINDS))], float)
        out[:, features] += (wanted - np.exp(forward[i] + s + backward[j] - forward[count]))[:, None]
    return out


def training_lines(count: int, seed: int) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Made-up lines with the spans of their made-up personal data, among numbers that are none."""
    draw = random.Random(seed)
    digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    word = lambda: "".join(draw.choice("abcdefghilmnoprstuv") for _ in range(draw.randint(2, 9)))

    def card(valid: bool) -> str:
        while luhn(number := digits(16)) != valid:
            pass
        return draw.choice([number, " ".join(number[i : i + 4] for i in range(0, 16, 4)), "-".join(number[i : i + 4] for i in range(0, 16, 4))])

    private = {
        "email": lambda: f"{word()}.{word()}{digits(1)}@{word()}.{draw.choice(['com', 'org', 'example.net'])}",
        "ip": lambda: ".".join(str(draw.randint(0, 255)) for _ in range(4)),
        "card": lambda: card(True),
        "phone": lambda: draw.choice([f"+{digits(1)} ({digits(3)}) {digits(3)}-{digits(4)}", f"+{digits(2)} {digits(3)} {digits(7)}", f"+{digits(11)}"]),
        "secret": lambda: draw.choice([f"{draw.getrandbits(160):040x}", f"{draw.getrandbits(128):032x}", "sk_" + "".join(draw.choice("abcdefXYZ0123456789") for _ in range(28))]),
    }
    harmless = [lambda: digits(draw.randint(1, 8)), lambda: f"{digits(1)}.{digits(1)}", lambda: f"{digits(4)}-{digits(2)}-{digits(2)}", lambda: card(False), lambda: f"{digits(3)}.{digits(2)}", lambda: f"{word()}{digits(1)}", lambda: f"@{word()}", lambda: f"{digits(1)}.{digits(1)}.{digits(2)}", lambda: "".join(word() for _ in range(5)), lambda: ".".join(str(draw.randint(300, 999)) for _ in range(4))]
    lines = []
    for _ in range(count):
        line, spans = word(), []
        for _ in range(draw.randint(1, 3)):
            line += "".join(f" {word()}" for _ in range(draw.randint(0, 2)))
            if draw.random() < 0.5:
                kind = draw.choice(KINDS)
                left, right = (draw.choice(["= ", ": "]), "") if kind == "secret" else ("", draw.choice(["", "", ".", ","]))
                if kind == "secret" and draw.random() < 0.5:
                    left, right = left + '"', '"'
                text = private[kind]()
                start = len(line) + 1 + len(left)
                spans.append((kind, start, start + len(text)))
                line += f" {left}{text}{right}"
            else:
                line += f" {draw.choice(harmless)()}{draw.choice(['', '.'])}"
        lines.append((line + f" {word()}", spans))
    return lines


@lru_cache(maxsize=2)
def fit_span_model(lines: int = 500, passes: int = 12, seed: int = 7) -> np.ndarray:
    """Weights of each kind (rows) for the span features, by AdaGrad steps on :func:`training_lines`."""
    examples = []
    for line, spans in training_lines(lines, seed):
        tokens = [m.span() for m in TOKEN.finditer(line)]
        gold = set()
        for kind, a, b in spans:
            inside = [i for i, (x, y) in enumerate(tokens) if x < b and y > a]
            gold.add((KINDS.index(kind), inside[0], inside[-1] + 1))
        examples.append((len(tokens), _candidates(line, tokens), gold))
    weights = np.zeros((len(KINDS), len(FEATURES)))
    squares = np.full_like(weights, 1e-6)
    for _ in range(passes):
        for example in examples:
            step = _gradient(*example, weights) - 1e-4 * weights
            squares += step**2
            weights += 0.5 * step / np.sqrt(squares)
    return weights


def model_spans(text: str, weights: np.ndarray) -> list[tuple[str, int, int]]:
    """Spans that the model finds, line by line, without the punctuation around them."""
    found, at = [], 0
    while m := TELLING.search(text, at):
        start = text.rfind("\n", at, m.start()) + 1 or at
        end = text.find("\n", m.end())
        end = len(text) if end < 0 else end
        line = text[start:end]
        tokens = [t.span() for t in TOKEN.finditer(line)]
        for kind, i, j in best_spans(len(tokens), _candidates(line, tokens), weights):
            core = EDGES.match(line[tokens[i][0] : tokens[j - 1][1]]).span(1)
            found.append((KINDS[kind], start + tokens[i][0] + core[0], start + tokens[i][0] + core[1]))
        at = end + 1
    return found


def _covered(text: str, start: int, end: int, taken: list[tuple[int, int]], k: int) -> bool:
    """Whether the sorted spans ``taken`` from the k-th on leave no more than punctuation and spaces between start and end."""
    while k < len(taken) and taken[k][0] < end:
        if WORD.search(text, start, taken[k][0]):
            return False
        start, k = max(start, taken[k][1]), k + 1
    return not WORD.search(text, start, end)


def personal_spans(text: str | None, weights: np.ndarray) -> list[dict]:
    """The spans of the patterns, and those of the model that reach beyond them; these may overlap."""
    if not text or not TELLING.search(text):
        return []
    exact = pattern_spans(text)
    taken = sorted((a, b) for _, a, b in exact)
    more, k = [], 0
    for kind, a, b in model_spans(text, weights):
        while k < len(taken) and taken[k][1] <= a:
            k += 1
        if a < b and not _covered(text, a, b, taken, k):
            more.append((kind, a, b))
    spans = [(*s, True) for s in exact] + [(*s, False) for s in more]
    return [{"kind": k, "start": a, "end": b, "exact": e} for k, a, b, e in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))]


def find_personal_data(docs: DataFrame, weights: np.ndarray | None = None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``spans``: kind, start, end (in characters, end exclusive) and whether a pattern found it.

    Sorted by kind, then start. Null and empty texts have none. A column ``spans`` is replaced.
    """
    model = fit_span_model() if weights is None else weights
    make = lambda: lambda texts: ([personal_spans(t, model) for t in texts],)
    return derive(docs, ["text"], "spans array<struct<kind:string,start:int,end:int,exact:boolean>>", make, keep)


def _redacted(text: str | None, spans: list[dict]) -> str | None:
    """``text`` with one mark for each run of overlapping spans, of the kind of the first and longest."""
    if not spans:
        return text
    out, at = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= at:
            out += [text[at : s["start"]], f"[{s['kind'].upper()}]"]
        at = max(at, s["end"])
    return "".join([*out, text[at:]])


def redact_personal_data(docs: DataFrame, weights: np.ndarray | None = None) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind, such as ``[EMAIL]``; null texts stay null."""
    model = fit_span_model() if weights is None else weights
    make = lambda: lambda texts: ([_redacted(t, personal_spans(t, model)) for t in texts],)
    return derive(docs, ["text"], "text string", make).select(*[F.col(f"`{c}`") for c in docs.columns])


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of each kind that the patterns find in a document, their digest, and all spans as text."""
    found = find_personal_data(read_table(spark, base_dir, "documents"), keep=["doc_id"])
    exact = F.filter("spans", lambda s: s["exact"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["exact"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[count(k) for k in KINDS[:4]], F.sha2(listed(exact).cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))
