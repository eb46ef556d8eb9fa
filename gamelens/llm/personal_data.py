"""Personal data in whole texts: fixed patterns plus weakly supervised numbers.

E-mail addresses, IP addresses, payment cards and phone numbers follow strict
patterns and checks. Other long numbers may be personal too, but no single rule
tells. Items that stand side by side run together in these patterns; cards and
phone numbers among them are found by their layout. For what is left, four
labelers look at each number: a regular expression for its shape, a checksum, a
gazetteer of card issuers' number ranges, and cue words in the text before it.
They also vote on the cards that the patterns found, and these patterns count as
a fifth labeler, so that expectation-maximisation over the counts of vote patterns
sees clear cases. It estimates how reliable each labeler is, without hand-made labels, and
its estimates train a logistic classifier, which decides on the other numbers. All work on rows is done by SQL
functions; the driver only sees the counts of at most 162 vote patterns.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelens.llm.words import let

KINDS = ("email", "ip", "card", "phone", "number")

# The possessive forms match the same text as their plain forms, but neither
# recurse nor try a long run again from each of its characters.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?:(?<![0-9])|\G)[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NUMBER = r"(?:(?<![0-9])|\G)[0-9](?:[\x20-]?[0-9]){8,}+"

# Written layouts of one card inside a longer run of digits, and the places where one may begin.
CARD_LAYOUTS = (r"[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])", r"[0-9]{4}([\x20-]?)[0-9]{6}\1[0-9]{5}(?![0-9])",
                r"[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}\1[0-9]{3}(?![0-9])", r"[0-9]{13,19}(?![0-9])")
CARD_START = r"(?<![0-9])(?=[0-9]{4}[\x20-]?[0-9]{4,6}[\x20-]?[0-9]{4})"
LONGEST_CARD = 24
PHONE_BEFORE_IP = r"\+[0-9][\x20().0-9-]*?[0-9](?=[\x20()-]+[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]))"

BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# Ranges of first digits by issuer: Visa, Mastercard (two), American Express (two), Discover (three),
# Diners Club (three), JCB, UnionPay and Maestro (three).
ISSUER_RANGES = ((4, 4), (51, 55), (2221, 2720), (34, 34), (37, 37), (6011, 6011), (644, 649), (65, 65),
                 (300, 305), (36, 36), (38, 39), (3528, 3589), (62, 62), (50, 50), (56, 58), (67, 67))
CUES = r"\b(?:card|visa|account|konto|cuenta|compte|iban|phone|tel|mobile|call|fax|contact|passport|ssn|id)\b"
OTHER_CUES = r"\b(?:version|isbn|issn|page|order|article|chapter|license|commit|build|serial)\b"
CONTEXT_CHARS = 40
VOTES = ("shape", "checksum", "issuer", "context", "pattern")
EMPTY_SPANS = "array<struct<kind:int,start:int,end:int>>"


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The checksum of payment card numbers."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place + 1, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(place % 2 == 1, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def has_issuer(digits: Column) -> Column:
    """Whether a number lies in the range of a card issuer."""
    starts = (F.substring(digits, 1, len(str(low))).try_cast("int").between(low, high) for low, high in ISSUER_RANGES)
    return F.coalesce(reduce(lambda a, b: a | b, starts), F.lit(False))


def is_card(text: Column) -> Column:
    return let(digits_of(text), lambda digits: F.when(
        F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False))


def spans_of(text: Column, kind: str, pattern: str, valid, hint: str) -> Column:
    """All matches of a pattern that are ``valid``, as positions in code points.

    Splitting at the same pattern gives the text between matches, whose lengths
    add up to the positions. Texts without ``hint`` are not searched.
    """
    def locate(pieces: Column) -> Column:
        def step(found: Column, piece: Column) -> Column:
            start = found["at"] + piece["gap"]
            end = start + piece["size"]
            span = F.struct(F.lit(KINDS.index(kind)).alias("kind"), start.alias("start"), end.alias("end"))
            return F.struct(end.alias("at"), F.when(piece["valid"], F.concat(found["spans"], F.array(span)))
                            .otherwise(found["spans"]).alias("spans"))

        return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), F.array().cast(EMPTY_SPANS).alias("spans")),
                           step)["spans"]

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), F.coalesce(F.length(match), F.lit(0)).alias("size"),
        F.coalesce(valid(match), F.lit(False)).alias("valid")))
    return F.when(text.rlike(hint), locate(pieces)).otherwise(F.array().cast(EMPTY_SPANS))


def base_spans(text: Column) -> Column:
    """E-mail, IP, card and phone spans, in this order and by position."""
    parts = [
        F.when(F.contains(text, F.lit("@")), spans_of(text, "email", EMAIL, lambda m: m.isNotNull(), "@"))
        .otherwise(F.array().cast(EMPTY_SPANS)),
        spans_of(text, "ip", IP, lambda m: m.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), r"[0-9]\.[0-9]"),
        spans_of(text, "card", CARD, is_card, "[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]"),
        F.when(F.contains(text, F.lit("+")), spans_of(
            text, "phone", PHONE, lambda m: F.length(digits_of(m)).between(9, 15), r"\+[0-9]"))
        .otherwise(F.array().cast(EMPTY_SPANS))]
    return F.concat(*parts)


def apart_from(spans: Column, others: Column) -> Column:
    """The spans that touch none of the others."""
    return F.filter(spans, lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))


def neighbour_spans(text: Column, base: Column) -> Column:
    """Cards and phone numbers that the base patterns miss beside another number.

    A card must have a usual layout, an issuer's prefix and a right checksum.
    """
    # The places have no width, so that one card may begin inside another candidate;
    # the space in front keeps the first of them in line with its gap.
    places = spans_of(F.concat(F.lit(" "), text), "number", CARD_START, lambda m: m.isNotNull(), CARD_START)

    def card_at(place: Column) -> Column:
        written = F.substring(text, place["start"], F.lit(LONGEST_CARD))
        sizes = []
        for layout in CARD_LAYOUTS:
            found = F.regexp_extract(written, f"^{layout}", 0)
            sizes.append(F.when(has_issuer(digits_of(found)) & is_card(found), F.length(found)))
        return F.struct(place["kind"].alias("kind"), (place["start"] - 1).alias("start"),
                        (place["start"] - 1 + F.coalesce(*sizes, F.lit(0))).alias("end"))

    cards = F.filter(F.transform(places, card_at), lambda s: s["end"] > s["start"])
    phones = spans_of(text, "number", PHONE_BEFORE_IP, lambda m: F.length(digits_of(m)).between(9, 15), r"\+[0-9]")
    return apart_from(F.concat(cards, phones), base)


def other_numbers(text: Column, base: Column) -> Column:
    """Spans of 9 to 19 digits that touch no base span, with the labelers' votes."""
    return with_votes(text, apart_from(spans_of(text, "number", NUMBER, lambda m: F.length(digits_of(m)).between(9, 19),
                                                "[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]"), base), -1)


def with_votes(text: Column, spans: Column, pattern: int) -> Column:
    """Spans of numbers with what each labeler says: 1 for personal data, -1 against, 0 for no opinion."""
    def vote(span: Column) -> Column:
        written = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        first = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.lower(F.substring(text, first + 1, span["start"] - first))
        choose = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
        return let(digits_of(written), lambda digits: F.struct(
            span["start"].alias("start"), span["end"].alias("end"),
            choose(written.rlike(r"^(?:[0-9]{15,16}|[0-9]{3,4}(?:[ -][0-9]{3,4}){2,4})$"), F.length(digits) > 16).alias("shape"),
            choose(passes_luhn(digits), F.length(digits) >= 13).alias("checksum"),
            choose(has_issuer(digits), F.length(digits) >= 13).alias("issuer"),
            choose(before.rlike(CUES), before.rlike(OTHER_CUES)).alias("context"),
            F.lit(pattern).alias("pattern")))

    return F.transform(spans, vote)


@dataclass(frozen=True)
class SpanModel:
    """Weights of the final classifier: one for each labeler's vote value."""
    bias: float
    weights: dict[tuple[str, int], float]

    def accepts(self, votes: Column) -> Column:
        """Whether a number with these votes is personal data."""
        score = F.lit(self.bias)
        for name in VOTES:
            score = score + F.when(votes[name] == 1, self.weights[name, 1]).when(
                votes[name] == -1, self.weights[name, -1]).otherwise(0.0)
        return score > 0


def estimate_chances(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The chance of each vote pattern to be personal data.

    Votes are taken as independent given the truth. The first guess trusts all
    labelers alike; each round re-estimates their reliabilities. A labeler's
    vote may become weak evidence, but never count against its own meaning.
    """
    chance = {votes: 1 / (1 + math.exp(-sum(votes))) for votes in counts}
    for _ in range(rounds):
        total = sum(counts.values())
        prior = (sum(n * chance[v] for v, n in counts.items()) + 1) / (total + 2)
        odds: dict[tuple[int, int], float] = {}
        for place in range(len(VOTES)):
            for value in (-1, 0, 1):
                yes = sum(n * chance[v] for v, n in counts.items() if v[place] == value) + 1
                no = sum(n * (1 - chance[v]) for v, n in counts.items() if v[place] == value) + 1
                ratio = math.log(yes / (total * prior + 3)) - math.log(no / (total * (1 - prior) + 3))
                odds[place, value] = max(ratio, 0.0) if value == 1 else min(ratio, 0.0) if value == -1 else 0.0
        start = math.log(prior) - math.log1p(-prior)
        chance = {v: 1 / (1 + math.exp(-min(30, max(-30, start + sum(odds[i, x] for i, x in enumerate(v))))))
                  for v in counts}
    return chance


def train_classifier(counts: dict[tuple[int, ...], int], steps: int = 400, rate: float = 0.5) -> SpanModel:
    """Logistic regression on the estimated chances of the vote patterns."""
    chance = estimate_chances(counts)
    names = [(place, value) for place in range(len(VOTES)) for value in (-1, 1)]
    weights, bias = dict.fromkeys(names, 0.0), -1.0
    total = max(1, sum(counts.values()))
    for _ in range(steps if counts else 0):
        slope, level = dict.fromkeys(names, 0.0), 0.0
        for votes, n in counts.items():
            active = [(i, x) for i, x in enumerate(votes) if x]
            error = n / total * (1 / (1 + math.exp(-bias - sum(weights[a] for a in active))) - chance[votes])
            level += error
            for a in active:
                slope[a] += error
        bias -= rate * level
        for a in names:
            weights[a] -= rate * (slope[a] + 1e-4 * weights[a])
    return SpanModel(bias, {(VOTES[i], x): w for (i, x), w in weights.items()})


def fit_span_model(docs: DataFrame, text_column: str = "text") -> SpanModel:
    """Count the vote patterns of all cards and other numbers in ``docs`` and train on them."""
    text = F.col(text_column)
    numbers = docs.where(text.rlike("[0-9](?:[ -]?[0-9]){8}")).select(
        F.explode_outer(let(base_spans(text), lambda base: F.concat(other_numbers(text, base), with_votes(
            text, F.filter(base, lambda span: span["kind"] == KINDS.index("card")), 1)))).alias("votes"))
    rows = numbers.where("votes IS NOT NULL").groupBy(*(f"votes.{v}" for v in VOTES)).agg(F.count("*").alias("n")).collect()
    return train_classifier({tuple(r[v] for v in VOTES): r["n"] for r in rows})


def personal_spans(text: Column, model: SpanModel) -> Column:
    """All spans ``kind, start, end`` of a text, by kind and then by position."""
    def with_numbers(base: Column) -> Column:
        return let(neighbour_spans(text, base), lambda beside: F.concat(base, F.array_sort(F.concat(beside, F.transform(
            F.filter(other_numbers(text, F.concat(base, beside)), model.accepts), lambda s: F.struct(
                F.lit(KINDS.index("number")).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))))))

    return F.when(text.rlike("[0-9@]"), let(base_spans(text), with_numbers)).otherwise(F.array().cast(EMPTY_SPANS))


def write_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, model: SpanModel, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """``id_column, found``: the spans of every text (null or empty: none).

    Repeated rows and null ids give one row each; other columns are not read.
    """
    return docs.select(F.col(id_column), personal_spans(F.coalesce(F.col(text_column), F.lit("")), model).alias("found"))


def mask_personal_data(text: Column, model: SpanModel) -> Column:
    """The text with each span replaced by its kind in brackets.

    Where spans overlap, the first one names the replaced part. Null stays null.
    """
    names = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))

    def replace(spans: Column) -> Column:
        def step(done: Column, span: Column) -> Column:
            apart = span["start"] >= done["at"]
            kept = F.substring(text, done["at"] + 1, span["start"] - done["at"])
            return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                            F.when(apart, F.concat(done["text"], kept, F.get(names, span["kind"])))
                            .otherwise(done["text"]).alias("text"))

        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
        return F.when(F.size(spans) == 0, text).otherwise(let(
            F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step),
            lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))))

    return F.when(text.isNotNull(), let(personal_spans(text, model), replace))
