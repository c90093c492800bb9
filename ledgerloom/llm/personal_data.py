"""Personal data in texts: fixed rules, and further spans that weakly supervised labelers agree on.

E-mail and IP addresses, card and phone numbers follow fixed rules and are always reported.
Further candidates, credentials and names with a title, have no reliable rule.  Four
labelers vote on every span: its format, gazetteers, words in front of it that announce
personal data, and words that rule it out.  Expectation-maximisation estimates how reliable each labeler is
from the votes alone, on the counts of all vote patterns in the corpus.  The resulting
soft labels train a span classifier over votes and shape, which decides on the further candidates.

Everything runs as SQL expressions; only the counts of vote patterns, whose number is
fixed by the labelers, reach the driver.  Positions count code points, ends are exclusive.
Null and empty texts have no spans.  Every row gets its own result, repeated rows included.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored

MARK, OTHER = "\x01", "\x02"
CONTEXT = 32
TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra"
#: Kinds in the order of their spans.  A match begins at the start of a run of its characters or where the
#: last match ended, so that no run is tried from each of its characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{16,}+",
    "name": rf"(?<![\p{{L}}])(?:{TITLES})\.?\x20\p{{Lu}}\p{{L}}++(?:\x20\p{{Lu}}\p{{L}}++)?",
}
BASE = ("email", "ip", "card", "phone")
#: A character that every match of the kind contains, to pass over texts without one.
NEEDS = {"email": "@", "phone": "+"}
GAZETTEER = {
    "email": r"\.(com|org|net|edu|gov|info|de|fr|es|uk|eu|io)$",
    "ip": r"^(?!0|10\.|127\.|255\.)",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^\+(1|7|33|34|39|44|49|55|61|81|86|91)",
    "secret": r"^(AKIA|ASIA|ghp_|gho_|sk-|sk_live|xox[abp]-|glpat-)",
    "name": r"(?i)\b(anna|maria|john|james|mary|peter|thomas|paul|julia|laura|jean|marie|pierre|hans|klaus|carlos|jose|ana|luis)\b",
}
ANNOUNCES = {
    "email": r"(?i)(e-?mail|contact|write to|kontakt|correo)",
    "ip": r"(?i)(\bip\b|address|host|server|client)",
    "card": r"(?i)(card|visa|master|karte|carte|tarjeta|payment)",
    "phone": r"(?i)(phone|tel|call|mobile|fax|whatsapp)",
    "secret": r"(?i)(token|passw(or)?d|secret|api.?key|credential|auth)",
    "name": r"(?i)(patient|customer|contact|signed|dear|kunde|client|cliente)",
}
RULES_OUT = r"(?i)(version|licen[cs]e|isbn|issn|doi|commit|sha-?\d*|md5|uuid|checksum|example)\W*\w*\W*$"
LABELERS = ("format", "gazetteer", "announced", "not_ruled_out")
FEATURES = (*LABELERS, "kind", "size", "digits")


def luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 1, c.cast("int") * 2 - F.when(c > "4", 9).otherwise(0)).otherwise(c.cast("int")))
    return F.aggregate(F.filter(values, lambda v: v.isNotNull()), F.lit(0), lambda a, v: a + v) % 10 == 0


def well_formed(kind: Column, match: Column) -> Column:
    """Whether a match keeps the further rules of its kind."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    n = F.length(digits)
    card = F.when(n.between(12, 19), luhn(digits)).otherwise(False)
    return (F.when(kind == "email", True)
            .when(kind == "ip", match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(?:\.|$)){4}$"))
            .when(kind == "card", card)
            .when(kind == "phone", n.between(9, 15))
            .when(kind == "secret", (F.length(match) >= 20) & (n >= 4) & match.rlike("[A-Za-z]"))
            .otherwise(match.rlike(r"\x20\p{L}+\x20\p{L}+$")))


def cut_at_matches(text: Column, kind: str) -> Column:
    """The text cut before and after each match: sizes, matches, and the ends of what lies before them."""
    marked = F.regexp_replace(text, F.lit(PATTERNS[kind]), F.lit(f"{MARK}$0{MARK}"))
    if kind in NEEDS:
        marked = F.when(text.contains(NEEDS[kind]), marked).otherwise(text)
    return F.transform(F.split(marked, MARK), lambda p, i: F.struct(
        F.length(p).alias("n"), F.when(i % 2 == 1, p).alias("match"), F.when(i % 2 == 0, F.right(p, F.lit(CONTEXT))).alias("tail")))


def candidates(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """All rows with a number each, and all matches of all kinds with their place and votes."""
    text = F.replace(F.coalesce(F.col(text_col), F.lit("")), F.lit(MARK), F.lit(OTHER))
    cuts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).select(
        "doc_id", F.monotonically_increasing_id().alias("row"), *[cut_at_matches(F.col("text"), k).alias(k) for k in PATTERNS])
    cuts = stored(cuts, "matches")
    found = None
    for kind in PATTERNS:
        one = cuts.filter(F.size(kind) > 1).select("row", F.lit(kind).alias("kind"), F.posexplode(kind).alias("at", "cut"))
        found = one if found is None else found.unionByName(one)
    in_text = Window.partitionBy("row", "kind").orderBy("at")
    placed = found.select("row", "kind", "cut.match", F.sum("cut.n").over(in_text).alias("end"), "cut.n", F.lag("cut.tail").over(in_text).alias("before"))
    kind, match, before = F.col("kind"), F.col("match"), F.col("before")

    def says(patterns: dict[str, str], text: Column) -> Column:
        by_kind = F.lit(False)
        for k, p in patterns.items():
            by_kind = F.when(kind == k, text.rlike(p)).otherwise(by_kind)
        return by_kind

    shape = (F.length(F.regexp_replace(match, "[^0-9]", "")) * 4 / F.col("n")).cast("int")
    return cuts.select("doc_id", "row"), placed.filter("match is not null").select(
        "row", "kind", (F.col("end") - F.col("n")).alias("start"), "end", well_formed(kind, match).cast("int").alias("format"),
        says(GAZETTEER, match).cast("int").alias("gazetteer"), says(ANNOUNCES, before).cast("int").alias("announced"),
        (~before.rlike(RULES_OUT)).cast("int").alias("not_ruled_out"), F.least(F.col("n") / 8, F.lit(5)).cast("int").alias("size"), shape.alias("digits"))


def label_patterns(patterns: list[dict], rounds: int = 50) -> list[float]:
    """Probability that the spans of each vote pattern are personal data, by expectation-maximisation.

    ``patterns`` have a ``kind``, a 0/1 vote per labeler and a ``count``.  The share of personal data is
    estimated per kind, a labeler's reliability over all kinds.
    """
    belief = [0.1 + 0.8 * sum(p[v] for v in LABELERS) / len(LABELERS) for p in patterns]
    for _ in range(rounds):
        yes = sum(b * p["count"] for b, p in zip(belief, patterns))
        no = sum((1 - b) * p["count"] for b, p in zip(belief, patterns))
        hit = {v: (sum(b * p["count"] for b, p in zip(belief, patterns) if p[v]) + 2) / (yes + 3) for v in LABELERS}
        false = {v: (sum((1 - b) * p["count"] for b, p in zip(belief, patterns) if p[v]) + 1) / (no + 3) for v in LABELERS}
        share = {}
        for k in {p["kind"] for p in patterns}:
            own = [(b, p["count"]) for b, p in zip(belief, patterns) if p["kind"] == k]
            share[k] = (sum(b * n for b, n in own) + 1) / (sum(n for _, n in own) + 2)
        belief = []
        for p in patterns:
            odds = log(share[p["kind"]] / (1 - share[p["kind"]]))
            for v in LABELERS:
                odds += log(hit[v] / false[v]) if p[v] else log((1 - hit[v]) / (1 - false[v]))
            belief.append(1 / (1 + exp(-max(-30.0, min(30.0, odds)))))
    return belief


def train_classifier(patterns: list[dict], belief: list[float]) -> dict[str, dict]:
    """Log-odds per feature value, from soft labels."""
    yes = sum(b * p["count"] for b, p in zip(belief, patterns)) + 1
    no = sum((1 - b) * p["count"] for b, p in zip(belief, patterns)) + 1
    weights: dict[str, dict] = {"": {"": log(yes / no)}}
    for f in FEATURES:
        weights[f] = {}
        for value in {p[f] for p in patterns}:
            own = [(b, p["count"]) for b, p in zip(belief, patterns) if p[f] == value]
            weights[f][value] = log((sum(b * n for b, n in own) + 1) / yes) - log((sum((1 - b) * n for b, n in own) + 1) / no)
    return weights


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its ``doc_id`` and ``spans`` (kind, start, end, base) by start, then kind."""
    rows, votes = candidates(docs, id_col, text_col)
    votes = stored(votes, "votes")
    patterns = [r.asDict() for r in votes.groupBy(*FEATURES).count().collect()]  # at most kinds x votes x shapes
    weights = train_classifier(patterns, label_patterns(patterns))
    odds = F.lit(weights[""][""])
    for f in FEATURES:
        for value, w in weights[f].items():
            odds = odds + F.when(F.col(f) == value, w).otherwise(0.0)
    base = F.col("kind").isin(*BASE)
    kept = votes.filter(F.when(base, F.col("format") == 1).otherwise(odds > 0))
    order = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind")).cast("int")
    span = F.struct(F.col("start").cast("long").alias("start"), order.alias("order"), F.col("end").cast("long").alias("end"), "kind", base.alias("base"))
    by_row = kept.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    none = F.expr("cast(array() as array<struct<start:bigint,order:int,end:bigint,kind:string,base:boolean>>)")
    return rows.join(by_row, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def redact(text: Column, spans: Column, sign: str = "[private]") -> Column:
    """The text with every span, overlapping ones together, replaced by ``sign``."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    done = F.aggregate(spans, start, lambda a, s: F.struct(
        F.greatest(a.at, s.end).alias("at"),
        F.when(s.start < a.at, a.out).otherwise(F.concat(a.out, F.substr(text, (a.at + 1).cast("int"), (s.start - a.at).cast("int")), F.lit(sign))).alias("out")))
    return F.concat(done["out"], F.substr(text, (done["at"] + 1).cast("int")))
