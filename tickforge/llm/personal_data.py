"""Finds personal data: exact formats, and look-alikes that boosted trees judge.

Four formats are certain: e-mail and IP addresses, card numbers that pass their
check digit, and international phone numbers.  Generators propose far more: any
run of digits and separators as a card, phone or IP address, and anything
around an ``@`` as an e-mail address.  What fits no kind (a wrong number of
digits, a date, a version) is surely none.  The rest are look-alikes, which may
be personal data or not.  Gradient-boosted trees see the format and the
surroundings of a proposal, but not what makes a format certain (the check
digit, the plus sign, the strict alphabet), and learn to tell the certain ones
from those that fit no kind.  A threshold for each kind is set so that it keeps
nearly all certain ones kept aside; look-alikes that pass it are redacted too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.tables import id_and_text, public_id, read_table, text_batches
from tickforge.session import stored

KINDS = ("email", "ip", "card", "phone")
# The trees learn from at most about so many proposals, chosen by hash.
TRAINING_ROWS = 50_000
TREES, DEPTH = 8, 4
# The part of the certain spans that a threshold keeps.
KEPT = 0.95

_AT = re.compile("@")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match always takes all digits of its last part, so the next one starts a run of digits.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"\(?[0-9](?:[ ().-]{0,2}[0-9])++")
_ADDRESS = re.compile(r"[^\s<>\"']+")
_DATE = re.compile(r"(?:19|20)[0-9]{2}([-. ])[01]?[0-9]\1[0-3]?[0-9](?![0-9])|[0-3]?[0-9]([-. ])[0-3]?[0-9]\2(?:19|20)[0-9]{2}(?![0-9])")
_VERSION = re.compile(r"[0-9]+(?:\.[0-9]+)*\.[0-9](?:\.[0-9]+)*")
_FIELDS = "row long, first long, last long, kind int, certain boolean, features array<double>"


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _passes_check_digit(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the certain formats, in order; kinds are numbered as in ``KINDS``."""
    spans, free = [], 0
    for at in _AT.finditer(text):
        start = at.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at.end()) if start < at.start() else None
        if domain:
            free = domain.end()
            spans.append((start, 0, free))
        else:
            free = max(free, at.end())
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) < 4 and int(part or 0) <= 255 for part in parts):
            spans.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = _digits(match[0])
        if 12 <= len(digits) <= 19 and _passes_check_digit(digits):
            spans.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match[0])) <= 15:
            spans.append((match.start(), 3, match.end()))
    return sorted(spans)


def _features(text: str, start: int, end: int) -> list[float]:
    """Format and surroundings of a span; a leading plus sign is no part of it."""
    span, before, after = text[start:end], text[max(0, start - 24):start].rstrip("+"), text[end:end + 24]
    groups = [len(part) for part in re.findall("[0-9]+", span)[:6]]
    near = [*before[-1:], *after[:1]]
    return [float(x) for x in (
        end - start, sum(groups), len(groups), *(groups + [0] * 6)[:6], span.count("."), span.count("-"), span.count(" "),
        span.count("("), span.count("@"), sum(c.isalpha() for c in span), sum(c.isspace() for c in near),
        sum(c.isalnum() for c in near), sum(c.isdigit() for c in before), sum(c.isdigit() for c in after),
        sum(c.isalpha() for c in before), sum(c.isalpha() for c in after))]


def _fitting_kinds(span: str) -> list[int]:
    """The kinds that a span without a certain format may still be."""
    if "@" in span:
        name, _, domain = span.strip("@").partition("@")
        return [0] if name[-1:].isalnum() and "@" not in domain and re.search(r"\w\.\w", domain) else []
    digits, parts = _digits(span), re.findall("[0-9]+", span)
    kinds = [1] if len(parts) == 4 and all(len(part) < 4 and int(part) <= 255 for part in parts) else []
    if 12 <= len(digits) <= 19 and _passes_check_digit(digits):
        kinds.append(2)
    if 9 <= len(digits) <= 15 and not _DATE.match(span) and not _VERSION.fullmatch(span):
        kinds.append(3)
    return kinds


def proposals(text: str, certain: list[tuple[int, int, int]]) -> list[tuple[int, int, int, bool | None, list[float]]]:
    """(start, end, kind, whether certain, features) of all that might be personal data.

    A look-alike has None for certain, and what fits no kind has False.  A number
    that only its check digit keeps from being a card is no example for cards,
    as the features do not show the difference.
    """
    found = [(start + (kind == 3), end, kind, True) for start, kind, end in certain]
    taken, reach = [], 0
    for start, _, end in certain:
        if taken and start < reach:
            taken[-1][1] = reach = max(reach, end)
        else:
            taken.append([start, end])
            reach = end
    spans = [(m.start(), m.end(), (1, 2, 3)) for m in _NUMBER.finditer(text) if sum(map(str.isdigit, m[0])) >= 6]
    at = _AT.search(text)
    if at:
        spans += [(m.start(), m.end(), (0,)) for m in _ADDRESS.finditer(text) if "@" in m[0].strip("@")]
    position = 0
    for start, end, kinds in sorted(spans):
        while position < len(taken) and taken[position][1] <= start:
            position += 1
        if position == len(taken) or taken[position][0] >= end:
            fitting = _fitting_kinds(text[start:end])
            if fitting:
                found += [(start, end, kind, None) for kind in fitting]
            else:
                card = 12 <= len(_digits(text[start:end])) <= 19
                found += [(start, end, kind, False) for kind in kinds if kind != 2 or not card]
    return [(*span, [float(span[2]), *_features(text, span[0], span[1])]) for span in found]


def scan_texts(docs: DataFrame) -> DataFrame:
    """(row, doc_id, certain, proposed), one row for each row of ``docs``: spans of each whole text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("first", pa.int64()), ("kind", pa.int32()), ("last", pa.int64())])
        proposal = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("kind", pa.int32()),
                              ("certain", pa.bool_()), ("features", pa.list_(pa.float64()))])
        for batch in text_batches(batches):
            certain = [certain_spans(text) for text in batch.column("text").to_pylist()]
            proposed = [proposals(text, spans) for text, spans in zip(batch.column("text").to_pylist(), certain)]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "certain": pa.array([[dict(zip(("first", "kind", "last"), s)) for s in spans] for spans in certain], pa.list_(span)),
                "proposed": pa.array([[dict(zip(("first", "last", "kind", "certain", "features"), s)) for s in spans]
                                      for spans in proposed], pa.list_(proposal))})

    return id_and_text(docs).mapInArrow(scan, (
        "doc_id long, certain array<struct<first: long, kind: int, last: long>>, proposed array<struct<"
        "first: long, last: long, kind: int, certain: boolean, features: array<double>>>")).withColumn(
        "row", F.monotonically_increasing_id())


def judged_proposals(proposed: DataFrame, kept: float = KEPT) -> DataFrame:
    """(row, first, last, kind) of the look-alikes in ``proposed`` that the trees accept.

    For each kind, the threshold is the highest score that at least ``kept`` of
    the certain spans kept aside reach.  Without certain spans, or without any
    that fit no kind, nothing is accepted.
    """
    nothing = proposed.limit(0).select("row", "first", "last", "kind")
    counts = {row["certain"]: row["count"] for row in proposed.groupBy("certain").count().collect()}
    if len(counts) < 3:
        return nothing
    place = F.pmod(F.xxhash64("row", "first", "kind"), F.lit(1_000_000))
    rows = proposed.withColumn("label", F.col("certain").cast("double")).withColumn("vector", array_to_vector("features"))
    # Both sorts give about as many examples at most, and weigh alike however rare one is.
    used = {sort: min(counts[sort], TRAINING_ROWS / 2) for sort in (True, False)}
    share = F.when(F.col("certain"), used[True] / counts[True]).otherwise(used[False] / counts[False])
    weight = F.when(F.col("certain"), max(1.0, used[False] / used[True])).otherwise(max(1.0, used[True] / used[False]))
    aside = place % 4 == 0
    training = rows.where(F.col("certain").isNotNull() & ~aside & (place < share * 1_000_000)).select(
        "label", "vector", weight.alias("weight"))
    if training.agg(F.count_distinct("label")).first()[0] < 2:
        return nothing
    model = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="weight", maxIter=TREES, maxDepth=DEPTH, seed=1).fit(training)
    scored = stored(model.transform(rows.where("certain is null or certain")).select(
        "row", "first", "last", "kind", "certain", aside.alias("aside"),
        F.floor(vector_to_array("probability")[1] * 100).cast("int").alias("score")), "personal_data")
    tested = scored.where("aside and certain").groupBy("kind", "score").count().collect()
    thresholds = {}
    for kind in {row["kind"] for row in tested}:
        scores = sorted(((row["score"], row["count"]) for row in tested if row["kind"] == kind), reverse=True)
        reached, total = 0, sum(count for _, count in scores)
        for score, count in scores:
            reached += count
            if reached >= kept * total:
                thresholds[kind] = score
                break
    passed = reduce(lambda one, two: one | two, [
        (F.col("kind") == kind) & (F.col("score") >= score) for kind, score in thresholds.items()], F.lit(False))
    best = F.max(F.struct("score", "last", "kind")).alias("best")
    return scored.where(F.col("certain").isNull() & passed).groupBy("row", "first").agg(best).select(
        "row", "first", "best.last", "best.kind")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, certain, spans), one row for each row of ``docs``.

    Both are arrays of (first, kind, last) in order, ``last`` being exclusive and
    ``kind`` a position in ``KINDS``; ``spans`` adds what the trees accept.  A
    null text is empty; other columns are ignored.
    """
    found = stored(scan_texts(docs), "personal_data")
    more = judged_proposals(found.select("row", F.inline("proposed")))
    added = more.groupBy("row").agg(F.collect_list(F.struct("first", "kind", "last")).alias("added"))
    spans = F.when(F.col("added").isNull(), F.col("certain")).otherwise(F.array_sort(F.concat("certain", "added")))
    return found.drop("proposed").join(added, "row", "left").select(public_id(), "certain", spans.alias("spans"))


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with each (first, kind, last) span replaced by its kind in angle brackets."""
    parts, free = [], 0
    for first, kind, last in sorted(spans):
        if first >= free:
            parts += [text[free:first], f"<{KINDS[kind]}>"]
        free = max(free, last)
    return "".join([*parts, text[free:]])


def _written(spans: F.Column) -> F.Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["first"], s["last"])), ",")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the certain findings by kind with a checksum, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    kinds = F.col("certain.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{name}")
              for kind, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("certain")), 256).alias("base_sha256"),
                        _written(F.col("spans")).alias("spans"))
