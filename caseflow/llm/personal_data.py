"""Personal data found by fixed formats and by bootstrapped context patterns.

E-mail addresses, IP addresses, payment cards and phone numbers have formats of their own.
Other identifiers, such as customer or insurance numbers, do not, but they stand in similar
contexts.  The formatted entities serve as seeds:

1. each entity, and each other token with at least three digits, is an instance; the two
   words before it are a pattern, and so is the last word alone (at the start of a text, the
   only one);
2. patterns that mostly stand before ordinary words, such as "of the", are left out;
3. Spark scores the graph of patterns and instances: trusted instances speak for a pattern,
   dates, amounts and versions against it, and unknown identifiers neither way; an instance is
   as reliable as its best pattern, seeds fully; a few rounds carry trust from the seeds to new
   instances and on to other patterns;
4. the instances of high-confidence patterns are reported as kind ``id``, dates and amounts apart.

A pattern needs ``LEAST_SEEDS`` different trusted instances, so copies of one text do not make
a pattern reliable.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.text import stored, text_udf

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
LEAST_SEEDS = 5
LEAST_CONFIDENCE = 0.8
#: Least share of a pattern's occurrences that an instance follows.
LEAST_SHARE = 0.1
BROADCAST_PATTERNS = 500_000
#: Dates, years, times, versions and amounts.
ORDINARY = (
    r"^(?:(?:1[5-9]|20)[0-9]{2}|[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{2,4}|v?[0-9]{1,3}(?:[.:/][0-9]{1,3})+"
    r"|[$€£]?[0-9]{1,3}(?:,[0-9]{3})+(?:\.[0-9]+)?|[0-9]+[.,][0-9]{1,2}|[$€£][0-9.,]+|[0-9.,]+[%$€£])$"
)

# The possessive forms (++) match the same spans as plain ones here, but never step back.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_TAIL = re.compile(r"[0-9]\S*")
_EDGES = ".,;:!?\"'()[]{}<>"
_MENTION = "kind: string, start: long, end: long, pattern: string, instance: string"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Every ``@`` with a local part before it, back to the last match, and a dotted domain after it."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def entities(text: str) -> list[tuple[str, int, int]]:
    """Formatted entities as (kind, start, end), by kind and then by start."""
    found = [("email", *span) for span in _emails(text)]
    first = _DIGIT.search(text)
    if not first:
        return found
    begin = first.start()
    for m in _IP.finditer(text, begin):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text, begin):
        if m.end() - m.start() >= 16 and 16 <= len(digits := re.sub("[^0-9]", "", m.group())) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text, max(0, begin - 1)):
        if 8 <= len(re.sub("[^0-9]", "", m.group())) <= 15:
            found.append(("phone", *m.span()))
    return found


def _other_tokens(text: str, taken: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    """Tokens with at least three digits that overlap no entity."""
    spans = sorted((a, b) for _, a, b in taken)
    k = done = 0
    for m in _TAIL.finditer(text):
        start = m.start()
        while start > done and not text[start - 1].isspace():
            start -= 1
        done = m.end()
        token = text[start:done]
        start += len(token) - len(token.lstrip(_EDGES))
        token = token.strip(_EDGES)
        end = start + len(token)
        while k < len(spans) and spans[k][1] <= start:
            k += 1
        if (k == len(spans) or spans[k][0] >= end) and len(_DIGIT.findall(token)) >= 3:
            yield "id", start, end


def _context(text: str, start: int) -> str | None:
    """The last two words before ``start``, or the only one; digits count as alike."""
    reach = 80
    words = text[max(0, start - reach) : start].split()
    while len(words) < 3 and reach < start:  # the first word may be cut
        reach *= 2
        words = text[max(0, start - reach) : start].split()
    return _DIGIT.sub("0", " ".join(words[-2:]).lower()) or None


def _mentions(text: str | None) -> list[dict]:
    if not text:
        return []
    found = entities(text)
    return [
        {"kind": kind, "start": a, "end": b, "pattern": _context(text, a), "instance": text[a:b].lower()}
        for kind, a, b in [*found, *_other_tokens(text, found)]
    ]


def _patterns(context: Column) -> Column:
    return F.array_distinct(F.array(context, F.substring_index(context, " ", -1)))


def _telling(mentions: DataFrame, texts: DataFrame) -> DataFrame:
    """Patterns with enough instances that do not mostly stand before ordinary words."""
    counts = mentions.groupBy("pattern").agg(F.count(F.lit(1)).alias("followed"), F.approx_count_distinct("instance").alias("n"))
    counts = stored(counts.where(F.col("n") >= LEAST_SEEDS - 1).select("pattern", "followed"))
    words = F.split(F.regexp_replace(F.lower("text"), "[0-9]", "0"), r"\s+")
    both = F.transform(F.array(words), lambda w: F.concat(w, F.transform(w, lambda x, i: F.concat_ws(" ", x, F.get(w, i + 1)))))[0]
    seen = texts.select(F.explode(both).alias("pattern"))
    if counts.count() <= BROADCAST_PATTERNS:  # so that no words are shuffled
        seen = seen.join(F.broadcast(counts), "pattern", "left_semi")
    seen = seen.groupBy("pattern").agg(F.count(F.lit(1)).alias("seen"))
    return counts.join(seen, "pattern", "left").where(F.col("followed") >= LEAST_SHARE * F.coalesce("seen", F.lit(0))).select("pattern")


def reliable_patterns(mentions: DataFrame, texts: DataFrame) -> DataFrame:
    """Patterns (column ``pattern``) whose instances are identifiers with high confidence.

    ``texts`` (column ``text``) are the texts of the mentions.
    """
    mentions = mentions.where("pattern is not null").select("kind", "instance", F.explode(_patterns(F.col("pattern"))).alias("pattern"))
    seed = F.max((F.col("kind") != "id").cast("double")).alias("seed")
    edges = mentions.join(stored(_telling(mentions, texts)), "pattern", "left_semi").groupBy("pattern", "instance").agg(seed)
    against = ((F.col("seed") == 0) & F.col("instance").rlike(ORDINARY)).cast("double")
    edges = stored(edges.withColumn("against", against).withColumn("trust", F.col("seed")))
    for _ in range(ROUNDS):
        confidence = F.sum("trust") / (F.sum(F.greatest("seed", F.ceil("trust"), "against")) + 1)
        patterns = edges.groupBy("pattern").agg(confidence.alias("confidence"), F.sum("trust").alias("support"))
        patterns = patterns.where((F.col("confidence") >= LEAST_CONFIDENCE) & (F.col("support") >= LEAST_SEEDS))
        instances = edges.join(patterns, "pattern").groupBy("instance").agg(F.max("confidence").alias("best"))
        edges = edges.join(instances, "instance", "left").select(
            "pattern", "instance", "seed", "against",
            F.when(F.col("against") > 0, 0.0).otherwise(F.greatest("seed", F.coalesce("best", F.lit(0.0)))).alias("trust"))
    return patterns.select("pattern")


def personal_data_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's number of entities by kind and its spans as ``kind:start:end``.

    Positions count characters, end exclusive.  ``base_spans`` holds the formatted entities,
    ``spans`` the discovered identifiers after them.  One row per input row, repeated rows
    included; NULL and empty texts have no personal data.
    """
    scan = text_udf(lambda texts: pa.array([_mentions(t.as_py()) for t in texts], _ARROW), f"array<struct<{_MENTION}>>")
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), scan(text_col).alias("mentions")))
    mentions = rows.select("row", F.inline("mentions"))
    patterns = stored(reliable_patterns(mentions, docs.select(F.col(text_col).alias("text"))))
    unknown = mentions.where((F.col("kind") == "id") & F.col("pattern").isNotNull() & ~F.col("instance").rlike(ORDINARY)).select("row", "kind", "start", "end", F.explode(_patterns(F.col("pattern"))).alias("pattern"))
    discovered = unknown.join(patterns, "pattern", "left_semi").select("row", "kind", "start", "end").distinct()
    found = discovered.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias("discovered"))
    base = F.filter("mentions", lambda m: m["kind"] != "id")
    span = lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])
    count = lambda kind: F.size(F.filter("mentions", lambda m: m["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return rows.join(found, "row", "left").select(
        F.col("id").alias(id_col), *map(count, KINDS), F.array_join(F.transform(base, span), ",").alias("base_spans"),
        F.array_join(F.concat(F.transform(base, span), F.coalesce(F.transform("discovered", span), F.array().cast("array<string>"))), ",").alias("spans"))


_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.string()), ("instance", pa.string())]))
