"""Secret scan with multipart credential linking.

Three kinds of secrets stand for themselves: a value assigned to a name such as ``password``,
an access key id and a long hexadecimal string.  A credential often comes in parts that look
harmless alone: an account name, a short password, the address of a service.  Such weak parts
are reported only when a complementary part lies within ``REACH`` characters: an identifier or
an endpoint next to a secret, a weak secret next to an identifier or an endpoint.

The distance counts from the end of the earlier part to the start of the later one.  The link is
an interval join within each document on all cells of ``REACH`` characters that a part touches, so
that a document with very many parts is compared cell by cell.  Everything runs on Spark's own text
functions.  Positions come from the lengths of the text between matches; only matches and
these lengths leave the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.text import stored

REACH = 200
_SET = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNED = "(?:password|passwd|secret|token|api_?key)"
#: A name may follow a prefix such as ``DB_``.
_NAME = "(?<![A-Za-z0-9])"
#: The value is too short to stand for itself.
_SHORT = rf"(?!{_SET}[A-Za-z0-9+/_.=-]{{8}})"
#: Kind, what it contributes to a credential, whether it is weak, pattern, and least length of group 1.
PARTS = (
    ("assign", "secret", False, rf"(?i:{_ASSIGNED}){_SET}([A-Za-z0-9+/_.=-]+)", 8),
    ("access", "identifier", False, r"(AKIA[A-Z0-9]+)", 16),
    ("hex", "secret", False, r"([0-9a-f]+)", 32),
    ("weak_secret", "secret", True, rf"(?i:{_NAME}(?:pass|passphrase|pwd|pin|auth|credential|secret_?(?:access_?)?key|{_ASSIGNED}{_SHORT})){_SET}([A-Za-z0-9+/_.=!@#$%-]+)", 4),
    ("identifier", "identifier", True, rf"(?i:{_NAME}(?:user|user_?name|login|account|client_?id|access_?key_?id|email)){_SET}([A-Za-z0-9@_.-]+)", 3),
    ("endpoint", "endpoint", True, r"(\b[a-z][a-z0-9+]{1,15}://[A-Za-z0-9@:_.-]+)", 8),
)
BASE_KINDS = tuple(kind for kind, _, weak, _, _ in PARTS if not weak)
_COMPLEMENTS = {"identifier": ["secret"], "endpoint": ["secret"], "secret": ["identifier", "endpoint"]}


def _found(text: Column, kind: str, pattern: str) -> Column:
    """Matches of one kind in order: length of the text since the last match, of the match, of its value.

    Runs of hexadecimal digits are as common as words, so only long ones are looked at.
    """
    if kind == "hex":
        pattern = r"((?<![0-9a-f])[0-9a-f]{32,})"
    whole, value = (F.regexp_extract_all(text, F.lit(pattern), F.lit(i)) for i in (0, 1))
    gaps = F.split(text, pattern, -1)
    parts = F.transform(F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), value.alias("value")), lambda x: F.struct(
        F.length(x["gap"]).alias("gap"), F.length(x["whole"]).alias("length"), F.length(x["value"]).alias("value")))
    return F.when(F.regexp_like(text, F.lit(pattern)), parts)


def credential_parts(docs: DataFrame, text_col: str, keys: list[Column]) -> tuple[DataFrame, DataFrame]:
    """One row per input row with its ``keys`` and ``row``, and one row per credential part found.

    Parts have ``row``, ``kind``, ``start`` and ``end`` in characters, end exclusive.
    """
    columns = [_found(F.col(text_col), kind, pattern).alias(kind) for kind, _, _, pattern, _ in PARTS]
    scans = stored(docs.select(F.monotonically_increasing_id().alias("row"), *keys, *columns))
    every = F.array(*[F.struct(
        F.lit(kind).alias("kind"), F.lit(role).alias("role"), F.lit(weak).alias("weak"), F.lit(least).alias("least"),
        F.col(kind).alias("found")) for kind, role, weak, _, least in PARTS])
    each = scans.select("row", F.inline(F.filter(every, lambda x: x["found"].isNotNull())))
    each = each.select("row", "kind", "role", "weak", "least", F.posexplode("found").alias("n", "part")).select("*", "part.*")
    before = Window.partitionBy("row", "kind").orderBy("n")
    end = F.sum(F.col("gap") + F.coalesce("length", F.lit(0))).over(before)
    spans = each.withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))
    spans = stored(spans.where(F.col("value") >= F.col("least")).select("row", "kind", "role", "weak", "start", "end"))
    return scans.drop(*[p[0] for p in PARTS]), _linked(spans)


def _linked(spans: DataFrame) -> DataFrame:
    """The strong parts, and the weak parts that have a complementary part within reach."""
    first, last = F.floor(F.col("start") / REACH), F.floor(F.col("end") / REACH)
    needs = F.create_map(*[x for role, others in _COMPLEMENTS.items() for x in (F.lit(role), F.array(*map(F.lit, others)))])
    weak = spans.where("weak").select("*", F.explode(F.sequence(first - 1, last + 1)).alias("cell"), needs[F.col("role")].alias("needs"))
    weak = weak.select("*", F.explode("needs").alias("need"))
    others = spans.select(*[F.col(c).alias(f"o_{c}") for c in ("row", "role", "start", "end")], F.explode(F.sequence(first, last)).alias("o_cell"))
    near = (F.col("row") == F.col("o_row")) & (F.col("cell") == F.col("o_cell")) & (F.col("need") == F.col("o_role")) & (
        F.greatest(F.col("start") - F.col("o_end"), F.col("o_start") - F.col("end")) <= REACH)
    columns = ["row", "kind", "start", "end"]
    return spans.where("not weak").select(columns).union(weak.join(others, near, "left_semi").select(columns).distinct())


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's number of secrets by kind and its spans as ``kind:start:end``.

    ``base_spans`` holds the kinds that stand for themselves, ``spans`` the linked weak parts
    as well; both are ordered by start and then by kind.  One row per input row, repeated rows
    included; NULL and empty texts have no secrets.
    """
    rows, parts = credential_parts(docs, text_col, [F.col(id_col).alias("id")])
    rank = F.array_position(F.array(*[F.lit(p[0]) for p in PARTS]), F.col("kind"))
    span = F.struct("start", rank.alias("rank"), F.concat_ws(":", "kind", "start", "end").alias("span"))
    found = parts.groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("all"), *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in BASE_KINDS])
    joined = lambda spans: F.coalesce(F.array_join(F.transform(spans, lambda x: x["span"]), ","), F.lit(""))
    return rows.join(found, "row", "left").select(
        F.col("id").alias(id_col), *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        joined(F.filter("all", lambda x: x["rank"] <= len(BASE_KINDS))).alias("base_spans"), joined(F.col("all")).alias("spans"))
