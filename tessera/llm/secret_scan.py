"""Secret scanning with a trigram index.

From each rule's regular expression the trigrams are derived that any match
must contain. An inverted index lists these trigrams' documents, the lists are
intersected as the rule's Boolean query says, and the expression runs only on
the candidates. Rules without a mandatory trigram run on every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_, or_
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import unused_name


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``value`` is the group that must have ``least``
    characters. The expression means the same to Python, which derives the
    trigrams, and to Java, which matches."""

    kind: str
    pattern: str
    least: int
    value: int = 0


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}", 16),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 1),
    Rule("hosting_token", r"gh[opsu]_[A-Za-z0-9]+", 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 15),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+", 30),
)
_MOST_STRINGS = 200  # strings followed at once before a part counts as unknown


def _strings(op, arg) -> list[str] | None:
    """All strings that a part of an expression matches, if they are few."""
    name = str(op)
    if name == "LITERAL":
        return [chr(arg)]
    if name == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
        return [chr(a) for _, a in arg]
    if name == "SUBPATTERN":
        return _sequence(arg[3])
    if name == "BRANCH":
        found = [_sequence(part) for part in arg[1]]
        return None if None in found else [s for strings in found for s in strings]
    if name == "MAX_REPEAT" and arg[1] <= 4:
        inner = _sequence(arg[2])
        return inner and ["".join(p) for n in range(arg[0], arg[1] + 1) for p in product(inner, repeat=n)]
    return None


def _sequence(parts) -> list[str] | None:
    found = [""]
    for op, arg in parts:
        strings = _strings(op, arg)
        if strings is None or len(strings) * len(found) > _MOST_STRINGS:
            return None
        found = [a + b for a in found for b in strings]
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Trigrams, in lower case, that any match of ``pattern`` contains.

    Each clause of the result must hold; a clause holds if all trigrams of one
    of its alternatives occur. No clause: the expression has no such trigram.
    """
    clauses, known = [], [""]

    def close() -> None:
        options = {frozenset(s[i : i + 3].lower() for i in range(len(s) - 2)) for s in known}
        least = [o for o in options if not any(other < o for other in options)]
        if all(least):
            clauses.append(sorted(least, key=sorted))

    for op, arg in regex_parser.parse(pattern):
        strings = _strings(op, arg)
        if strings is None or len(strings) * len(known) > _MOST_STRINGS:
            close()
            known = strings if strings and len(strings) <= _MOST_STRINGS else [""]
        else:
            known = [a + b for a in known for b in strings]
    close()
    return clauses


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index for ``trigrams``: one row (trigram, key) for each
    document that contains one, in either case."""
    held = F.filter(F.lit(trigrams), lambda trigram: F.contains("lowered", trigram))
    return docs.select("key", F.lower("text").alias("lowered")).select(F.explode(held).alias("trigram"), "key")


def _candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """key and the kinds of indexed rules whose trigram queries the document meets."""
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    trigrams = sorted({t for query in queries.values() for clause in query for option in clause for t in option})
    # Lists are intersected by document, so a trigram in very many of them makes no large group.
    met = trigram_postings(docs, trigrams).groupBy("key").agg(F.collect_set("trigram").alias("met"))
    holds = lambda option: F.size(F.array_intersect("met", F.lit(sorted(option)))) == len(option)
    kinds = [
        F.when(reduce(and_, [reduce(or_, [holds(o) for o in clause]) for clause in query]), F.lit(kind))
        for kind, query in queries.items()
    ]
    return met.select("key", F.array_compact(F.array(*kinds)).alias("kinds")).where(F.size("kinds") > 0)


def find_spans(text: Column, rule: Rule, order: int) -> Column:
    """Leftmost matches that do not overlap, as (start, order, end, kind) in
    characters with ``end`` exclusive."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    sizes = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.value)), F.length)
    # Text between matches gives their places: match i follows i + 1 such pieces.
    pieces = F.transform(F.split(text, rule.pattern, -1), F.length)
    steps = F.arrays_zip(
        F.slice(pieces, F.lit(1), F.size(matches)).alias("gap"),
        F.transform(matches, F.length).alias("length"),
        sizes.alias("size"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>").alias("spans"))

    def add(done: Column, step: Column) -> Column:
        begin = done["at"] + step["gap"]
        end = begin + step["length"]
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        spans = F.when(step["size"] >= rule.least, F.array_append(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(steps, start, add, lambda done: done["spans"])


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with a column ``secrets`` (replaced if there is one).

    It lists the secrets of the whole text as structs of start, order, end and
    kind, sorted by start and then in the order of ``rules``; start and end
    count characters. Null and empty texts have none. Every row is kept, and
    repeated rows get equal lists.
    """
    names = [name for name in docs.columns if name != "secrets"]
    # Documents that share a key only share candidates, which are verified.
    key = F.xxhash64("text", "doc_id")
    found = _candidates(docs.select("text", key.alias("key")), rules)
    own_key, own_kinds = unused_name(docs, "key"), unused_name(docs, "kinds")
    found = found.withColumnsRenamed({"key": own_key, "kinds": own_kinds})
    indexed = {rule.kind for rule in rules if trigram_query(rule.pattern)}
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def spans(order: int, rule: Rule) -> Column:
        wanted = F.array_contains(own_kinds, rule.kind) if rule.kind in indexed else F.rlike("text", F.lit(rule.pattern))
        return F.when(wanted, find_spans(F.col("text"), rule, order)).otherwise(none)

    lists = [spans(order, rule) for order, rule in enumerate(rules)]
    scanned = docs.withColumn(own_key, key).join(found, own_key, "left")
    return scanned.select(*names, F.array_sort(F.concat(*lists)).alias("secrets"))


def secret_digests(scanned: DataFrame) -> DataFrame:
    """doc_id, counts of the three general kinds, a digest of their spans and
    the list of all spans as ``kind:start:end``."""
    base = ("assign", "access", "hex")
    shown = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return scanned.select(
        "doc_id",
        *[F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in base],
        F.sha2(shown(of(*base)), 256).alias("base_sha256"),
        shown(F.col("secrets")).alias("spans"),
    )
