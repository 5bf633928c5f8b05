"""Personal data in texts: expressions propose, checksums confirm, context weighs.

Each rule has a regular expression whose leftmost matches are proposals. A
function confirms a proposal, by its checksum where there is one, and may shorten
it. What is confirmed gets the rule's score, raised by words nearby that speak of
such data and lowered by words that speak of something else.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters on each side of a span in which context words count.
NEARBY = 60
#: Spans with a smaller score are left out.
LEAST_SCORE = 0.5
_CONTEXT = 0.25  # what a context word adds or takes


def luhn(digits: str) -> bool:
    """Whether the check digit of a payment card number is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether the check digits of an international bank account number are right."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_address(found: str) -> int:
    return len(found) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in found.split(".")) else 0


def _is_card(found: str) -> int:
    digits = _digits(found)
    return len(found) if 13 <= len(digits) <= 19 and luhn(digits) else 0


def _is_phone(found: str) -> int:
    return len(found) if 9 <= len(_digits(found)) <= 15 else 0


def _is_account(found: str) -> int:
    """The longest part with right check digits; words in capitals may follow a number."""
    ends = [len(found)] + [m.start() for m in re.finditer(" ", found)][::-1]
    return next((end for end in ends if 15 <= len(found[:end].replace(" ", "")) <= 34 and mod_97(found[:end].replace(" ", ""))), 0)


@dataclass(frozen=True)
class Rule:
    """A kind of personal data. ``confirm`` gives the length of a match that
    counts, or 0. ``hint`` is a character that every match has."""

    kind: str
    pattern: str
    score: float
    confirm: Callable[[str], int] = len
    hint: str = ""
    for_it: str = r"(?!)"
    against_it: str = r"(?!)"


# Looking back at a digit skips starts from which no leftmost match can begin.
RULES = (
    Rule("email", r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", 0.9, hint="@", for_it="mail|contact|write to"),
    Rule("ip", r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", 0.8, _is_address, ".", r"\bip\b|address|host|server", "version|release|section"),
    Rule("card", r"[0-9](?:[\x20-]?[0-9]){12,}", 0.8, _is_card, "", "card|visa|credit|payment", "isbn|tracking|order"),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.8, _is_phone, "+", r"phone|call|\btel|mobile|fax", "result|total|score"),
    Rule("account", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])", 0.7, _is_account, "", "iban|account|bank|transfer"),
    Rule("social_security", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", 0.3, len, "-", r"social security|\bssn\b"),
    Rule("birth_date", r"(?<![0-9-])(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9](?![0-9-])", 0.3, len, "-", r"\bborn\b|birth|\bdob\b"),
)
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"


def _proposals(text: str, rule: Rule) -> Iterator[tuple[int, int]]:
    if rule.hint not in text:
        return
    end = 0
    for match in re.finditer(rule.pattern, text):
        start = match.start()
        if rule.kind == "email":
            # The name lies between the last match or @ and this @. Reading it
            # backwards keeps the work in proportion to the text.
            before = text[max(end, text.rfind("@", end, start) + 1) : start]
            start -= len(before) - len(before.rstrip(_LOCAL))
            if start == match.start():
                continue
            end = match.end()
        yield start, match.end()


def personal_spans(text: str, rules: tuple[Rule, ...] = RULES, least_score: float = LEAST_SCORE) -> list[dict]:
    """Spans of one text by rule and start, in characters with ``end`` exclusive."""
    found = []
    for rule in rules:
        for start, end in _proposals(text, rule):
            end = start + rule.confirm(text[start:end])
            if end == start:
                continue
            around = f"{text[max(start - NEARBY, 0) : start]}\n{text[end : end + NEARBY]}".lower()
            score = rule.score + _CONTEXT * (bool(re.search(rule.for_it, around)) - bool(re.search(rule.against_it, around)))
            if score >= least_score:
                found.append({"kind": rule.kind, "start": start, "end": end, "score": min(score, 1.0)})
    return found


def find_personal_data(docs: DataFrame, rules: tuple[Rule, ...] = RULES, least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` with a column ``personal`` (replaced if there is one).

    It lists the personal data of the whole text as structs of kind, start, end
    and score (0 to 1), in the order of ``rules`` and then by start; start and end
    count characters. Spans of one kind do not overlap. Null and empty texts have
    none. Every row is kept, and repeated rows get equal lists.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,score:double>>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([personal_spans(text or "", rules, least_score) for text in texts.to_pylist()], pa.list_(span))

    return docs.withColumn("personal", spans("text"))


def personal_data_digests(found: DataFrame) -> DataFrame:
    """doc_id, counts of the four general kinds, a digest of their spans and the
    list of all spans as ``kind:start:end``."""
    base = ("email", "ip", "card", "phone")
    shown = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    of = lambda *kinds: F.filter("personal", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in base],
        F.sha2(shown(of(*base)), 256).alias("base_sha256"),
        shown(F.col("personal")).alias("spans"),
    )
