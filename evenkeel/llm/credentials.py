"""Finding secrets, and the weaker parts that make up a credential with them, in built-in functions only.

A user name, a host or a short password means little alone. It is reported when an interval join finds its
complement nearby in the same paragraph: a secret for an identifier or endpoint, and one of those for a secret.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.llm.documents import text_or_empty
from evenkeel.runtime import materialize

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialRule:
    """A kind of part. Its span is the only capturing group of ``pattern``, which must end the match.

    Matches are leftmost and do not overlap; those with a span under ``shortest`` are then dropped.
    A ``strong`` part is reported even alone.
    """

    kind: str
    role: str
    pattern: str
    shortest: int = 1
    strong: bool = False


# What stands between a setting's name and its value, a bare value, and the user and password of an address.
_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"""([^\s"',;&]+)"""
_URL_USER = r"[^\s/:@]{1,256}"
_URL_PASSWORD = r"[^\s/@]{1,256}"

RULES = (
    CredentialRule(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        6,
        strong=True,
    ),
    CredentialRule("access", IDENTIFIER, r"(AKIA[A-Z0-9]{16,})", strong=True),
    CredentialRule("hex", SECRET, r"([0-9a-f]{24,})", strong=True),
    CredentialRule(
        "passphrase",
        SECRET,
        rf"(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|pin|secret|token|key){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        3,
    ),
    CredentialRule(
        "opaque",
        SECRET,
        r"(?<![\w+/])(?=[\w+/]{20})(?=[\w+/]*[A-Z])(?=[\w+/]*[a-z])(?=[\w+/]*\d)([\w+/]+={0,2})",
    ),
    CredentialRule("url_password", SECRET, rf"://{_URL_USER}:({_URL_PASSWORD})(?=@)"),
    CredentialRule(
        "account",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|account|(?:u|user|client|key)_?id){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
    ),
    CredentialRule(
        "url_user", IDENTIFIER, rf"://({_URL_USER})(?=(?::{_URL_PASSWORD})?@)"
    ),
    CredentialRule(
        "url_host",
        ENDPOINT,
        rf"://(?:{_URL_USER}(?::{_URL_PASSWORD})?@)?([\w.-]*\w(?::\d+)?)",
    ),
    CredentialRule(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}((?>[\w.-]*\w)(?!://)(?::\d+)?)",
    ),
)

_SCOPE_BREAK_RULE = CredentialRule("break", "break", r"(\n[\x20\t\r]*\n)")


def _extract_matches(number: int, rule: CredentialRule) -> Column:
    """For each match, the length of its span and the ``step`` from the end of the match before to its own."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, 1).alias("span"),
    )

    def measure(piece: Column, place: Column) -> Column:
        step = F.length(piece["gap"]) + F.length(piece["match"])
        length = F.length(piece["span"])
        return F.struct(
            F.lit(number).alias("rule"),
            place.alias("place"),
            step.alias("step"),
            length.alias("length"),
        )

    return F.when(text.rlike(rule.pattern), F.transform(pieces, measure)).otherwise(
        F.array()
    )


def _find_candidates(texts: DataFrame, rules: Sequence[CredentialRule]) -> DataFrame:
    """Every candidate with its code points from ``start`` up to ``end`` and the number of its ``scope``."""
    rules = [*rules, _SCOPE_BREAK_RULE]

    def matches(chosen: list[bool]) -> Column:
        return F.flatten(
            F.array(
                F.array(),
                *(
                    _extract_matches(at, rule)
                    for at, rule in enumerate(rules)
                    if chosen[at]
                ),
            )
        )

    def of_rule(field: str) -> Column:
        return F.lit([getattr(rule, field) for rule in rules])[F.col("rule")]

    # Without a secret no weak part can be linked, so most texts are not searched for the others.
    scanned = texts.withColumn(
        "secrets", matches([rule.role == SECRET for rule in rules])
    )
    strong = matches([rule.role != SECRET and rule.strong for rule in rules])
    weak = matches([rule.role != SECRET and not rule.strong for rule in rules])
    found = F.concat(
        "secrets", strong, F.when(F.size("secrets") > 0, weak).otherwise(F.array())
    )
    steps = (
        scanned.select("document", F.inline(found))
        .where("step IS NOT NULL")
        .repartition("document")
        .distinct()
    )

    document = Window.partitionBy("document")
    parts = steps.withColumn(
        "end",
        F.sum("step").over(Window.partitionBy("document", "rule").orderBy("place")),
    )
    parts = parts.withColumns(
        {field: of_rule(field) for field in ("kind", "role", "strong")}
    )
    parts = parts.withColumn(
        "scope",
        F.count_if(F.col("role") == _SCOPE_BREAK_RULE.role).over(
            document.orderBy("end")
        ),
    )
    parts = parts.where(
        (F.col("role") != _SCOPE_BREAK_RULE.role)
        & (F.col("length") >= of_rule("shortest"))
    )
    return parts.withColumn("start", F.col("end") - F.col("length")).drop(
        "place", "step", "length"
    )


def _filter_candidates(parts: DataFrame, reach: int) -> DataFrame:
    """The strong parts, and the weak ones that have a complement within ``reach`` and repeat no strong part.

    Parts meet in cells of ``reach`` characters, so the join grows with their number and not with its square.
    Every part meets itself.
    """
    cells = F.sequence(
        F.floor(F.col("start") / reach), F.floor(F.col("end") / reach) + 1
    )
    packed = F.struct("start", "rule", "end", "kind", "role", "strong").alias("part")
    placed = parts.select("document", "scope", packed, F.explode(cells).alias("cell"))
    met = placed.join(
        placed.withColumnRenamed("part", "other").hint("merge"),
        ["document", "scope", "cell"],
    )

    part, other = F.col("part"), F.col("other")
    gap = F.greatest(part["start"] - other["end"], other["start"] - part["end"])
    complements = gap.between(0, reach) & (
        (part["role"] == SECRET) != (other["role"] == SECRET)
    )
    repeats = (gap < 0) & other["strong"] & (part["role"] == other["role"])
    judged = met.groupBy("document", "part")
    judged = judged.agg(
        F.bool_or(complements).alias("linked"), F.bool_or(repeats).alias("repeats")
    )
    return judged.where(part["strong"] | (F.col("linked") & ~F.col("repeats")))


def find_credentials(
    docs: DataFrame, rules: Sequence[CredentialRule] = RULES, reach: int = 200
) -> DataFrame:
    """For each row, its ``doc_id`` and its ``findings``, ordered by start and then as ``rules`` are.

    A finding has a ``kind``, a ``role``, its code points from ``start`` up to ``end``, whether it is ``strong``,
    and whether it is ``linked``: at most ``reach`` characters from a complement, with no blank line between.
    A null or empty text has no findings. Every row is answered from its own text, whatever its id.
    Texts of any length are scanned whole, and other columns are not read.
    """
    document = F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "document"
    )
    texts = docs.select(document, text_or_empty())
    ordered = F.sort_array(F.collect_list(F.struct("part.*", "linked")))
    found = _filter_candidates(
        materialize(_find_candidates(texts, rules)), reach
    ).groupBy("document")
    found = found.agg(
        F.transform(ordered, lambda finding: finding.dropFields("rule")).alias(
            "findings"
        )
    )
    answered = texts.select("document").join(found, "document", "left")
    return answered.select(
        "document.doc_id", F.coalesce("findings", F.array()).alias("findings")
    )
