"""Mixing a corpus to target weights when documents belong to domains only in part, in built-in functions only.

A naive Bayes classifier, learned from a labelled table, gives each document a posterior over the domains.
A document taken at some rate then adds rate x tokens x posterior to each domain's expected tokens.
Projected gradient descent finds the rates at which those totals come closest to their targets.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.documents import sample_labelled_documents, uniform
from evenkeel.operators.rows import with_pushdown_barrier, create_local_df
from evenkeel.runtime import Lookup, broadcast_if_small, materialize

log = logging.getLogger(__name__)

# The classifier has a number for each bucket and domain. It is broadcast if its bytes allow, and joined otherwise.
WORD_BUCKETS = 1 << 16

_SMOOTHING = 0.1
_STEPS_PER_CHECKPOINT = 8
_REPORT_SCHEMA = "domain string, supply_tokens double, target_tokens double, expected_tokens double, target_met boolean"


@dataclass(frozen=True)
class Memberships:
    """Rows of ``doc_id``, ``n_tokens`` and ``posterior``, an array in the order of ``domains``."""

    domains: list[str]
    rows: DataFrame


@dataclass(frozen=True)
class Mixture:
    """The documents' ``rates``, and a ``report`` with a row for each domain on how the descent served it.

    The report has the domain's ``supply_tokens``, ``target_tokens``, ``expected_tokens`` under the rates, and whether
    its ``target_met``. After ``n_steps``, the ``ending`` was ``converged``, ``out_of_reach`` or ``out_of_steps``.
    """

    rates: DataFrame
    report: DataFrame
    ending: str
    n_steps: int


def _array_sum(numbers: str | Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda so_far, number: so_far + number)


def _explode_word_buckets(rows: DataFrame, key: str) -> DataFrame:
    """A row for each word, and one with a null bucket for a text without words."""
    words = rows.select(
        key,
        F.explode_outer(F.regexp_extract_all("text", F.lit(r"\S+"), 0)).alias("word"),
    )
    bucket = F.when(
        F.col("word").isNotNull(), F.pmod(F.xxhash64("word"), F.lit(WORD_BUCKETS))
    )
    return words.select(key, bucket.alias("bucket"))


def _compute_log_likelihoods(sample: DataFrame, domains: list[str]) -> DataFrame:
    """For each word bucket that occurs in the sample, its log-probability in each domain."""
    counts = [
        F.count_if(F.col("label") == domain).alias(f"n_{at}")
        for at, domain in enumerate(domains)
    ]
    table = materialize(
        _explode_word_buckets(sample, "label").dropna().groupBy("bucket").agg(*counts)
    )
    totals = table.agg(*(F.sum(f"n_{at}") for at in range(len(domains)))).first()
    logs = [
        F.log(
            (F.col(f"n_{at}") + _SMOOTHING) / ((total or 0) + _SMOOTHING * WORD_BUCKETS)
        ).alias(f"log_{at}")
        for at, total in enumerate(totals)
    ]
    return table.select("bucket", *logs)


def predict_domain_memberships(
    docs: DataFrame, labels: DataFrame, label: str = "domain", max_rows: int = 20_000
) -> Memberships:
    """Classify every whole text into the domains that ``labels`` names in the column ``label``.

    The classifier learns from at most ``max_rows`` labelled documents; see ``labelled_sample``. Tokens are
    words between white space. A text without any has the prior as its posterior. Rows that share an id, or
    lack one, are one document with all their tokens. Texts may have any length, and other columns are not read.
    Without labels there are no domains; otherwise there may be as many as there are labelled documents.
    """
    names = labels.select("doc_id", F.col(label).cast("string").alias("label"))
    sample = sample_labelled_documents(docs, names, "label", max_rows)
    sizes = sorted(sample.groupBy("label").count().collect())
    domains = [domain for domain, _ in sizes]
    words = _explode_word_buckets(docs, "doc_id")
    n_tokens = F.count("bucket").alias("n_tokens")
    if not domains:
        nothing = F.array().cast("array<double>").alias("posterior")
        return Memberships(
            [], materialize(words.groupBy("doc_id").agg(n_tokens, nothing))
        )

    model = Lookup(
        _compute_log_likelihoods(sample, domains),
        ["bucket"],
        row_bytes=8 * (len(domains) + 1),
    )
    scored = model.join(words, ["doc_id"], "left").groupBy("doc_id")
    sums = scored.agg(
        n_tokens, *(F.sum(f"log_{at}").alias(f"log_{at}") for at in range(len(domains)))
    )
    # Words are far from independent. Dividing by the root of their number keeps mixed texts from looking pure.
    temper = F.sqrt(F.col("n_tokens") + 1)
    logits = [
        math.log(size) + F.coalesce(f"log_{at}", F.lit(0.0)) / temper
        for at, (_, size) in enumerate(sizes)
    ]
    rows = with_pushdown_barrier(
        sums.withColumn("logits", F.array(*logits)), highest=F.array_max("logits")
    )
    rows = rows.withColumn(
        "odds", F.transform("logits", lambda logit: F.exp(logit - F.col("highest")))
    )
    rows = with_pushdown_barrier(rows, all_odds=_array_sum("odds"))
    posterior = F.transform("odds", lambda odds: odds / F.col("all_odds")).alias(
        "posterior"
    )
    return Memberships(
        domains, materialize(rows.select("doc_id", "n_tokens", posterior))
    )


def _compute_expected_tokens(rows: DataFrame, n_domains: int) -> list[float]:
    shares = rows.select(
        (F.col("rate") * F.col("n_tokens")).alias("taken"),
        F.posexplode("posterior").alias("at", "p"),
    )
    totals = dict(
        shares.groupBy("at").agg(F.sum(F.col("taken") * F.col("p"))).collect()
    )
    return [totals.get(at, 0.0) for at in range(n_domains)]


def _compute_target_tokens(
    supply: dict[str, float], weights: Mapping[str, float], budget: float
) -> list[float]:
    """Domains without a weight keep their share of the corpus, and the others divide the rest by weight."""
    named = [domain for domain in supply if domain in weights]
    pool = sum(supply[domain] for domain in named)
    total_weight = sum(weights[domain] for domain in named) or 1.0
    shares = supply | {
        domain: pool * weights[domain] / total_weight for domain in named
    }
    return [budget * tokens for tokens in shares.values()]


def _descend(
    rows: DataFrame,
    supply: list[float],
    targets: list[float],
    max_rate: float,
    max_steps: float,
    tolerance: float,
) -> tuple[DataFrame, list[float], str, int]:
    """Projected gradient descent on the sum of (expected - target)² / supply, one aggregate for each step.

    Measured per token, that sum's curvature is at most 1, so a whole step never overshoots. Gives the rows with
    their rates, the tokens that these lead to, why the descent ended and after how many steps.
    """
    previous = math.inf
    for step in count():
        expected = _compute_expected_tokens(rows, len(supply))
        excess = [
            (got - wanted) / (tokens or 1)
            for got, wanted, tokens in zip(expected, targets, supply)
        ]
        loss = sum(tokens * share**2 for tokens, share in zip(supply, excess))
        endings = {
            "converged": all(abs(share) <= tolerance for share in excess),
            "out_of_reach": loss >= previous * (1 - tolerance),
            "out_of_steps": step >= max_steps,
        }
        if any(endings.values()):
            return rows, expected, max(endings, key=endings.get), step
        gradient = _array_sum(
            F.zip_with(
                "posterior", F.lit(excess), lambda posterior, share: posterior * share
            )
        )
        rows = rows.withColumn(
            "rate",
            F.least(F.greatest(F.col("rate") - gradient, F.lit(0.0)), F.lit(max_rate)),
        )
        rows = rows if (step + 1) % _STEPS_PER_CHECKPOINT else materialize(rows)
        previous = loss


def fit_mixture(
    memberships: Memberships,
    weights: Mapping[str, float],
    budget: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
    max_steps: float = math.inf,
    tolerance: float = 1e-3,
) -> Mixture:
    """For each document: ``doc_id``, ``n_tokens``, ``posteriors`` by domain, its ``rate`` and the ``copies`` drawn.

    The mixture is to have ``budget`` times the corpus's tokens, divided by the relative ``weights``. A domain
    without a weight keeps its share; a weight without a domain is ignored. Rates lie from 0 to ``max_rate``.
    The descent ends when each domain is within ``tolerance`` of its supply from its target, or when it stops
    gaining because the targets are out of reach; ``max_steps`` can end it sooner. Missed targets are logged.

    ``copies`` is the rate rounded up or down by a hash of ``seed`` and the id, so that its mean is the rate.
    """
    if min([budget, max_rate, *weights.values()]) < 0:
        raise ValueError(
            "The budget, the highest rate and the weights may not be negative."
        )
    domains = memberships.domains
    rows = memberships.rows
    supply = _compute_expected_tokens(rows.withColumn("rate", F.lit(1.0)), len(domains))
    targets = _compute_target_tokens(dict(zip(domains, supply)), weights, budget)
    even = rows.withColumn("rate", F.lit(float(min(budget, max_rate))))
    rated, expected, ending, n_steps = _descend(
        even, supply, targets, float(max_rate), max_steps, tolerance
    )

    is_met = [
        abs(got - wanted) <= tolerance * (tokens or 1)
        for got, wanted, tokens in zip(expected, targets, supply)
    ]
    if missed := [domain for domain, met in zip(domains, is_met) if not met]:
        log.warning(
            "The mixture ended %s after %d steps, short of its targets for: %s",
            ending,
            n_steps,
            missed,
        )
    report = create_local_df(
        rows.sparkSession,
        zip(domains, supply, targets, expected, is_met),
        _REPORT_SCHEMA,
    )
    posteriors = F.map_from_arrays(
        F.lit(domains).cast("array<string>"), "posterior"
    ).alias("posteriors")
    copies = (
        F.floor(F.col("rate") + uniform("doc_id", F.lit(seed)))
        .cast("int")
        .alias("copies")
    )
    return Mixture(
        rated.select("doc_id", "n_tokens", posteriors, "rate", copies),
        report,
        ending,
        n_steps,
    )


def most_likely_domain(posteriors: str | Column = "posteriors") -> Column:
    """The domain with the highest posterior: of equal ones the last by name, and null if there are no domains."""
    ranked = F.transform(
        F.map_entries(posteriors),
        lambda entry: F.struct(entry["value"], entry["key"].alias("key")),
    )
    return F.array_max(ranked)["key"]


def sample_mixture(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Each row of ``docs``, unchanged, as many times as ``rates`` has ``copies`` of its id."""
    changed = broadcast_if_small(rates.where("copies != 1").select("doc_id", "copies"))
    same_id = F.col("row.doc_id").eqNullSafe(F.col("doc_id"))
    rows = docs.select(F.struct("*").alias("row")).join(changed, same_id, "left")
    return rows.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1))))
    ).select("row.*")
