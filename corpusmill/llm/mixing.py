"""Document rates that bring a collection's domains to target shares of its tokens.

A text belongs to every domain to some degree: a naive Bayes classifier over
letter frequencies, learned from labelled documents, gives its probabilities.
Each document then gets a rate of at least 0, the number of times to use it on
average, such that the expected tokens of every domain match the targets.  The
rates are found by projected gradient steps on the squared distance from these
targets: all start at 1, move against the gradient and stop at 0.  A domain's
step is as long as its own tokens allow, so rare domains are as fast as common ones.
Only built-in functions run on the documents.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.functions.binding import let
from corpusmill.llm.workspace import Workspace

#: Letters by whose frequencies domains are told apart, and the labelled documents of each domain to learn them from.
LETTERS, SAMPLE = 16, 500
#: Learned documents up to which their ids and domains are sent to every worker, so that no texts are shuffled.
BROADCAST_SAMPLE = 500_000
#: Up to so many letters each one counts in full.  Neighbouring letters depend on each other, so beyond that
#: the weight of a text's evidence grows with the square root of its letters.
INDEPENDENT = 60.0


def _counts(text: str, letters: list[str]) -> Column:
    """How often each letter occurs in a text."""
    size = F.octet_length(F.col(text))
    return F.array(*((size - F.octet_length(F.replace(F.col(text), F.lit(x), F.lit("")))) / len(x.encode()) for x in letters))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def _table(rows: list[list[float]]) -> Column:
    return F.array(*(F.array(*map(F.lit, row)) for row in rows))


def _rate(posterior: Column, steps: list[list[float]]) -> Column:
    """1 after all gradient steps, each projected to what is at least 0."""
    if not steps:
        return F.lit(1.0)
    return F.aggregate(_table(steps), F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate - _dot(posterior, step)))


def _solve(cells: DataFrame, want: dict[str, float], tolerance: float, most: int) -> list[list[float]]:
    """The gradient steps after which each domain's share of all tokens is as wanted; an error if ``most`` don't lead there."""
    def totals(steps: list[list[float]]) -> list[float]:
        used = F.col("tokens") * _rate(F.col("p"), steps)
        return list(cells.agg(*(F.sum(used * F.get("p", F.lit(k))) for k in range(len(want)))).first())

    expected = totals([])
    tokens, goal, steps, reached = sum(expected), list(want.values()), [], expected
    while max(abs(x / tokens - g) for x, g in zip(reached, goal)) > tolerance:
        if len(steps) == most:
            off = ", ".join(f"{d}: {x / tokens:.4f} instead of {g:.4f}" for d, x, g in zip(want, reached, goal) if abs(x / tokens - g) > tolerance)
            raise ValueError(f"the documents can't be mixed to the target shares; reached {off}")
        # No domain's total can change by more than its expected tokens for each unit of rate, so this never overshoots.
        steps.append([(x - g * tokens) / max(e, 1e-9 * tokens) for x, g, e in zip(reached, goal, expected)])
        reached = totals(steps)
    return steps


def _tokens() -> Column:
    return F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _whole(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text", F.coalesce("text", F.lit("")))


def learn_domains(work: Workspace, docs: DataFrame, labelled: DataFrame, letters: int = LETTERS, sample: int = SAMPLE) -> tuple[list[str], Callable[[], Column]]:
    """The domains of ``labelled`` (doc_id, domain), and their probabilities as a function of the column ``text``.

    The letters and their frequencies are learned from about ``sample`` labelled documents of each domain, or all if it has fewer.  Those
    letters are taken whose frequencies differ most between the domains, by mutual information.
    """
    known = labelled.select("doc_id", F.col("domain").cast("string")).dropna().distinct().join(docs.select("doc_id").distinct(), "doc_id")
    sizes = sorted(known.groupBy("domain").count().collect())
    # Each domain's documents are taken by a hash of their id, at a share that gives about ``sample``.
    share = F.create_map(*(F.lit(x) for name, n in sizes for x in (name, min(1.0, sample / n)))) if sizes else F.create_map().cast("map<string,double>")
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.try_element_at(share, "domain") * (1 << 20))
    if sum(min(n, sample) for _, n in sizes) <= BROADCAST_SAMPLE:
        chosen = F.broadcast(chosen)
    counts = work.save(docs.select("doc_id", "text").join(chosen, "doc_id").select("domain", F.explode(F.split("text", "")).alias("letter"))
                       .groupBy("domain", "letter").agg(F.count("*").alias("n")).where(F.col("letter").rlike(r"^\p{L}$")), "letters")
    domains, all_letters = (counts.groupBy(by).agg(F.sum("n").alias(f"n_{by}")) for by in ("domain", "letter"))
    gain = F.sum(F.col("n") * F.log(F.col("n") * counts.agg(F.sum("n")).scalar() / (F.col("n_domain") * F.col("n_letter"))))
    best = (counts.join(domains, "domain").join(all_letters, "letter").groupBy("letter").agg(gain.alias("gain"), F.collect_list(F.struct("domain", "n")).alias("n"))
            .orderBy(F.desc("gain"), "letter").limit(letters).collect())

    names, total = [r[0] for r in sizes], sum(r[1] for r in sizes)
    prior = [log(r[1] / total) for r in sizes]
    seen = [[dict(r["n"]).get(name, 0) + 1 for r in best] for name in names]
    table = [[log(n / sum(row)) for n in row] for row in seen]

    def posterior() -> Column:
        size = lambda counts: F.greatest(F.lit(1.0), F.aggregate(counts, F.lit(0.0), lambda s, x: s + x))
        odds = lambda counts: let(F.least(F.lit(1.0), F.sqrt(INDEPENDENT / size(counts))), lambda w: F.zip_with(
            _table(table), F.array(*map(F.lit, prior)), lambda row, p: p + w * _dot(row, counts)))
        counted = _counts("text", [r["letter"] for r in best]).cast("array<double>")
        shares = let(let(counted, odds), lambda o: let(F.array_max(o), lambda top: F.transform(o, lambda x: F.exp(x - top))))
        return let(shares, lambda e: let(F.aggregate(e, F.lit(0.0), lambda s, x: s + x), lambda n: F.transform(e, lambda x: F.round(x / n, 3))))

    return names, posterior


def solve_rates(work: Workspace, rows: DataFrame, domains: list[str], targets: dict[str, float] | None = None, tolerance: float = 1e-3,
                steps: int = 1000) -> list[list[float]]:
    """The gradient steps that lead from rate 1 to the targets, for ``rows`` (p, n_tokens)."""
    unknown = sorted(x for x, share in (targets or {}).items() if share > 0 and x not in domains)
    if unknown:
        raise ValueError(f"no labelled documents for the target domains {', '.join(unknown)}")
    # Documents with equal posteriors get equal rates, so there is one row for each posterior.
    cells = work.save(rows.groupBy("p").agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0"), "cells")
    want = {x: (targets or dict.fromkeys(domains, 1 / len(domains))).get(x, 0.0) for x in domains}
    return [] if cells.isEmpty() else _solve(cells, want, tolerance, steps)


def domain_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] | None = None, **settings) -> DataFrame:
    """doc_id, n_tokens, posterior (map of domain to probability) and rate, one row per row of ``docs``.

    ``labelled`` (doc_id, domain) names some documents' domains; ``targets`` maps each domain to its share of all
    tokens, by default equal ones.  Every share is met within ``tolerance``; if that takes more than ``steps`` or a
    target names a domain without labelled documents, a ValueError says so.  Without any tokens every rate is 1.
    Null texts count as empty: such documents have the prior probabilities and no tokens.  Rows without an id or a
    domain teach nothing; without any labelled document every rate is 1 and the posterior an empty map.  The driver
    gets one row a domain.  ``settings`` are those of :func:`solve_rates`.
    """
    work = Workspace(docs.sparkSession, "mixing")
    domains, posterior = learn_domains(work, docs, labelled)
    if not domains:
        return _whole(docs).select("doc_id", _tokens().alias("n_tokens"), F.create_map().cast("map<string,double>").alias("posterior"), F.lit(1.0).alias("rate"))
    rows = work.save(_whole(docs).select("doc_id", _tokens().alias("n_tokens"), posterior().alias("p")), "posteriors")
    steps = solve_rates(work, rows, domains, targets, **settings)
    return rows.select("doc_id", "n_tokens", F.map_from_arrays(F.array(*map(F.lit, domains)), "p").alias("posterior"), _rate(F.col("p"), steps).alias("rate"))


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """``docs`` with the column ``rate`` of :func:`domain_rates`; documents with rate 0 are not in the mixture.

    Every row gets the rate of its own text, also where a doc_id is missing or repeated.  A column called ``rate`` is
    replaced.  The texts are read twice and never shuffled.
    """
    work = Workspace(docs.sparkSession, "mixing")
    domains, posterior = learn_domains(work, docs, labelled)
    rate = F.lit(1.0)
    if domains:
        steps = solve_rates(work, _whole(docs).select(_tokens().alias("n_tokens"), posterior().alias("p")), domains, targets)
        rate = let(posterior(), lambda p: _rate(p, steps))
    own = _whole(docs.withColumn("_own", F.col("text"))).withColumn("rate", rate).withColumn("text", F.col("_own"))
    return own.where("rate > 0").select(*(c for c in docs.columns if c != "rate"), "rate")
