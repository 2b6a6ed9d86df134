"""Combine a document's language signals using Bayes' rule.

    P(language | all) ~ P(text | language) * P(declaration | language) * P(language | host)

The last two factors are estimated from the corpus itself, using each document's text-only language
probabilities as soft votes. Votes are smoothed hierarchically: host towards domain, domain towards
TLD, and TLD towards the corpus distribution and the primary language of the TLD's country.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.llm.frames import (
    DOC_ID,
    alias_columns,
    alias_passthrough,
    passthrough_aliases,
    column,
    join_on_row_key,
    evaluate_once,
    restore_passthrough,
    row_key,
    limit_arrow_batch_size,
    materialize_with_metrics,
    text_or_empty,
)
from sluicebox.llm.language.evidence import (
    extract_domain,
    extract_host,
    tld_matches_language,
    extract_tld,
)
from sluicebox.llm.language.text_model import UNDETERMINED, TextModel, language_code
from sluicebox.operators.combine import as_lookup, join_null_safe
from sluicebox.sources.scratch import materialize

URL_LEVELS = ("suffix", "domain", "host")
RESULT_COLUMNS = ("language", "confidence", "text_language")
MIN_CONFIDENCE = 0.8


@dataclass(frozen=True)
class Priors:
    """Prior probabilities and their ``strength``, expressed as a pseudo-count of votes."""

    strength: float = 10.0
    right_declarations: float = 0.9
    home_language_share: float = 0.7


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    declared: str | None = "lang",
    address: str | None = "source",
    priors: Priors = Priors(),
    text: str = "text",
    keep: Sequence[str] = DOC_ID,
) -> DataFrame:
    """Predict each document's ``language``, with its posterior probability as ``confidence``.

    ``declared`` names a column of language tags and ``address`` a column of URLs or source names.
    Null or unknown values are ignored. ``text_language`` is the text-only prediction. A text with
    no letters, or unlike every known language, is labelled ``und``. Ties go to the first language.

    Texts are never shuffled and votes are pre-aggregated, so a large host does not cause skew.
    """
    evidence = docs.select(
        *alias_passthrough(keep),
        language_code(column(declared) if declared else F.lit(None)).alias("declared"),
        extract_host(column(address) if address else F.lit(None)).alias("host"),
        text_or_empty(text).alias("text"),
    )
    languages = model.languages
    has_letters = F.col("n_trigrams") > 0
    scored = model.score(evidence, "text", evidence.columns[:-1])
    votes = _scale_vector(
        _softmax(F.col("log_likelihoods")), has_letters.cast("double")
    )
    with limit_arrow_batch_size(docs.sparkSession):
        with_votes = scored.withColumn("votes", votes)
        scored, metrics = materialize_with_metrics(
            with_votes, all=_sum("votes", languages)
        )
    counts = [(votes or 0) + 1 for votes in metrics["all"]]
    corpus_counts = dict(zip(languages, counts))

    hosts = as_lookup(_aggregate_host_votes(scored, languages))
    declarations = as_lookup(_declaration_likelihoods(scored, corpus_counts, priors))
    joined = scored.join(hosts, "host", "left").join(declarations, "declared", "left")
    flat_likelihood = F.lit([1.0] * len(languages))
    log_posterior = F.col("log_likelihoods")
    for factor in (
        _host_prior(corpus_counts, priors),
        F.coalesce("declaration", flat_likelihood),
    ):
        log_posterior = F.zip_with(
            log_posterior, factor, lambda total, p: total + F.ln(p)
        )

    def predict_language(probs_col: str) -> Column:
        position = F.array_position(probs_col, F.array_max(probs_col)).cast("int")
        return F.when(has_letters, F.lit(languages)[position - 1]).otherwise(
            UNDETERMINED
        )

    predictions = joined.withColumn("posterior", _softmax(log_posterior)).withColumns(
        {
            "language": predict_language("posterior"),
            "confidence": F.when(has_letters, F.array_max("posterior")).otherwise(0.0),
            "text_language": predict_language("votes"),
        }
    )
    return restore_passthrough(predictions, keep, RESULT_COLUMNS)


def keep_languages(
    docs: DataFrame,
    model: TextModel,
    wanted: Sequence[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
    declared: str = "lang",
    address: str = "source",
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Filter to documents confidently in a ``wanted`` language (by default, any known language).

    All columns are preserved, and ``declared`` is overwritten with the predicted language.
    """
    input_cols = [declared, address, text]
    key, (tag_col, address_col, text_col) = row_key(
        id_column, *input_cols
    ), passthrough_aliases(input_cols)
    evidence = docs.select(*alias_passthrough(input_cols), *alias_columns(key))
    predictions = identify_languages(
        evidence, model, tag_col, address_col, text=text_col, keep=[*key, tag_col]
    )
    is_wanted = F.col("language").isin(
        [*(model.languages[:-1] if wanted is None else wanted)]
    )
    predictions = predictions.withColumn(
        "accepted", is_wanted & (F.col("confidence") >= min_confidence)
    )
    # Join back only rejected or relabelled rows, which are usually few enough to broadcast.
    changes = predictions.filter(
        ~F.col("accepted") | ~F.col("language").eqNullSafe(F.col(tag_col))
    )
    changes = changes.select(*key, "language", "accepted").distinct()
    accepted = join_on_row_key(docs, key, changes, "left", docs.columns).filter(
        "accepted IS NOT FALSE"
    )
    tag_alias = passthrough_aliases(docs.columns)[docs.columns.index(declared)]
    return restore_passthrough(
        accepted.withColumn(tag_alias, F.coalesce("language", tag_alias)),
        docs.columns,
        [],
    )


def _aggregate_host_votes(scored: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Return each host with its TLD and the vote totals at host, domain and TLD level."""
    votes = _sum("votes", languages)
    hosts = scored.filter("host IS NOT NULL").groupBy("host").agg(votes.alias("votes"))
    host = F.col("host")
    hosts = materialize(
        hosts.withColumns({"domain": extract_domain(host), "suffix": extract_tld(host)})
    )
    enriched = hosts.withColumnRenamed("votes", "host_votes")
    for level in ("domain", "suffix"):
        level_votes = as_lookup(hosts.groupBy(level).agg(votes.alias(f"{level}_votes")))
        enriched = join_null_safe(enriched, level_votes, [level])
    return enriched.drop("domain")


def _host_prior(corpus_counts: dict[str, float], priors: Priors) -> Column:
    """Estimate P(language | host), excluding the current document's votes (leave-one-out)."""
    shares = [count / sum(corpus_counts.values()) for count in corpus_counts.values()]
    odds = priors.home_language_share / (1 - priors.home_language_share)
    tld_matches = (
        tld_matches_language(F.col("suffix"), language).cast("double")
        for language in corpus_counts
    )
    prior = _normalize_vector(
        F.array(
            *(share + odds * is_match for share, is_match in zip(shares, tld_matches))
        )
    )
    for level in URL_LEVELS:
        other_votes = F.zip_with(
            f"{level}_votes",
            "votes",
            lambda total, vote: F.greatest(total - vote, F.lit(0)),
        )
        prior = _normalize_vector(
            F.zip_with(other_votes, prior, lambda n, p: n + priors.strength * p)
        )
    return F.coalesce(prior, F.lit(shares))


def _declaration_likelihoods(
    scored: DataFrame, corpus_counts: dict[str, float], priors: Priors
) -> DataFrame:
    """Estimate P(declaration | true language) for each ``declared`` language."""
    languages = list(corpus_counts)
    declared = F.col("declared")
    known = scored.filter(declared.isin(languages))
    vote_totals = known.groupBy("declared").agg(_sum("votes", languages).alias("votes"))
    mislabel_prob = (1 - priors.right_declarations) / max(len(languages) - 1, 1)
    likelihoods = []
    for position, (language, total) in enumerate(corpus_counts.items()):
        prior = F.when(declared == language, priors.right_declarations).otherwise(
            mislabel_prob
        )
        smoothed_count = F.col("votes")[position] + priors.strength * prior
        likelihoods.append(smoothed_count / (total + priors.strength))
    return vote_totals.select("declared", F.array(*likelihoods).alias("declaration"))


def _sum(vector_col: str, languages: Sequence[str]) -> Column:
    return F.array(
        *(F.sum(F.col(vector_col)[position]) for position in range(len(languages)))
    )


def _scale_vector(vector: Column, factor: Column) -> Column:
    return F.transform(vector, lambda value: value * factor)


def _normalize_vector(vector: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        return F.aggregate(
            values,
            F.lit(0.0),
            F.try_add,
            lambda total: _scale_vector(values, 1 / total),
        )

    return evaluate_once(vector, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def shift_and_exp(values: Column) -> Column:
        return evaluate_once(
            F.array_max(values),
            lambda v_max: F.transform(values, lambda v: F.exp(v - v_max)),
        )

    return _normalize_vector(evaluate_once(logits, shift_and_exp))
