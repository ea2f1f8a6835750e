"""Quality filtering by weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Each rule votes for or against a document, or abstains. No labels are needed: expectation-
maximisation estimates from the rules' agreement how accurate each is on good and on bad documents.
A document is kept by its posterior probability of being good, so one unreliable rule cannot reject
it. All work on documents is done by built-in functions.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, when

from curbledger.llm.corpus import text_or_empty
from curbledger.llm.text_measures import compute_text_metrics
from curbledger.storage.scratch import materialize

BAD, ABSTAIN, GOOD = -1, 0, 1

# The estimate needs the count of every combination of votes, of which there are 3 ** rules.
MAX_RULES = 12

# Imaginary documents of each class that the estimate starts from: a rule is right about most,
# abstains on some and is wrong about few. They decide only where the corpus says next to nothing.
PRIOR_RIGHT = 7.0
PRIOR_ABSTAINED = 2.0
PRIOR_WRONG = 1.0

TOO_SHORT_OR_REPETITIVE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


@dataclass(frozen=True)
class LabelingRule:
    """A ratio of two ``text_measures``, with the end of a SQL condition for either vote."""

    name: str
    count: str
    per: str
    good: str
    bad: str

    def vote(self) -> Column:
        """The rule's vote. It abstains if neither condition holds, or it would divide by zero."""
        ratio = f"try_divide({self.count}, {self.per})"
        good = expr(f"{ratio} {self.good}")
        bad = expr(f"{ratio} {self.bad}")
        return when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


PROSE_RULES = (
    LabelingRule("symbols", "n_symbols", "n_words", good="< 0.02", bad="> 0.1"),
    LabelingRule("letters", "n_non_letters", "word_chars", good="< 0.07", bad="> 0.1"),
    LabelingRule(
        "word_size",
        "word_chars",
        "n_words",
        good="BETWEEN 4 AND 7",
        bad="NOT BETWEEN 3 AND 10",
    ),
    LabelingRule(
        "short_words",
        "n_short_words",
        "n_words",
        good="BETWEEN 0.2 AND 0.45",
        bad="< 0.1",
    ),
    LabelingRule("sentences", "n_ended_lines", "n_lines", good=">= 0.95", bad="< 0.8"),
    LabelingRule(
        "repeated_lines", "n_dup_lines", "n_lines - 1", good="= 0", bad="> 0.3"
    ),
    LabelingRule(
        "repeated_words", "n_repeat_words", "n_words", good="< 0.05", bad="> 0.15"
    ),
)

Votes = tuple[int, ...]


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents, and per class and rule the probability of each vote."""

    good_share: float
    vote_rates: Mapping[int, Sequence[Mapping[int, float]]]

    def accuracy(self, rule: int, label: int) -> float:
        """How often a rule is right when it votes on a document of the class ``label``."""
        rates = self.vote_rates[label][rule]
        return rates[label] / (rates[GOOD] + rates[BAD])

    def _odds_factor(self, rule: int, vote: int) -> float:
        return self.vote_rates[GOOD][rule][vote] / self.vote_rates[BAD][rule][vote]

    def posterior(self, votes: Votes) -> float:
        """The probability that a document with these votes is good."""
        good = self.good_share * math.prod(
            map(self._odds_factor, range(len(votes)), votes)
        )
        return good / (good + 1 - self.good_share)

    def posterior_column(self, votes: Column) -> Column:
        """The same for a column that holds the votes as an array."""
        good = lit(self.good_share)
        for rule in range(len(self.vote_rates[GOOD])):
            factors = lit(
                [self._odds_factor(rule, vote) for vote in (BAD, ABSTAIN, GOOD)]
            )
            good *= factors[votes[rule] - BAD]
        return good / (good + 1 - self.good_share)


def _maximisation_step(
    documents: Mapping[int, Mapping[Votes, float]], rules: int
) -> LabelModel:
    """The maximisation step, from each class's expected number of documents by their votes."""
    totals, vote_rates = {}, {}
    for label, own in documents.items():
        prior = Counter(
            {label: PRIOR_RIGHT, ABSTAIN: PRIOR_ABSTAINED, -label: PRIOR_WRONG}
        )
        tallies = [prior.copy() for _ in range(rules)]
        for votes, count in own.items():
            for tally, vote in zip(tallies, votes):
                tally[vote] += count
        total = totals[label] = prior.total() + sum(own.values())
        vote_rates[label] = [
            {vote: n / total for vote, n in tally.items()} for tally in tallies
        ]
    return LabelModel(totals[GOOD] / sum(totals.values()), vote_rates)


def estimate_accuracies(counts: Mapping[Votes, int], rules: int) -> LabelModel:
    """Expectation-maximisation over the number of documents with each combination of votes."""
    model, before = _maximisation_step({GOOD: {}, BAD: {}}, rules), dict.fromkeys(
        counts, math.inf
    )
    while True:
        chances = {votes: model.posterior(votes) for votes in sorted(counts)}
        if all(abs(chance - before[votes]) < 1e-7 for votes, chance in chances.items()):
            return model
        good = {votes: chance * counts[votes] for votes, chance in chances.items()}
        bad = {votes: counts[votes] - expected for votes, expected in good.items()}
        model, before = _maximisation_step({GOOD: good, BAD: bad}, rules), chances


def assess_quality(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = PROSE_RULES,
    base_rule: str = TOO_SHORT_OR_REPETITIVE,
    threshold: float = 0.5,
) -> tuple[DataFrame, LabelModel]:
    """Per row ``doc_id``, its ``text_measures`` and a verdict; and the model behind the verdicts.

    ``base_failed`` documents meet the SQL condition ``base_rule``. They are never ``kept``, and
    the model is fitted to the ``votes`` of all others. Those are kept if their ``quality``, the
    posterior probability, reaches the threshold. A null text is empty, and all its counts are 0.
    Repeated rows count as often as they occur, a null id stays null, other columns are ignored,
    and an empty table gives no rows and the prior as the model.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules can vote")
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    voted = materialize(compute_text_metrics(texts)).withColumns(
        {
            "base_failed": expr(base_rule),
            "votes": array(*(rule.vote() for rule in rules)),
        }
    )
    counts = voted.filter("NOT base_failed").groupBy("votes").count().collect()
    model = estimate_accuracies(
        {tuple(votes): count for votes, count in counts}, len(rules)
    )
    judged = voted.withColumn("quality", model.posterior_column(col("votes")))
    return (
        judged.withColumn("kept", ~col("base_failed") & (col("quality") >= threshold)),
        model,
    )
