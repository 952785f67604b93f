"""Hypergeometric sampling as column expressions, for populations of any size."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtbook.llm.expressions import bind, uniform

# By Hoeffding's bound, less than 4e-22 of the probability mass lies further from the mean than this
# many square roots of the smallest marginal total, which is far below double precision.
_TAIL_CUTOFF = 5


def total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, count: acc + count)


def hypergeometric(
    successes: Column, failures: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement.

    Uses the Gumbel-max trick: a single pass over the outcomes updates the log probability
    incrementally and takes the argmax after adding Gumbel noise. This avoids computing factorials.
    """
    mean = draws.cast("double") * successes / F.greatest(successes + failures, F.lit(1))
    max_deviation = _TAIL_CUTOFF * F.sqrt(
        F.least(successes, failures, draws, successes + failures - draws)
    )
    lower_bound = F.greatest(F.floor(mean - max_deviation), draws - failures, F.lit(0))
    upper_bound = F.least(F.ceil(mean + max_deviation), draws, successes)

    def make_state(log_weight: Column, score: Column, outcome: Column) -> Column:
        best = F.struct(score.alias("score"), outcome.alias("outcome"))
        return F.struct(log_weight.alias("log_weight"), best.alias("best"))

    def update_state(acc: Column, outcome: Column) -> Column:
        ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (failures - draws + outcome + 1)
        )
        score = acc["log_weight"] - F.log(-F.log(uniform(seed, outcome)))
        candidate = make_state(acc["log_weight"] + F.log(ratio), score, outcome)
        return candidate.withField("best", F.greatest(acc["best"], candidate["best"]))

    initial_state = make_state(F.lit(0.0), F.lit(float("-inf")), lower_bound)
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_state
    )["best"]["outcome"]


def multivariate_hypergeometric(
    category_sizes: Column, draws: Column, seed: Column
) -> Column:
    """Sample per-category counts for ``draws`` draws, given an array of category sizes."""

    def make_state(
        drawn: Column, population: Column, remaining_draws: Column
    ) -> Column:
        return F.struct(
            drawn.alias("drawn"),
            population.alias("in_urn"),
            remaining_draws.alias("to_draw"),
        )

    def sample_category(acc: Column, size: Column) -> Column:
        drawn = acc["drawn"]
        remaining_population = acc["in_urn"] - size
        remaining_draws = acc["to_draw"]
        return bind(
            hypergeometric(
                size,
                remaining_population,
                remaining_draws,
                F.xxhash64(seed, F.size(drawn)),
            ),
            lambda count: make_state(
                F.array_append(drawn, count),
                remaining_population,
                remaining_draws - count,
            ),
        )

    initial_state = make_state(
        F.array().cast("array<long>"), total(category_sizes), draws.cast("long")
    )
    return F.aggregate(category_sizes, initial_state, sample_category)["drawn"]
