"""Police employees ranked by how strongly they link cases.

Crimes, employees and witnesses form a graph.  A node's weight is a small equal share plus most of what its
neighbours pass on, each dividing its weight among its links.  Crimes link to people only, so they
can be taken out of the equations, and the weights of people are found by Chebyshev iteration, which needs about
a dozen rounds where passing weights on round by round needs about fifty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.sources.workspace import work_root

#: Share of its weight that a node passes on.
PASSED = 0.85
#: Largest relative error of any weight.
TOLERANCE = 1e-4


def _passed_on(links: DataFrame, people: DataFrame, value: str) -> DataFrame:
    """What people receive as ``got`` when each passes ``value`` through its crimes."""
    sent = links.join(people.select("kind", "id", (F.col(value) / F.col("crimes")).alias("part")), ["kind", "id"])
    crimes = sent.groupBy("crime").agg((F.sum("part") * PASSED / F.count(F.lit(1))).alias("part"))
    return links.join(crimes, "crime").groupBy("kind", "id").agg((F.sum("part") * PASSED).alias("got"))


def case_linking_officers(pl_statement: DataFrame, pl_work_allocation: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Each employee with a crime: ``emp_id``, number of ``crimes`` and ``weight``.

    Weights of all crimes, employees and witnesses add up to 1.  Repeated links count once; links with a NULL are left out.
    """
    work_root(pl_statement.sparkSession)
    sides = ((pl_work_allocation, "d_emp_id", "employee"), (pl_statement, "d_witness_id", "witness"))
    links = [t.select(F.col("s_reported_crime_id").alias("crime"), F.lit(kind).alias("kind"), F.col(c).alias("id")) for t, c, kind in sides]
    links = links[0].union(links[1]).dropna().distinct().checkpoint()
    crimes = links.groupBy("crime").agg(F.count(F.lit(1)).alias("people"))
    people = links.groupBy("kind", "id").agg(F.count(F.lit(1)).alias("crimes"))
    own = (1 - PASSED) / max(1, crimes.count() + people.count())

    # What a person has from its own share and those of its crimes is the right side of the equations.
    base = links.join(crimes, "crime").groupBy("kind", "id").agg(
        F.count(F.lit(1)).alias("crimes"), (own + PASSED * own * F.sum(1 / F.col("people"))).alias("base"))
    # The equations' eigenvalues lie between 1 - PASSED ** 2 and 1.
    middle, half = 1 - PASSED**2 / 2, PASSED**2 / 2
    factor = half / middle
    state = base.select("*", F.lit(0.0).alias("weight"), F.col("base").alias("rest"), (F.col("base") / middle).alias("step")).checkpoint()
    # All figures of the system are positive: a rest of at most a share of the base bounds the error by that share of the weight.
    while (state.agg(F.max(F.abs("rest") / F.col("base"))).first()[0] or 0) > tolerance:
        following = 1 / (2 * middle / half - factor)
        rest = F.col("rest") - F.col("step") + F.col("got")
        state = state.join(_passed_on(links, state, "step"), ["kind", "id"]).select(
            "kind", "id", "crimes", "base", (F.col("weight") + F.col("step")).alias("weight"), rest.alias("rest"),
            (following * factor * F.col("step") + 2 * following / half * rest).alias("step")).checkpoint()
        factor = following
    return state.where("kind = 'employee'").select(F.col("id").alias("emp_id"), "crimes", "weight")
