"""Analytic hierarchy process weights from an expert survey (Saaty, 1980).

Each survey row answers nine pairwise questions.  Answers become comparison ratios;
the matrix cell of a question is the geometric mean over the panel's respondents.
The answers of all panels are reduced on the JVM to one row of cell values per
panel; each small matrix is then solved with NumPy next to the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentkit.functions.cleanse import utrim

# Likert labels of the survey and the comparison ratio each one stands for.
LIKERT_RATIOS = {
    "Sangat Setuju": 5.0,
    "Setuju": 4.0,
    "Cukup Setuju": 3.0,
    "Agak Setuju": 2.0,
    "Netral": 1.0,
    "Agak Tidak Setuju": 1 / 2,
    "Cukup Tidak Setuju": 1 / 3,
    "Tidak Setuju": 1 / 4,
    "Sangat Tidak Setuju": 1 / 5,
}

# Question columns of each context, filling the upper triangle row by row.
CONTEXTS = {
    "LRFM": (("length", "recency", "frequency", "monetary"), ("l_r", "l_f", "l_m", "r_f", "r_m", "f_m")),
    "PRODUCT": (("recency", "frequency", "monetary"), ("p_r_f", "p_r_m", "p_f_m")),
}
QUESTIONS = CONTEXTS["LRFM"][1] + CONTEXTS["PRODUCT"][1]

# Random consistency index by matrix size n = 1..10 (Saaty); larger matrices use the last value.
RANDOM_INDEX = (0.0, 0.0, 0.58, 0.90, 1.12, 1.24, 1.32, 1.41, 1.45, 1.49)

DEFAULT_CR_LIMIT = 0.2


def judgement_ratio(answer: Column) -> Column:
    """A Likert label (case-sensitive, trimmed) or a plain number >= 1; anything else is 1."""
    t = utrim(answer)
    labels = F.create_map(*[F.lit(x) for pair in LIKERT_RATIOS.items() for x in pair])
    ratio = F.try_element_at(labels, t)
    number = F.when(t.rlike(r"^[0-9]+(\.[0-9]+)?$"), t.try_cast("double"))
    return F.coalesce(ratio, F.when(number >= 1, number), F.lit(1.0))


def survey_judgements(survey: DataFrame) -> DataFrame:
    """One row per (response, question) with its comparison ratio."""
    wide = survey.select("row_seq", "panel", *[judgement_ratio(F.col(q)).alias(q) for q in QUESTIONS])
    return wide.unpivot(["row_seq", "panel"], list(QUESTIONS), "question", "ratio") \
        .select("row_seq", "panel", "question", F.col("ratio").cast("double"))


def ahp_weights(survey: DataFrame, cr_limit: float = DEFAULT_CR_LIMIT) -> DataFrame:
    """Weights per (panel, context) with the consistency ratio and an acceptance flag.

    The answers are reduced on the JVM: one grouped aggregate gives the geometric mean
    of every question per panel (map-side partial aggregation keeps a crowded panel
    cheap), pivoted to one row per panel.  Only those few numbers per panel reach
    Python, where each context's matrix (upper cells, reciprocals, unit diagonal) is
    solved with NumPy: weights are the row means of the column-normalised matrix,
    lambda max is mean((A w)_i / w_i) and CR = CI / RI.  Weights are rounded to 4
    places; the ratio uses the unrounded ones.  ``w_length`` is 0 for PRODUCT.
    """
    cells = (survey_judgements(survey)
             .groupBy("panel").pivot("question", list(QUESTIONS))
             .agg(F.exp(F.avg(F.log("ratio")))))
    respondents = survey.groupBy("panel").agg(F.count(F.lit(1)).cast("bigint").alias("respondents"))
    wide = cells.join(respondents, "panel")
    contexts = {name: (list(criteria), list(questions)) for name, (criteria, questions) in CONTEXTS.items()}
    random_index = list(RANDOM_INDEX)
    schema = ("panel string, context string, w_length double, w_recency double, w_frequency double, "
              "w_monetary double, cr double, respondents bigint")

    def solve(batches):
        import numpy as np
        import pandas as pd
        for pdf in batches:
            parts = []
            for context, (criteria, questions) in contexts.items():
                # log ratios are antisymmetric, so one subtraction fills all panels' matrices with their reciprocals
                size = len(criteria)
                upper = np.zeros((len(pdf), size, size))
                upper[:, *np.triu_indices(size, 1)] = np.log(pdf[questions].to_numpy(float))
                compared = np.exp(upper - upper.transpose(0, 2, 1))
                weights = np.mean(compared / compared.sum(axis=1, keepdims=True), axis=2)
                eigenvalue = np.mean(np.einsum("pij,pj->pi", compared, weights) / weights, axis=1)
                expected = random_index[min(size, len(random_index)) - 1]
                spread = (eigenvalue - size) / (size - 1)
                part = pd.DataFrame(np.round(weights, 4), columns=[f"w_{name}" for name in criteria])
                parts.append(part.assign(panel=pdf["panel"].to_numpy(), context=context,
                                         cr=spread / expected if expected else 0.0, respondents=pdf["respondents"].to_numpy()))
            columns = ["panel", "context", "w_length", "w_recency", "w_frequency", "w_monetary", "cr", "respondents"]
            yield pd.concat(parts).reindex(columns=columns).fillna({"w_length": 0.0})

    return wide.mapInPandas(solve, schema).withColumn("accepted", F.col("cr") < F.lit(cr_limit))


def weights_for(weights: DataFrame, panel: str, context: str) -> DataFrame:
    """The one weight row of a (panel, context); fails loudly when it is missing."""
    row = weights.filter((F.col("panel") == panel) & (F.col("context") == context)) \
        .select("w_length", "w_recency", "w_frequency", "w_monetary")
    return row
