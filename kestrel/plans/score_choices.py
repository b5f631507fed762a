"""Choices made from stored model outputs: the cut of each model, and the models that should vote together.

The SQL constants state the same results for DuckDB over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators.prepare import with_quantile_label
from kestrel.plans.model_outputs import THRESHOLDS, band_predictions, clean_scores
from kestrel.schema import BANDS
from kestrel.sources.tables import distinct_articles

# Twelve models form 4,017 sets of three or more; each further model doubles the work.
MOST_MEMBERS = 12


def best_threshold_job(spark: SparkSession, tables_dir: str, q: float = 0.75) -> DataFrame:
    """For each popularity model, the cut with the highest F1 in finding articles above the q-quantile of shares.

    All cuts are counted in one pass over the scores. Of equally good cuts the lowest is taken; a model with
    nothing to find and nothing found has an F1 of 1. Scores of unknown articles are left out.
    """
    articles = distinct_articles(spark, tables_dir).select("article_id", "shares")
    viral = with_quantile_label(articles, "shares", q).select("article_id", F.col("popular").alias("viral"))
    scores = clean_scores(spark, tables_dir).select("article_id", "config_id", "score").join(viral, "article_id")
    found = [F.col("score") >= F.lit(t) for t in THRESHOLDS]
    counts = scores.groupBy("config_id").agg(
        F.count_if("viral").alias("_viral"),
        *[F.count_if(f).alias(f"_found{i}") for i, f in enumerate(found)],
        *[F.count_if(f & F.col("viral")).alias(f"_right{i}") for i, f in enumerate(found)],
    )
    cuts = []
    for i, t in enumerate(THRESHOLDS):
        # 2tp + fp + fn is the number of viral scores plus the number found.
        either = F.col("_viral") + F.col(f"_found{i}")
        f1 = F.when(either == 0, 1.0).otherwise(2 * F.col(f"_right{i}") / F.nullif(either, F.lit(0)))
        cuts.append(F.struct(f1.alias("f1"), F.lit(-t).alias("below")))
    return counts.select("config_id", F.array_max(F.array(*cuts)).alias("_best")).select(
        "config_id", (-F.col("_best.below")).alias("threshold"), F.col("_best.f1").alias("f1")
    )


BEST_THRESHOLD_SQL = """
WITH a AS (SELECT DISTINCT ON (article_id) article_id, shares FROM articles),
s AS (SELECT DISTINCT ON (score_id) * FROM popularity_scores WHERE score IS NOT NULL AND NOT isnan(score)),
v AS (SELECT config_id, score, shares > (SELECT quantile_cont(shares, 0.75) FROM a) AS viral FROM s JOIN a USING (article_id)),
t AS (SELECT (i * 5)::DOUBLE / 100 AS threshold FROM range(1, 20) r(i)),
c AS (SELECT config_id, threshold, count(*) FILTER (WHERE viral AND score >= threshold) AS tp,
        count(*) FILTER (WHERE viral <> (score >= threshold)) AS wrong FROM v, t GROUP BY ALL),
f AS (SELECT config_id, threshold, CASE WHEN tp + wrong = 0 THEN 1.0 ELSE 2 * tp::DOUBLE / (2 * tp + wrong) END AS f1 FROM c)
SELECT DISTINCT ON (config_id) config_id, threshold, f1 FROM f ORDER BY config_id, f1 DESC, threshold
"""


def vote_member_selection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Majority-vote accuracy of every set of three or more member models, and its gain over its best single member.

    Each article and fold becomes one row of vote counts; equal rows are counted together before the sets are
    formed, so the work on sets follows the ways to vote and not the number of articles. Ties go to the lowest
    band, other predictions are no votes, and a case without a vote is wrong.
    """
    predictions = band_predictions(spark, tables_dir)
    models = sorted(r[0] for r in predictions.select("config_id").distinct().limit(MOST_MEMBERS + 1).collect())
    if len(models) > MOST_MEMBERS:
        raise ValueError(f"every set of members is compared: give at most {MOST_MEMBERS} models")
    votes = {(i, b): f"_{i}_{b}" for i in range(len(models)) for b in BANDS}
    cases = predictions.groupBy("article_id", "fold", "actual").agg(
        F.lit(1).alias("_case"),
        *[F.count_if((F.col("config_id") == models[i]) & (F.col("predicted") == b)).alias(c) for (i, b), c in votes.items()],
    )
    ways = cases.groupBy("actual", *votes.values()).agg(F.count("_case").alias("_n"))
    # Bit i of a set stands for the i-th model.
    sets = ways.withColumn("_set", F.explode(F.array(*[F.lit(m) for m in range(1, 1 << len(models)) if m.bit_count() not in (0, 2)])))

    def member(i: int):
        return F.col("_set").bitwiseAND(F.lit(1 << i)) != 0

    totals = [sum((F.when(member(i), F.col(votes[i, b])).otherwise(0) for i in range(len(models))), F.lit(0)) for b in BANDS]
    most = F.greatest(*totals)
    winner = F.when(most > 0, F.element_at(F.array(*[F.lit(b) for b in BANDS]), F.array_position(F.array(*totals), most).cast("int")))
    right = F.when(winner == F.col("actual"), F.col("_n")).otherwise(0)
    scored = sets.groupBy("_set").agg(F.sum("_n").alias("n_cases"), (F.sum(right) / F.sum("_n")).alias("accuracy"))
    # One row per set from here on: a few thousand at most.
    single = F.when(F.bit_count("_set") == 1, F.struct("_set", "accuracy"))
    scored = scored.withColumn("_alone", F.map_from_entries(F.collect_list(single).over(Window.partitionBy())))
    best = F.greatest(*[F.when(member(i), F.col("_alone")[1 << i]) for i in range(len(models))], F.lit(0.0))
    names = F.concat_ws(",", *[F.when(member(i), F.lit(str(m))) for i, m in enumerate(models)])
    return scored.filter(F.bit_count("_set") >= 3).select(
        names.alias("members"), F.bit_count("_set").cast("int").alias("n_members"), "n_cases", "accuracy",
        (F.col("accuracy") - best).alias("gain"), F.rank().over(Window.orderBy(F.desc("accuracy"))).cast("int").alias("rank"),
    )


VOTE_MEMBER_SELECTION_SQL = """
WITH k AS (SELECT config_id, (row_number() OVER (ORDER BY config_id) - 1)::INT AS i FROM (SELECT DISTINCT config_id FROM band_predictions)),
m AS (SELECT unnest(range(1, (SELECT 1 << count(*)::INT FROM k)))::INT AS mask),
g AS (SELECT mask, config_id FROM m JOIN k ON (mask >> i) & 1 = 1),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT article_id, fold, actual FROM band_predictions)),
v AS (SELECT mask, article_id, fold, actual, predicted, count(*) AS votes FROM g JOIN band_predictions USING (config_id)
      WHERE predicted IN ('low', 'medium', 'high') GROUP BY ALL),
w AS (SELECT DISTINCT ON (mask, article_id, fold, actual) * FROM v
      ORDER BY mask, article_id, fold, actual, votes DESC, list_position(['low', 'medium', 'high'], predicted)),
a AS (SELECT m.mask, count(*) FILTER (WHERE predicted = actual) / (SELECT n FROM n) AS accuracy FROM m LEFT JOIN w USING (mask) GROUP BY ALL),
b AS (SELECT g.mask, string_agg(k.config_id, ',' ORDER BY k.i) AS members, count(*)::INT AS n_members, max(a.accuracy) AS best
      FROM g JOIN k USING (config_id) JOIN a ON a.mask = 1 << k.i GROUP BY ALL)
SELECT members, n_members, (SELECT n FROM n) AS n_cases, accuracy, accuracy - best AS gain,
  rank() OVER (ORDER BY accuracy DESC)::INT AS rank
FROM a JOIN b USING (mask) WHERE n_members >= 3
"""
