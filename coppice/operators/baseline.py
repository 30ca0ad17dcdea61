"""Random baseline that every tree must outperform: it samples predictions from the class distribution."""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, element_at, expr, lit, pmod, when

from coppice.functions import scores
from coppice.functions.classes import count_by_class
from coppice.functions.draws import DEFAULT_SEED, random_bits
from coppice.operators.evaluation import count_confusion_cells, pack_confusion_cells
from coppice.schema import LABEL

_DRAWS_PER_CHUNK = 65_536


@dataclass(frozen=True)
class Baseline:
    """Classifier that predicts each class with probability proportional to its entry in ``class_counts``."""

    class_counts: tuple[int, ...]
    seed: int = DEFAULT_SEED

    @classmethod
    def fit(cls, parcels: DataFrame, seed: int = DEFAULT_SEED) -> "Baseline":
        """Fit the baseline by counting the rows in each of the seven classes."""
        return cls(tuple(parcels.agg(*count_by_class()).first()), seed)

    def predict(self, df: DataFrame, *id_columns: str) -> DataFrame:
        """Add a ``prediction`` sampled deterministically from the row id. Return no rows if all class counts are 0."""
        total = sum(self.class_counts)
        random_index = pmod(
            random_bits("baseline", self.seed, *id_columns), lit(max(total, 1))
        )
        class_index_sql = " + ".join(
            f"int(ticket >= {bound})" for bound in accumulate(self.class_counts)
        )
        return (
            df.where(lit(total > 0))
            .withColumn("ticket", random_index)
            .withColumn("prediction", expr(f"1 + {class_index_sql}"))
            .drop("ticket")
        )

    def draw_cells(self, cells: DataFrame, key: str) -> DataFrame:
        """Sample an independent prediction for every row counted in ``cells`` and return the confusion cells.

        Duplicate rows have no unique id, so each row is identified by its row number within its true class.
        Row numbers are generated in chunks to distribute a large group's sampling across many tasks.
        """
        chunk_end_sql = f"least(first_row + {_DRAWS_PER_CHUNK - 1}, true_rows)"
        numbered_rows = (
            cells.groupBy(key, LABEL)
            .agg(F.sum("scored_rows").alias("true_rows"))
            .selectExpr(
                "*",
                f"explode(sequence(1L, true_rows, {_DRAWS_PER_CHUNK}L)) AS first_row",
            )
            .repartition(
                cells.sparkSession.sparkContext.defaultParallelism,
                key,
                LABEL,
                "first_row",
            )
            .selectExpr(
                key, LABEL, f"explode(sequence(first_row, {chunk_end_sql})) AS row_no"
            )
        )
        return count_confusion_cells(
            self.predict(numbered_rows, key, LABEL, "row_no"), key
        )

    def compare(
        self, cells: DataFrame, baseline_cells: DataFrame, key: str
    ) -> DataFrame:
        """Return each group's weighted F1 alongside the baseline's sampled and long-run expected F1."""
        total = max(sum(self.class_counts), 1)
        priors = lit([count / total for count in self.class_counts])

        def add_expected_class_f1(acc, class_score):
            weight = class_score.true_rows / col("scored_rows")
            prior = element_at(priors, class_score[LABEL])
            return acc + when(
                weight > 0, 2 * weight * weight * prior / (weight + prior)
            ).otherwise(0.0)

        baseline_scores = pack_confusion_cells(baseline_cells, key).select(
            key, scores.weighted_f1().alias("baseline_f1")
        )
        return (
            pack_confusion_cells(cells, key)
            .withColumns(
                {"scored_rows": scores.scored_rows(), "trial_f1": scores.weighted_f1()}
            )
            .withColumn(
                "expected_f1",
                aggregate(scores.class_scores(), lit(0.0), add_expected_class_f1),
            )
            .join(baseline_scores, key)
            .select(key, "scored_rows", "trial_f1", "baseline_f1", "expected_f1")
        )
