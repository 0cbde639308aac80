"""Data leakage tests: held-out labels and non-feature columns must not affect scores."""

import pytest
from pyspark.sql.functions import col, lit, when

from snapledger.llm import plans
from tests.support import row_multiset


@pytest.mark.parametrize(
    ("plan", "fold"),
    [
        (plans.quality_scores, plans.QUALITY_FOLD),
        (plans.toxicity_scores, plans.TOXICITY_FOLD),
        (plans.language_predictions, plans.LANGUAGE_FOLD),
    ],
)
def test_held_out_labels_do_not_affect_predictions(
    spark, sample_dir, tmp_path, plan, fold
):
    def replace_held_out(name, value):
        return when(plans.held_out(*fold), value).otherwise(col(name))

    overrides = {
        "documents": {
            "lang": replace_held_out("lang", "xx"),
            "source": lit("elsewhere"),
        },
        "labels": {
            name: replace_held_out(name, 1 - col(name)) for name in ("quality", "toxic")
        },
    }
    for table, columns in overrides.items():
        modified = plans.read_table(spark, sample_dir, table).withColumns(columns)
        modified.repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert row_multiset(plan(spark, str(tmp_path))) == row_multiset(
        plan(spark, sample_dir)
    )
