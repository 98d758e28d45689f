from spanlake.llm.corpus import split_by_candidate_keys
from tests.support.tables import get_physical_plan


def test_candidate_split_keeps_all_matches_with_few_false_positives_and_no_shuffle(
    spark,
):
    df = spark.range(-10_000, 10_000).selectExpr(
        "int(nullif(id, 1)) AS id", "id AS word", "id AS bits"
    )
    candidates, unmatched = split_by_candidate_keys(
        df, spark.range(-10_000, 10_000, 20), "id"
    )
    assert "hashpartitioning" not in get_physical_plan(candidates) + get_physical_plan(
        unmatched
    )
    candidates, unmatched = (
        [row.word for row in split_df.collect()] for split_df in (candidates, unmatched)
    )
    assert sorted(candidates + unmatched) == list(range(-10_000, 10_000))
    assert set(range(-10_000, 10_000, 20)) <= set(candidates) and len(candidates) < 1600
