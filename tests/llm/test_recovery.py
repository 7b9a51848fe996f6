"""Test that operators that shuffle return the same rows after shuffle output loss and under any partitioning."""

import pytest

from metricloom.llm import jobs

JOBS = [
    jobs.simhash_groups,
    jobs.embedding_neighbours,
    jobs.packed_pieces,
    jobs.source_mix,
]
JOBS += [
    jobs.conversation_prefixes,
    jobs.conversation_repairs,
    jobs.language_model_scores,
]


@pytest.mark.parametrize("job", JOBS)
def test_result_is_unchanged_after_shuffle_loss_and_repartitioning(
    spark, tiny_data, request, job
):
    result_df = job(spark, tiny_data)
    expected = sorted(result_df.collect())
    # Simulate executor loss by unregistering its shuffle outputs, as Spark itself does.
    spark._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        spark.conf.get("spark.executor.id")
    )
    assert sorted(result_df.collect()) == expected
    request.getfixturevalue("spread_out")
    assert sorted(job(spark, tiny_data).collect()) == expected
