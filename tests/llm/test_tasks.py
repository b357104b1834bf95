"""Test the helpers shared by the corpus operators."""

from contextlib import ExitStack

from manchete.llm.tasks import setting

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_overlapping_conf_overrides_keep_active_value_and_restore_original(spark):
    original_value = spark.conf.get(ARROW_BATCH_SIZE_KEY)
    with ExitStack() as first_override:
        first_override.enter_context(setting(spark, ARROW_BATCH_SIZE_KEY, "11"))
        with setting(spark, ARROW_BATCH_SIZE_KEY, "22"):
            first_override.close()
            assert spark.conf.get(ARROW_BATCH_SIZE_KEY) == "22"
    assert spark.conf.get(ARROW_BATCH_SIZE_KEY) == original_value
