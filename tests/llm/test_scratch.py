"""Test that operators restore the session config and kill idle workers only when configured to."""

import time

import pytest

from halfstar.llm.scratch import SMALL_BATCH_CONF, scratch_space, use_small_batches
from halfstar.llm.texts import text_bytes, with_computed_columns
from tests.llm.support import documents
from tests.support import settings

IDLE_TIMEOUT_CONF = "spark.sql.execution.pyspark.udf.idleTimeoutSeconds"
KILL_ON_IDLE_CONF = "spark.sql.execution.pyspark.udf.killOnIdleTimeout"
(BATCH_BYTES,) = SMALL_BATCH_CONF


def test_idle_timeout_fails_hung_tasks_when_configured(spark):
    def hanging_udf(batches):
        time.sleep(30)
        yield from batches

    with settings(
        spark, {IDLE_TIMEOUT_CONF: "1s", KILL_ON_IDLE_CONF: "true"}
    ), scratch_space(spark):
        with pytest.raises(Exception, match="idle|exited unexpectedly"):
            spark.range(1, numPartitions=1).mapInArrow(
                hanging_udf, "id BIGINT"
            ).collect()


def test_idle_timeout_is_unset_by_default(spark):
    with scratch_space(spark):
        assert (
            spark.conf.get(IDLE_TIMEOUT_CONF, None)
            is spark.conf.get(KILL_ON_IDLE_CONF, None)
            is None
        )


def test_batch_size_persists_only_when_set_by_application(spark):
    session = spark.newSession()
    with scratch_space(session):
        assert session.conf.get(BATCH_BYTES, None) == "8m"
    with_computed_columns(
        documents(session, []), text_bytes(), "n BIGINT", lambda: None
    )
    assert session.conf.get(BATCH_BYTES, None) is None

    use_small_batches(session)
    assert session.conf.get(BATCH_BYTES, None) == "8m"
    with settings(session, {BATCH_BYTES: "1m"}), scratch_space(session):
        assert session.conf.get(BATCH_BYTES, None) == "1m"
