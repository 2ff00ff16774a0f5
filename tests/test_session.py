"""Test Spark session configuration and parallel job execution."""

import pytest

from proofbox.session import get_session, run_in_parallel
from tests.support import Stopped, settings

TIME_ZONE_KEY = "spark.sql.session.timeZone"


def test_explicit_settings_override_defaults(spark):
    assert spark.conf.get(TIME_ZONE_KEY) == "UTC"
    with settings(spark, {TIME_ZONE_KEY: "Asia/Tokyo"}):
        assert get_session().conf.get(TIME_ZONE_KEY) == "Asia/Tokyo"


def test_job_failure_is_raised_after_other_jobs_complete(spark):
    completed_ids = set()

    def run_job(job_id):
        if job_id == 0:
            raise Stopped
        completed_ids.add(job_id)

    with pytest.raises(Stopped):
        run_in_parallel(spark, run_job, range(20))
    assert completed_ids == set(range(1, 20))
