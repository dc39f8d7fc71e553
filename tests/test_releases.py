"""Check that persisted tables stay consistent across data releases and job restarts."""

from datetime import date

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from spanpanel import columns as c
from spanpanel.plans.cleaning.job import clean_stints
from spanpanel.plans.cleaning.screening import prepare_raw_stints
from spanpanel.queries.releases import panel_changes_by_release
from spanpanel.sources.tables import read_table
from spanpanel.streaming.updates import custody_roster
from tests.support.rows import make_dataframe, load, stint


def raise_error(*_args, **_kwargs):
    raise RuntimeError("stopped")


@pytest.mark.parametrize("job", [custody_roster])
def test_job_rejects_output_folder_from_different_extract(spark, tmp_path, job):
    first_extract = [stint("P", "FA", "01-01", None, gender="x")]
    second_extract = [stint("P", "FA", "01-01", None, religion="x")]
    updates_df = make_dataframe(spark, [], c.UPDATE_TYPES)
    job(make_dataframe(spark, first_extract), updates_df, str(tmp_path))
    with pytest.raises(ValueError, match="another extract"):
        job(make_dataframe(spark, second_extract), updates_df, str(tmp_path))
