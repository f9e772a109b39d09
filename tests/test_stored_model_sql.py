"""Stored-model jobs against DuckDB statements over the same Parquet tables."""

import pytest

from tests.helpers import assert_same_rows, duck_query
from tillroll.operators import stored_models_sql as sql
from tillroll.plans import jobs

CASES = [
    (jobs.assign_clusters, sql.ASSIGN_CLUSTERS_SQL),
    (jobs.inertia, sql.INERTIA_SQL),
    (jobs.cluster_profile, sql.CLUSTER_PROFILE_SQL),
    (jobs.cluster_ranks, sql.CLUSTER_RANKS_SQL),
    (jobs.label_segments, sql.LABEL_SEGMENTS_SQL),
    (jobs.segment_sizes, sql.SEGMENT_SIZES_SQL),
    (jobs.segment_churn_watch, sql.SEGMENT_CHURN_WATCH_SQL),
    (jobs.segment_monthly_revenue, sql.SEGMENT_MONTHLY_REVENUE_SQL),
    (jobs.segment_country_mix, sql.SEGMENT_COUNTRY_MIX_SQL),
    (jobs.silhouette, sql.SILHOUETTE_SQL),
    (jobs.davies_bouldin, sql.DAVIES_BOULDIN_SQL),
    (jobs.calinski_harabasz, sql.CALINSKI_HARABASZ_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, statement):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), duck_query(data_dir, statement), rel=1e-7)
