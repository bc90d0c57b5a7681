"""Each job against its restatement in SQL, on sample data and on awkward rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lakeloom.jobs.comments import loading as comments
from lakeloom.jobs.comments import sql as comments_sql
from lakeloom.jobs.crm import activities
from lakeloom.jobs.crm import flatten as crm
from lakeloom.jobs.crm import sql as crm_sql
from lakeloom.jobs.feeds import landing, schemas
from lakeloom.jobs.feeds import sql as feeds_sql
from lakeloom.jobs.inbound import layers
from lakeloom.jobs.inbound import sql as inbound_sql
from lakeloom.jobs.marts import history
from lakeloom.jobs.marts import sql as marts_sql
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    crm.flatten_corps: crm_sql.FLAT_HOSPITALS_SQL,
    crm.flatten_contacts: crm_sql.FLAT_CONTACTS_SQL,
    crm.flatten_visits: crm_sql.FLAT_VISITS_SQL,
    crm.flatten_phone_calls: crm_sql.FLAT_PHONE_CALLS_SQL,
    crm.flatten_meetings: crm_sql.FLAT_MEETINGS_SQL,
    crm.flatten_equipment: crm_sql.FLAT_EQUIPMENT_SQL,
    activities.recent_window_extract: crm_sql.RECENT_WINDOW_SQL,
    activities.decode_custom_fields: crm_sql.DECODED_CHOICES_SQL,
    activities.late_record_versions: crm_sql.LATE_VERSIONS_SQL,
    landing.land_api_pages: feeds_sql.LISTING_OUTCOMES_SQL,
    landing.backfill_call_history: feeds_sql.CALL_HISTORY_SLICES_SQL,
    landing.recording_manifest: feeds_sql.RECORDING_MANIFEST_SQL,
    schemas.discover_feed_schemas: feeds_sql.KEY_DRIFT_SQL,
    layers.sense_inbound_files: inbound_sql.READINESS_SQL,
    comments.quarantine_invalid_rows: comments_sql.QUARANTINED_COMMENTS_SQL,
    comments.quality_scorecard: comments_sql.RULE_SCORES_SQL,
    comments.load_mapped_table: comments_sql.MAPPED_COMMENTS_SQL,
    comments.upsert_typed_model: comments_sql.TYPED_COMMENTS_SQL,
    comments.merge_latest_per_key: comments_sql.MERGED_COMMENTS_SQL,
    comments.profile_column_widths: comments_sql.COLUMN_WIDTHS_SQL,
    comments.hash_key_collisions: comments_sql.HASH_KEY_COLLISIONS_SQL,
    comments.safe_hash_keys: comments_sql.SAFE_HASH_KEYS_SQL,
    comments.last_success_offsets: comments_sql.RESTART_OFFSETS_SQL,
    history.mart_month_end_history: marts_sql.MONTH_END_SNAPSHOTS_SQL,
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """The selected comparisons, started side by side because each spends most of its time waiting for Spark."""

    def compare(job, data_dir):
        assert_matches_sql(job(spark, data_dir), data_dir, REFERENCE_SQL_BY_JOB[job])

    tests = (
        item
        for item in request.session.items
        if item.originalname == test_job_matches_its_sql.__name__
    )
    selected = [
        (test.callspec.params["job"], test.callspec.params["tables"]) for test in tests
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (job, tables): pool.submit(compare, job, request.getfixturevalue(tables))
            for job, tables in selected
        }


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_job_matches_its_sql(comparisons, tables, job):
    comparisons[job, tables].result()


def test_enriched_rows_match_sql_and_have_distinct_record_ids(spark, data_dir):
    enriched = comments.enrich_loads(spark, data_dir)
    assert_matches_sql(
        enriched.drop("sys_record_id"), data_dir, comments_sql.ENRICHED_COMMENTS_SQL
    )
    ids = enriched.select("sys_record_id").filter(
        "sys_record_id RLIKE '^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$'"
    )
    assert ids.distinct().count() == enriched.count()
