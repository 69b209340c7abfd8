"""Every runnable job by name: each takes (spark, tables_dir) and returns a DataFrame.

Jobs that publish, drain, merge or stream write under a fresh run folder of
``spark.checkpoint.dir``; the others are lazy queries over the landing.
"""

from __future__ import annotations

from deltafeed.plans import audits, extracts, geography, incident_feed, mart, metadata, monitoring, protection, publish, versions
from deltafeed.streaming import cursor_stream, feed_stream, incident_stream

JOBS = {
    "incident_feed": incident_feed.run_incident_feed,
    "incident_feed_uncapped": incident_feed.run_incident_feed_uncapped,
    "incident_feed_consented": incident_feed.run_incident_feed_consented,
    "incident_feed_backfill": incident_feed.run_incident_feed_backfill,
    "incident_feed_parent_grain": incident_feed.run_incident_feed_parent_grain,
    "child_edit_feed": incident_feed.run_child_edit_feed,
    "incident_feed_json": incident_feed.run_incident_feed_json,
    "group_to_grain": incident_feed.run_group_to_grain,
    "left_join_attributes": incident_feed.run_left_join_attributes,
    "left_join_fanout": incident_feed.run_left_join_fanout,
    "changed_since": extracts.run_changed_since,
    "oldest_first_page": extracts.run_oldest_first_page,
    "oldest_first_page_with_ties": extracts.run_oldest_first_page_with_ties,
    "project_allowlist": extracts.run_project_allowlist,
    "yes_to_boolean": extracts.run_yes_to_boolean,
    "compact_arrays": extracts.run_compact_arrays,
    "collect_child_ids": extracts.run_collect_child_ids,
    "source_table_scan": extracts.run_source_table_scan,
    "feed_cursor": extracts.run_feed_cursor,
    "capped_extract": geography.run_capped_extract,
    "project_rename": geography.run_project_rename,
    "nest_children": geography.run_nest_children,
    "geography_feed": geography.run_geography_feed,
    "dropped_subcounty_changes": geography.run_dropped_subcounty_changes,
    "incremental_table_extract": metadata.run_incremental_table_extract,
    "metadata_bundle": metadata.run_metadata_bundle,
    "project_by_spec": metadata.run_project_by_spec,
    "drain_metadata": metadata.run_drain_metadata,
    "latest_incident_versions": versions.run_latest_incident_versions,
    "incident_snapshot_merge": versions.run_incident_snapshot_merge,
    "report_history": versions.run_report_history,
    "landing_reconciliation": versions.run_landing_reconciliation,
    "report_mart": mart.run_report_mart,
    "violence_statistics": mart.run_violence_statistics,
    "status_stay_times": monitoring.run_status_stay_times,
    "weekly_surge_watch": monitoring.run_weekly_surge_watch,
    "erasure_notices": protection.run_erasure_notices,
    "anonymous_case_release": protection.run_anonymous_case_release,
    "missed_child_edits": audits.run_missed_child_edits,
    "page_tie_loss": audits.run_page_tie_loss,
    "feed_lag": audits.run_feed_lag,
    "never_sent_rows": audits.run_never_sent_rows,
    "late_arriving_changes": audits.run_late_arriving_changes,
    "dangling_lookup_ids": audits.run_dangling_lookup_ids,
    "duplicate_link_rows": audits.run_duplicate_link_rows,
    "flag_spelling_profile": audits.run_flag_spelling_profile,
    "consent_exposure": audits.run_consent_exposure,
    "orphan_child_rows": audits.run_orphan_child_rows,
    "fanout_top_reports": audits.run_fanout_top_reports,
    "json_envelopes": publish.run_json_envelopes,
    "envelope_manifest": publish.run_envelope_manifest,
    "publish_data_feed": publish.run_publish_data_feed,
    "publish_meta_feed": publish.run_publish_meta_feed,
    "sync_cycle": publish.run_sync_cycle,
    "sync_cycle_rerun": publish.run_sync_cycle_rerun,
    "receiver_resend": publish.run_receiver_resend,
    "drain_incident_feed": publish.run_drain_incident_feed,
    "cursor_stream": cursor_stream.run_cursor_stream,
    "incident_stream": incident_stream.run_incident_stream,
    "incremental_stream": feed_stream.run_incremental_stream,
}
