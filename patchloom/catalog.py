"""Every job and query that can be run on a data folder. Each takes a session and the folder, then its options."""

from patchloom.analytics import (
    downloads,
    estimates,
    exposure,
    fixes,
    history,
    losses,
    payload,
    quality,
    rollups,
    search,
    similarity,
    supersedence,
)
from patchloom.jobs import (
    backfill,
    cleaning,
    compaction,
    family_export,
    ingest,
    merge,
    normalize,
    refresh,
    reports,
    requests,
    timeline,
)
from patchloom.models import clusters, exploitation, topics, wording
from patchloom.plans import flat_tables, stages
from patchloom.streaming import alerts, notices, report, sequences, updates

QUERIES = (
    reports.monthly_report,
    reports.april_2022_report,
    reports.report_original_rules,
    reports.archive_report,
    reports.report_csv_export,
    reports.report_inferred_columns,
    backfill.report_backfill,
    refresh.report_refresh,
    requests.requested_reports,
    requests.period_key,
    ingest.ingest_responses,
    ingest.read_bulletins,
    ingest.parse_bulletins,
    merge.bulletin_archive_merge,
    merge.vulnerability_merge,
    normalize.normalize_bulletins,
    family_export.family_bulletin_export,
    compaction.archive_compaction,
    cleaning.clean_bulletins,
    timeline.vulnerability_history,
    timeline.update_reconciliation,
    flat_tables.vulnerabilities,
    flat_tables.revisions,
    flat_tables.scores,
    flat_tables.notes,
    flat_tables.statuses,
    flat_tables.threats,
    flat_tables.remediations,
    flat_tables.distinct_remediations,
    flat_tables.product_catalog,
    flat_tables.family_products,
    stages.entries_with_scores,
    stages.entries_with_revisions,
    stages.entries_with_statuses,
    stages.entries_with_threats,
    stages.entries_with_all_remediations,
    stages.scores_in_family,
    stages.scored_products,
    stages.denormalize,
    payload.raw_entry_fields,
    payload.payload_schema_drift,
    quality.bulletin_validation,
    quality.unknown_product_ids,
    quality.score_vector_check,
    quality.severity_label_check,
    losses.report_loss_audit,
    losses.product_match_fanout,
    losses.orphan_remediations,
    exposure.product_exposure,
    exposure.unfixed_vulnerabilities,
    exposure.exploit_status,
    exposure.product_statuses,
    rollups.family_severity_rollup,
    rollups.top_products_by_month,
    rollups.impact_matrix,
    rollups.product_monthly_trend,
    rollups.cve_across_feeds,
    fixes.fix_priority,
    fixes.required_builds,
    fixes.affected_file_index,
    fixes.time_to_fix,
    fixes.open_backlog,
    search.note_search,
    search.researcher_credits,
    history.latest_revision,
    history.reissue_diff,
    history.report_change_feed,
    history.product_name_history,
    downloads.missing_months,
    downloads.download_outages,
    supersedence.latest_superseding_fix,
    supersedence.cumulative_fix_coverage,
    supersedence.supersedence_cycles,
    supersedence.patch_bundles,
    supersedence.patch_install_plan,
    similarity.product_cooccurrence,
    similarity.similar_products,
    similarity.feed_mirrors,
    similarity.missing_product_suggestions,
    estimates.approx_distinct_cves,
    estimates.approx_score_quantiles,
    estimates.approx_busiest_cves,
    estimates.review_sample,
    report.stream_report,
    notices.stream_stale_reports,
    updates.stream_vulnerability_state,
    updates.stream_daily_updates,
    alerts.stream_critical_alerts,
    sequences.stream_score_escalations,
    sequences.stream_update_bursts,
    exploitation.exploitation_model,
    wording.score_estimation,
    wording.weakness_classifier,
    clusters.product_risk_clusters,
    topics.note_topics,
)

# These take the folder that one of the jobs above wrote, in place of a data folder.
LOOKUPS = (compaction.restore_bulletins, timeline.vulnerabilities_as_of)
