"""Test that jobs which iterate, materialize tables or fit a model terminate and return no rows on empty input."""

import pytest

from patchloom.analytics import similarity, supersedence
from patchloom.jobs import cleaning, compaction, timeline
from patchloom.models import clusters, topics, wording
from patchloom.streaming import sequences

JOBS = [
    compaction.archive_compaction,
    cleaning.clean_bulletins,
    timeline.vulnerability_history,
    timeline.update_reconciliation,
    supersedence.latest_superseding_fix,
    supersedence.supersedence_cycles,
    supersedence.cumulative_fix_coverage,
    supersedence.patch_install_plan,
    supersedence.patch_bundles,
    similarity.feed_mirrors,
    clusters.product_risk_clusters,
    topics.note_topics,
    wording.weakness_classifier,
    sequences.stream_score_escalations,
    sequences.stream_update_bursts,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
