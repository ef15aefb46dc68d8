"""Jobs and reports exposed as CLI commands."""

from spendcast.evaluation.bootstrap import bootstrap_metric_intervals
from spendcast.evaluation.calibration import purchase_calibration_bins
from spendcast.evaluation.cases import run_regression_suite
from spendcast.evaluation.report import run_evaluation
from spendcast.evaluation.robustness import missing_feature_impact, noise_robustness
from spendcast.evaluation.versions import (
    boosting_error_curve,
    mean_baseline_comparison,
    registration_gate_by_version,
    slice_performance,
)
from spendcast.features.backfill import run_backfill
from spendcast.features.cohorts import cohort_value_curves
from spendcast.features.customers import run_feature_job
from spendcast.features.incremental import run_refresh
from spendcast.features.labels import spend_label_12m
from spendcast.features.restatement import late_row_restatement
from spendcast.features.site import repaired_behavior_features, sessionize_events
from spendcast.features.windows import rolling_purchase_windows, tumbling_spend_windows
from spendcast.ingest.database import run_database_extract
from spendcast.ingest.extracts import run_ingest
from spendcast.ingest.merge import run_merge
from spendcast.ingest.quarantine import run_quarantine
from spendcast.model.registry import copy_registry
from spendcast.monitoring.activity import approx_trailing_activity
from spendcast.monitoring.fairness import fairness_by_run
from spendcast.monitoring.feature_drift import (
    approx_feature_quantiles,
    run_feature_drift,
    training_serving_skew,
)
from spendcast.monitoring.migration import score_decile_migration
from spendcast.monitoring.prediction_drift import (
    prediction_drift_by_country,
    run_drift_check,
)
from spendcast.monitoring.realized import (
    approx_realized_gini,
    cumulative_gain_curve,
    lift_deciles,
    realized_error_monitor,
)
from spendcast.monitoring.triggers import retraining_triggers
from spendcast.plans.full_cycle import run_full_cycle
from spendcast.plans.retraining import run_retraining
from spendcast.plans.trial import run_trial
from spendcast.plans.weekly_training import run_weekly_training
from spendcast.quality.coverage import customer_source_coverage, feature_freshness_audit
from spendcast.quality.events import run_event_quality
from spendcast.quality.parity import feature_store_parity
from spendcast.quality.records import validate_feature_records
from spendcast.release.agreement import logged_shadow_comparison, top_segment_overlap
from spendcast.release.canary import run_canary_prep
from spendcast.release.experiment import (
    ab_group_balance,
    ab_test_readout,
    run_ab_balance,
    run_ab_readout,
    run_ab_setup,
)
from spendcast.release.promotion import run_promotion
from spendcast.release.shadow import run_shadow_test
from spendcast.scoring.batch import (
    run_batch_scoring,
    run_history_scoring,
    run_raw_scoring,
)
from spendcast.scoring.explanations import run_explanation
from spendcast.scoring.rankings import rank_customers_by_value, run_country_lists
from spendcast.scoring.requests import skipped_score_requests
from spendcast.scoring.warehouse import run_warehouse_load
from spendcast.store.history import (
    latest_feature_view,
    point_in_time_invoice_features,
    run_history_compaction,
)
from spendcast.store.online import run_online_upsert
from spendcast.store.records import decode_feature_records, run_record_export
from spendcast.streaming.behavior import run_daily_behavior, run_session_stream
from spendcast.streaming.dedup import run_deduplication
from spendcast.streaming.features import (
    run_drift_stream,
    run_score_stream,
    run_store_stream,
)
from spendcast.streaming.landing import run_landed_site_features, run_landing
from spendcast.streaming.purchases import run_rfm_stream
from spendcast.training.backtest import run_backtest
from spendcast.training.fit import run_training
from spendcast.training.prepare import run_preparation, run_scaler_fit
from spendcast.training.sets import (
    run_customer_split,
    run_history_training_set,
    run_raw_training_set,
)
from spendcast.training.tuning import run_tuning

# Jobs take explicit input and output paths.
JOBS = {
    "extract-database": run_database_extract,
    "ingest": run_ingest,
    "merge-extracts": run_merge,
    "quarantine": run_quarantine,
    "check-events": run_event_quality,
    "features": run_feature_job,
    "site-features": run_landed_site_features,
    "backfill": run_backfill,
    "refresh": run_refresh,
    "compact-history": run_history_compaction,
    "export-records": run_record_export,
    "upsert-online": run_online_upsert,
    "training-set": run_raw_training_set,
    "history-training-set": run_history_training_set,
    "split-customers": run_customer_split,
    "prepare": run_preparation,
    "fit-scaler": run_scaler_fit,
    "train": run_training,
    "trial": run_trial,
    "tune": run_tuning,
    "backtest": run_backtest,
    "evaluate": run_evaluation,
    "regression-suite": run_regression_suite,
    "score": run_batch_scoring,
    "score-raw": run_raw_scoring,
    "score-history": run_history_scoring,
    "explain": run_explanation,
    "load-warehouse": run_warehouse_load,
    "country-lists": run_country_lists,
    "copy-registry": copy_registry,
    "shadow-test": run_shadow_test,
    "ab-setup": run_ab_setup,
    "ab-balance": run_ab_balance,
    "ab-readout": run_ab_readout,
    "canary": run_canary_prep,
    "promote": run_promotion,
    "prediction-drift": run_drift_check,
    "feature-drift": run_feature_drift,
    "weekly-training": run_weekly_training,
    "retrain": run_retraining,
    "full-cycle": run_full_cycle,
    "stream-land": run_landing,
    "stream-dedup": run_deduplication,
    "stream-daily": run_daily_behavior,
    "stream-sessions": run_session_stream,
    "stream-rfm": run_rfm_stream,
    "stream-store": run_store_stream,
    "stream-scores": run_score_stream,
    "stream-drift": run_drift_stream,
}

# Reports are read-only and take the directory that contains the source tables.
REPORTS = (
    bootstrap_metric_intervals,
    purchase_calibration_bins,
    missing_feature_impact,
    noise_robustness,
    boosting_error_curve,
    mean_baseline_comparison,
    registration_gate_by_version,
    slice_performance,
    spend_label_12m,
    cohort_value_curves,
    late_row_restatement,
    repaired_behavior_features,
    sessionize_events,
    rolling_purchase_windows,
    tumbling_spend_windows,
    approx_trailing_activity,
    fairness_by_run,
    approx_feature_quantiles,
    training_serving_skew,
    score_decile_migration,
    prediction_drift_by_country,
    approx_realized_gini,
    cumulative_gain_curve,
    lift_deciles,
    realized_error_monitor,
    retraining_triggers,
    customer_source_coverage,
    feature_freshness_audit,
    feature_store_parity,
    validate_feature_records,
    logged_shadow_comparison,
    top_segment_overlap,
    ab_group_balance,
    ab_test_readout,
    rank_customers_by_value,
    skipped_score_requests,
    latest_feature_view,
    point_in_time_invoice_features,
    decode_feature_records,
)

COMMANDS = JOBS | {report.__name__.replace("_", "-"): report for report in REPORTS}
