"""Registry that maps CLI command names to jobs."""

from shoplake.bronze import audit as bronze_audit
from shoplake.bronze import files, records
from shoplake.changes import accounts, orders, tables
from shoplake.changes import audit as change_audit
from shoplake.gold import breakdowns, kpis, training_set
from shoplake.ingest import by_header, exports, publish, topic_audit
from shoplake.ml import (
    diagnostics,
    features,
    preprocessing,
    promotion,
    registry,
    scoring,
    segments,
    training,
    tuning,
)
from shoplake.plans import runs
from shoplake.quality import offenders, profile, validation
from shoplake.silver import build, reconcile, standing, versions
from shoplake.sources import versioned
from shoplake.streaming import customers as customer_streams
from shoplake.streaming import feeds, landing, late_cutoff, signups
from shoplake.streaming import orders as order_streams

COMMANDS = {
    "run-hourly": runs.run_hourly,
    "run-gated": runs.run_gated,
    "run-end-to-end": runs.run_end_to_end,
    "csv-load": exports.load_exports,
    "csv-load-by-header": by_header.load_by_header,
    "csv-malformed": exports.malformed_lines,
    "csv-types": exports.infer_column_types,
    "source-publish": publish.publish,
    "source-rejects": publish.rejected_rows,
    "source-losses": build.conversion_losses,
    "source-diff": reconcile.diff_with_source,
    "topic-fields": topic_audit.field_census,
    "topic-health": topic_audit.partition_health,
    "topic-heavy-keys": topic_audit.heavy_keys,
    "bronze-view": records.raw_view,
    "bronze-backfill": files.backfill_by_hour,
    "bronze-compact": files.compact,
    "bronze-accounting": bronze_audit.line_accounting,
    "bronze-lateness": bronze_audit.late_arrivals,
    "bronze-active-customers": bronze_audit.active_customers,
    "bronze-conflicts": reconcile.key_conflicts,
    "silver-rebuild": build.rebuild_silver,
    "silver-make-standing": standing.store_standing_silver,
    "silver-upsert": standing.upsert_bronze,
    "silver-erase": standing.erase_deleted,
    "silver-live": versions.store_live_customers,
    "silver-transitions": versions.churn_transitions,
    "gold-kpis": kpis.publish_kpis,
    "gold-segments": kpis.publish_segment_kpis,
    "gold-daily": breakdowns.publish_daily_snapshots,
    "gold-income-deciles": breakdowns.income_deciles,
    "gold-training-set": training_set.publish_training_set,
    "table-superseded": versioned.list_superseded,
    "quality-validate": validation.enforce_quality,
    "quality-profile": profile.profile_columns,
    "quality-quarantine": offenders.quarantine_rows,
    "quality-offenders": offenders.commonest_offenders,
    "quality-by-country": offenders.failures_by_country,
    "quality-repeats": offenders.repeated_customers,
    "changes-dead-letters": change_audit.quarantine_dead_letters,
    "changes-journal": change_audit.write_journal,
    "changes-breaks": change_audit.chain_breaks,
    "changes-lag": change_audit.capture_lag,
    "changes-contacts": tables.rebuild_contacts,
    "changes-prices": tables.rebuild_price_history,
    "changes-linked-accounts": accounts.link_accounts,
    "orders-from-export": tables.store_exported_orders,
    "orders-merge": tables.merge_orders,
    "orders-as-of": tables.restore_orders,
    "orders-enrich": orders.enrich_orders,
    "orders-features": orders.derive_order_features,
    "orders-orphans": orders.find_orphans,
    "orders-historic-prices": orders.price_at_order_time,
    "orders-revenue": orders.revenue_by_day,
    "orders-best-sellers": orders.best_sellers_by_country,
    "features-export": features.export_training_frame,
    "features-split": features.store_split,
    "features-fill-values": preprocessing.fill_values,
    "features-encode": preprocessing.encode_records,
    "features-labels": diagnostics.label_classes,
    "features-auc": diagnostics.single_feature_auc,
    "features-cutoffs": diagnostics.cutoff_rules,
    "features-drift": diagnostics.drift,
    "features-quantiles": diagnostics.quantiles_by_country,
    "model-train": training.train_and_register,
    "model-train-final": training.register_final_model,
    "model-promote": promotion.retrain_and_promote,
    "model-serve": registry.serve_version,
    "model-holdout": training.store_holdout_predictions,
    "model-by-country": training.holdout_by_country,
    "model-weights": training.model_weights,
    "model-lift": training.lift_by_decile,
    "model-tune": tuning.cross_validate,
    "model-runs": registry.read_run_log,
    "model-score": scoring.answer_requests,
    "model-ask": scoring.answer_payload,
    "model-explain": scoring.explain_requests,
    "model-check-requests": scoring.check_requests,
    "model-spend-at-risk": scoring.publish_spend_at_risk,
    "model-segments": segments.segment_customers,
    "stream-land": landing.land_topic,
    "stream-unpack": feeds.unpack_changes,
    "stream-view": feeds.view_topics,
    "stream-silver": customer_streams.follow_bronze,
    "stream-gold": customer_streams.keep_gold_record,
    "stream-scores": customer_streams.score_request_stream,
    "stream-signup-orders": signups.match_signup_orders,
    "stream-latest-customers": customer_streams.keep_latest_customers,
    "stream-hourly-quality": customer_streams.keep_hourly_quality,
    "stream-closed-hours": late_cutoff.close_hours,
    "stream-orders": order_streams.mirror_orders,
    "stream-change-counts": order_streams.keep_change_counts,
    "stream-product-units": order_streams.keep_product_units,
    "stream-sessions": order_streams.keep_order_sessions,
    "read-latest-customers": customer_streams.read_latest_customers,
    "read-hourly-quality": customer_streams.read_hourly_quality,
    "read-closed-hours": late_cutoff.read_hourly_figures,
    "read-late-messages": late_cutoff.read_late_messages,
    "read-orders": order_streams.read_order_mirror,
    "read-change-counts": order_streams.read_change_counts,
    "read-product-units": order_streams.read_product_units,
    "read-sessions": order_streams.read_order_sessions,
}
